"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.running import sum_before, with_running
from orderflow.operators.skew import salted_join


def exact_percentiles(
    histogram: DataFrame,
    key: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one column per entry in `percentiles`.

    Percentile p is the value at rank ceil(p * n / 100) in ascending order. `histogram` has one row
    per key and numeric `value_col`, with its frequency in `weight_col`; null values are ignored.
    Uses cumulative counts because Spark's built-in exact percentile holds an entire group in one
    task's memory.
    """
    counts = histogram.filter(F.isnotnull(value_col)).select(
        *key, value_col, weight_col
    )
    group_sizes = counts.groupBy(*key).agg(F.sum(weight_col).alias("_size"))
    ranked = with_running(counts, key, [value_col], _below=sum_before(weight_col))
    ranked = salted_join(
        ranked, group_sizes, key, "inner", spread_by=value_col, keys_like=counts
    )
    scaled_rank = (F.coalesce("_below", F.lit(0)) + F.col(weight_col)) * 100
    return ranked.groupBy(*key).agg(
        *[
            F.min(
                F.when(scaled_rank >= F.col("_size") * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ]
    )
