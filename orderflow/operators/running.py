"""Running aggregates that stay parallel when a key, or the whole table, is too large for one task.

Large groups are range-partitioned on their sort column. Each range is windowed independently and
also aggregated to one row. A second window over those partial aggregates gives each range the
contribution of the ranges before or after it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.skew import build_hot_key_predicate, skew_split_count


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over all preceding or following rows, excluding the current row."""

    value: Column | str
    looks_ahead: bool
    over_window: Callable[[Column | str], Column]
    over_range: Callable[[Column | str, Column], Column]
    merge: Callable[[str, str], Column]

    def windowed(
        self, value: Column | str, key: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression that aggregates `value`."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*key).orderBy(*map(direction, order))
        return self.over_window(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _nearest_non_null(value: Column | str, looks_ahead: bool) -> RunningAggregate:
    boundary_agg = F.min_by if looks_ahead else F.max_by
    return RunningAggregate(
        value,
        looks_ahead,
        partial(F.last, ignorenulls=True),
        lambda column, sort_key: boundary_agg(
            column, F.when(F.isnotnull(column), sort_key)
        ),
        F.coalesce,
    )


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the previous non-null value."""
    return _nearest_non_null(value, looks_ahead=False)


def following(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the next non-null value."""
    return _nearest_non_null(value, looks_ahead=True)


def sum_before(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the sum of preceding values, or null if there are none."""
    return RunningAggregate(
        value,
        False,
        F.sum,
        lambda column, _: F.sum(column),
        lambda local_sum, offset: F.coalesce(
            F.col(local_sum) + F.col(offset), local_sum, offset
        ),
    )


def min_after(value: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the minimum of all following values."""
    return RunningAggregate(
        value, True, F.min, lambda column, _: F.min(column), F.least
    )


def _with_range_buckets(
    rows: DataFrame, column: str, is_hot: Column, stats_df: DataFrame
) -> DataFrame:
    """Add `_range`: the approximate quantile bucket of `column` for hot keys, otherwise -1."""
    num_buckets = skew_split_count(rows.sparkSession)
    probabilities = [n / num_buckets for n in range(1, num_buckets)]
    quantiles = stats_df.filter(is_hot).approxQuantile(
        column, probabilities, 0.25 / num_buckets
    )
    splits = [-inf, *sorted(set(quantiles) or {0.0}), inf]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(
        rows
    )
    return bucketed.withColumn(
        "_range", F.when(is_hot, F.col("_range").cast("int")).otherwise(-1)
    )


def with_running(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    keys_like: DataFrame | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add a column for each aggregate in `folds`, partitioned by `key` and sorted by `order`.

    An empty `key` treats the whole table as one group. `order` must be unique within a key. Its
    first column is used to range-partition large groups, so it must be numeric and non-null, with
    few ties. If `rows` is expensive to compute, pass a cheaper DataFrame with the same distribution
    of those columns as `keys_like`.
    """
    stats_df = rows if keys_like is None else keys_like
    is_hot = build_hot_key_predicate(stats_df, key) if key else F.lit(True)
    if is_hot is None:
        return rows.withColumns(
            {name: agg.windowed(agg.value, key, order) for name, agg in folds.items()}
        )
    for column in key:
        is_hot &= F.isnotnull(column)

    bucketed = _with_range_buckets(rows, order[0], is_hot, stats_df)
    bucket_key = [*key, "_range"]
    within_bucket = bucketed.withColumns(
        {
            name: agg.windowed(agg.value, bucket_key, order)
            for name, agg in folds.items()
        }
    )
    across_buckets = (
        bucketed.filter(is_hot)
        .groupBy(bucket_key)
        .agg(
            *[
                agg.over_range(agg.value, F.struct(*order)).alias(name)
                for name, agg in folds.items()
            ]
        )
        .select(
            *bucket_key,
            *[
                agg.windowed(name, key, ["_range"]).alias(f"_{name}")
                for name, agg in folds.items()
            ],
        )
    )
    merged_cols = [
        agg.merge(name, f"_{name}").alias(name) for name, agg in folds.items()
    ]
    return within_bucket.join(across_buckets, bucket_key, "left").select(
        *rows.columns, *merged_cols
    )


def with_position(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 0-based, 64-bit row number, partitioned by `key` and sorted by `order`."""
    numbered = with_running(rows, key, order, **{name: sum_before(F.lit(1))})
    return numbered.withColumn(name, F.coalesce(name, F.lit(0)))
