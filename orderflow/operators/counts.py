"""Row counts and distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import collation_key
from orderflow.operators.changes import union_all


def merge_counts(counts: Sequence[DataFrame]) -> DataFrame:
    """Merge single-row count DataFrames into one row, summing columns with the same name."""
    unioned = union_all(counts)
    return unioned.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in unioned.columns]
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with one row-count column per entry in `tables`."""
    return merge_counts(
        [df.selectExpr(f"count(*) AS {name}") for name, df in tables.items()]
    )


def conditional_counts(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return a single row with the match count for each named condition, computed in one pass."""
    return df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return a string column's distinct non-null values under the source database's collation.

    Each value is represented by its lexicographically smallest variant, along with the number of
    variants (`spellings`) and their total `row_count`.
    """
    variant_counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    return (
        variant_counts.groupBy(collation_key(column).alias("_folded"))
        .agg(
            F.min(column).alias(column),
            F.count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .drop("_folded")
    )
