"""Row-level column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.schema import PRIMARY_KEYS


def row_identifier_columns(table: str) -> list[Column]:
    """Return `table_name` and `row_key`, which identify a row without exposing its contents."""
    return [
        F.lit(table).alias("table_name"),
        F.concat_ws("/", *PRIMARY_KEYS[table]).alias("row_key"),
    ]


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 96-bit row hash for comparing wide rows without shuffling every column.

    The hash is case-sensitive and distinguishes null from empty values. The collision probability
    for two different rows is about 1 in 10**29.
    """
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"`{column}`, isnull(`{column}`)" for column in columns)
    return F.expr(f"struct(xxhash64({hash_args}) AS high, hash({hash_args}) AS low)")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
