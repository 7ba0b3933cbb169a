"""Data skipping: prune scans of a large table to the key ranges in a batch."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.skew import is_small_input

MAX_KEY_RANGES = 64


def build_key_range_predicate(keys: DataFrame, key_col: str) -> Column:
    """Build a predicate of at most `MAX_KEY_RANGES` ranges covering every integer key in `keys`."""
    key = F.col(key_col)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    shift = ((max_key - min_key) // (MAX_KEY_RANGES - 1)).bit_length()
    buckets = keys.filter(key.isNotNull()).groupBy(F.shiftright(key, shift))
    ranges = buckets.agg(F.min(key), F.max(key)).collect()
    return reduce(or_, [key.between(lower, upper) for _, lower, upper in ranges])


def prune_by_key_ranges(table: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Prefilter `table` for a join, keeping a superset of the rows whose `key_col` is in `keys`.

    The range predicates are pushed down to the Parquet scan, which skips row groups outside them.
    This helps when the table is clustered by that column and the keys fall in narrow ranges, as
    recent order IDs do.
    """
    return (
        table
        if is_small_input(table)
        else table.filter(build_key_range_predicate(keys, key_col))
    )
