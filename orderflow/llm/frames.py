"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.draws import Draws
from orderflow.operators.sampling import sample_n
from orderflow.session import materialize

SLICE_BYTES = 1 << 20
MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups, size-checked after every row, bound memory use for multi-megabyte rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(f"`{name.replace('`', '``')}`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda in `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, _PARQUET_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def aggregate_by_key(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute a `rows` count and the given aggregates per `key`, for joining back to the input.

    Map-side partial aggregation reduces a hot key to one row per task. The key is returned as a
    derived column, which forces a separate shuffle on this side of the join. Adaptive query
    execution needs that shuffle to split a skewed key on the other side across tasks.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = rows.groupBy(key).agg(F.count("*").alias("rows"), *agg_exprs)
    return grouped.withColumn(key, F.when(F.col("rows") > 0, F.col(key)))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark `df` as the build side of a shuffle hash join, to avoid sorting the text side.

    This also stops Spark from broadcasting it based on its on-disk size, which is a poor estimate
    for rows that contain arrays.
    """
    return df.hint("shuffle_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and broadcast it if it has few rows; otherwise use `hint_shuffle_hash`.

    Intended for narrow numeric rows. Broadcasting avoids shuffling the text side of the join.
    """
    df = store(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_IDS else hint_shuffle_hash(df)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    fields = F.inline_outer(F.array(struct_col))
    field_names = {name.lower() for name in rows.select(fields).columns}
    passthrough_cols = [
        column(name) for name in rows.columns if name.lower() not in field_names
    ]
    return rows.select(*passthrough_cols, fields)


def with_lookup(
    rows: DataFrame, key: Column, lookup: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Left join a two-column `lookup` on `key` and add the fields of `derive(value or null)`."""
    prefix = "_"
    while any(name.startswith(prefix) for name in rows.columns):
        prefix += "_"
    key_name = f"{prefix}key"
    value_name = f"{prefix}value"
    lookup = hint_shuffle_hash(lookup.toDF(key_name, value_name))
    joined = rows.withColumn(key_name, key).join(lookup, key_name, "left")
    return with_struct_fields(joined, derive(F.col(value_name))).drop(
        key_name, value_name
    )


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows uniformly by id, independently of partitioning.

    The final limit only matters when there are duplicate ids.
    """
    return sample_n(rows, Draws("corpus", "doc_id"), max_rows).limit(max_rows)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each at most `slice_bytes` bytes plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // slice_bytes, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_text_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to the sanitized `text` column as an Arrow UDF, one slice at a time."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts, slice_bytes))

    return F.arrow_udf(map_batches, return_type)(sanitized_text())


class BroadcastValue:
    """A fixed-size model or vocabulary, broadcast once per executor with its class definition."""

    def __init__(self, rows: DataFrame, value: object):
        self._pickled = rows.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(value)
        )

    @cached_property
    def value(self) -> Any:
        """The deserialized value, for use inside a task."""
        return cloudpickle.loads(self._pickled.value)


def make_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()
