"""Build, compact and apply change data capture (CDC) feeds."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.functions.rows import fingerprint
from orderflow.functions.times import moment
from orderflow.schema import DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE

# Number of interleaved buckets used to allocate log positions within a job run.
_LOG_BUCKETS = 1 << 16


def is_state_change() -> Column:
    """Match inserts, update after-images and deletes. Update before-images do not change state."""
    return F.expr(f"op IN ('{INSERT}', '{UPDATE_AFTER}', '{DELETE}')")


def is_delete() -> Column:
    """Match delete records in a change feed."""
    return F.expr(f"op = '{DELETE}'")


def sign() -> Column:
    """Return +1 for inserts and after-images, -1 for deletes and before-images, otherwise null."""
    op = F.col("op")
    return F.when(op.isin(INSERT, UPDATE_AFTER), 1).when(
        op.isin(DELETE, UPDATE_BEFORE), -1
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_cols: Column | str
) -> DataFrame:
    """Project and cast `df` to `schema`, then append `extra_cols`. Missing columns become null."""
    existing_cols = set(df.columns)
    cast_exprs = [
        f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'}"
        f" AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return (
        df.select(*map(F.expr, cast_exprs), *extra_cols)
        if extra_cols
        else df.selectExpr(*cast_exprs)
    )


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once change feed. Select the columns you need first.

    Rows that share a `change_id` are exact duplicates, so `distinct` is equivalent to deduplicating
    by ID and lets Spark use hash aggregation where it would otherwise sort.
    """
    return feed.distinct()


def build_event_log(
    table: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build an event log from the table snapshot (as inserts) and the deduplicated feed.

    The log has `op` and `changed_at` in addition to `columns`. Event order is defined by
    (`change_id`, `from_feed`), which puts snapshot rows first.
    """
    changes = deduplicate_changes(
        feed.select("change_id", "op", "changed_at", *columns)
    )
    snapshot = table.selectExpr(
        f"{-(2**63)}L AS change_id",
        f"'{INSERT}' AS op",
        "modified_date AS changed_at",
        "false AS from_feed",
        *[column for column in columns if column in table.columns],
    )
    return union_all([changes.withColumn("from_feed", F.lit(True)), snapshot])


def _first_row_per_key(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the first row per key. Each task keeps only one row per key before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def earliest_changes(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row with the lowest `change_id` for each key, regardless of `op`."""
    return _first_row_per_key(feed, key, F.asc("change_id"))


def latest_changes(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the state-changing row with the highest `change_id` for each key."""
    return _first_row_per_key(feed.filter(is_state_change()), key, F.desc("change_id"))


def apply_patch(
    table: DataFrame,
    patch: DataFrame,
    key: Sequence[str],
    touched: DataFrame | None = None,
) -> DataFrame:
    """Apply the upserts and deletes in `patch` to `table` using null-safe key matching.

    `patch` must have at most one row per key. `touched` can supply the same keys from a DataFrame
    that is cheaper to compute.
    """
    changed_keys = (patch if touched is None else touched).selectExpr(
        *[f"{c} AS _{c}" for c in key]
    )
    unchanged = table.join(
        changed_keys, F.expr(" AND ".join(f"{c} <=> _{c}" for c in key)), "anti"
    )
    return unchanged.union(conform_to_schema(patch.filter(~is_delete()), table.schema))


def apply_changes(table: DataFrame, feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply the latest change for each key to `table` as a delete or a full-row upsert.

    The operation is idempotent and is unaffected by duplicates, arrival order or missing earlier
    changes.
    """
    changed_keys = feed.filter(is_state_change()).select(*key).distinct()
    return apply_patch(table, latest_changes(feed, key), key, changed_keys)


def table_as_of(
    table: DataFrame, feed: DataFrame, key: Sequence[str], as_of: datetime
) -> DataFrame:
    """Apply changes with `changed_at <= as_of` to `table`, including late-arriving ones."""
    return apply_changes(table, feed.filter(F.col("changed_at") <= moment(as_of)), key)


def modified_between(
    table: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter to `since < modified_date <= until`, so adjacent windows do not overlap."""
    if since is not None:
        table = table.filter(F.col("modified_date") > moment(since))
    if until is not None:
        table = table.filter(F.col("modified_date") <= moment(until))
    return table


def _join_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], image: Column
) -> DataFrame:
    before = old.select(*key, image.alias("before"))
    after = new.select(*key, image.alias("after"))
    return before.join(after, list(key), "full")


def join_fingerprints(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full-outer-join snapshots into `before` and `after` fingerprints per key, null if absent."""
    return _join_snapshots(
        old, conform_to_schema(new, old.schema), key, fingerprint(old.columns)
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return changed keys with their full `before` and `after` row images, null if absent."""
    return _join_snapshots(old, new, key, F.struct(old.columns)).filter(
        "before IS DISTINCT FROM after"
    )


def as_feed_rows(images: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot `before` and `after` images into feed rows: `op`, table columns and `extra_cols`."""
    before_op = f"IF(after IS NULL, '{DELETE}', '{UPDATE_BEFORE}')"
    after_op = f"IF(before IS NULL, '{INSERT}', '{UPDATE_AFTER}')"
    unpivoted = images.selectExpr(
        f"stack(2, {before_op}, before, {after_op}, after) AS (op, image)", "*"
    )
    return unpivoted.filter("image IS NOT NULL").select("op", "image.*", *extra_cols)


def compute_patch(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the minimal set of upserts and deletes that transforms `old` into `new`."""
    return as_feed_rows(diff_snapshots(old, new, key)).filter(is_state_change())


def as_upserts(df: DataFrame) -> DataFrame:
    """Mark every row as an upsert."""
    return df.withColumn("op", F.lit(UPDATE_AFTER))


@dataclass(frozen=True)
class TableChange:
    """A table's new state and its changed rows, with at most one change per key.

    `updated` holds full row images in the `before` and `after` struct columns. `serial` is an
    optional zero-based sequence number for the changed rows. It must be unique with few gaps, and
    can be derived from newly assigned IDs or an extra column of `updated`. After an update,
    `extended` is `table` plus the helper columns that were joined to it.
    """

    table: DataFrame
    inserted: DataFrame | None = None
    updated: DataFrame | None = None
    deleted: DataFrame | None = None
    serial: Column | None = None
    extended: DataFrame | None = None


def _lane(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_LOG_BUCKETS)).cast("int")


def partition_by_log_bucket(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add each key's log bucket as `_lane` and repartition by it.

    Two DataFrames partitioned this way can be joined on `_lane` and `key`, then assigned sequence
    numbers, without another shuffle.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # After a plain `repartition`, a join would shuffle again on the full join key.
    return df.withColumn("_lane", _lane(key)).repartitionById(num_partitions, "_lane")


def with_change_sequence(
    df: DataFrame, key: Sequence[str], is_changed: Column
) -> DataFrame:
    """Replace `_lane` with `_serial`, numbering changed keys as `build_change_feed` does."""
    key_window = Window.partitionBy("_lane", *key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    flagged = df.withColumn(
        "_first", is_changed & (F.count_if(is_changed).over(key_window) == 1)
    )
    rank_in_bucket = (
        F.count_if("_first").over(Window.partitionBy("_lane").orderBy(*key)) - 1
    )
    return flagged.withColumn(
        "_serial", rank_in_bucket * _LOG_BUCKETS + F.col("_lane")
    ).drop("_lane", "_first")


def build_change_feed(
    change: TableChange,
    key: Sequence[str],
    job_seq: int,
    changed_at: datetime,
    positions: range,
) -> DataFrame:
    """Build a CDC feed from the rows changed by one job run.

    Each changed key is assigned one of the log `positions`. Their step must be at least two, since
    an after-image immediately follows its before-image. Assignment is deterministic and stays near
    the start of the range. If `change.serial` is set, it numbers the rows without a shuffle.
    Otherwise keys are hashed into buckets and numbered independently within each bucket.
    """
    feeds = []
    if change.updated is not None:
        feeds.append(
            as_feed_rows(
                change.updated, *change.updated.drop("before", "after").columns
            )
        )
    for op, df in ((INSERT, change.inserted), (DELETE, change.deleted)):
        if df is not None:
            feeds.append(df.withColumn("op", F.lit(op)))
    rank_in_bucket = (
        F.dense_rank().over(Window.partitionBy("_lane").orderBy(*key)).cast("long") - 1
    )
    change_seq = (
        rank_in_bucket * _LOG_BUCKETS + F.col("_lane")
        if change.serial is None
        else change.serial
    )
    image_offset = (F.col("op") == UPDATE_AFTER).cast("long")
    return (
        union_all(feeds)
        .withColumn("_lane", _lane(key))
        .select(
            (change_seq * positions.step + positions.start + image_offset).alias(
                "change_id"
            ),
            "op",
            F.lit(job_seq).cast("long").alias("job_seq"),
            moment(changed_at).alias("changed_at"),
            moment(changed_at).alias("captured_at"),
            *change.table.columns,
        )
    )


def summarize_changes(feed: DataFrame, executed_at: datetime) -> DataFrame:
    """Return one row with a job run's `rows_affected` and `executed_at`. Updates count once."""
    return feed.agg(
        F.count_if(is_state_change()).alias("rows_affected"),
        moment(executed_at).alias("executed_at"),
    )
