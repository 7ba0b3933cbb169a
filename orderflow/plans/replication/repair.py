"""Repair change feeds with duplicates, missing rows and incorrect before images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.changes import (
    as_feed_rows,
    deduplicate_changes,
    is_state_change,
    is_delete,
)
from orderflow.operators.running import previous_non_null, with_running
from orderflow.operators.skew import salted_join
from orderflow.schema import PRIMARY_KEYS
from orderflow.sources.publish import write_table
from orderflow.sources.tables import load_tables

_LINEAGE_COLUMNS = ("source_change_id", "job_seq", "changed_at")


def rebuild_changes(table: DataFrame, feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rebuild each key's state transitions, starting from its row in `table`.

    Only the feed's state-changing rows are trusted. Operations and before images are recomputed
    from them, and no-op changes are dropped.
    """
    row_struct = F.struct(table.columns)
    state_changes = feed.filter(is_state_change()).withColumnRenamed(
        "change_id", "source_change_id"
    )
    after_images = state_changes.select(
        *key, *_LINEAGE_COLUMNS, F.when(~is_delete(), row_struct).alias("after")
    )
    with_previous = with_running(
        deduplicate_changes(after_images),
        key,
        _LINEAGE_COLUMNS[:1],
        state_changes,
        last=previous_non_null(F.struct("after")),
    )
    initial_states = table.select(*key, row_struct.alias("initial"))
    transitions = (
        salted_join(
            with_previous,
            initial_states,
            key,
            spread_by="source_change_id",
            keys_like=state_changes,
        )
        .withColumn("before", F.expr("IF(last IS NULL, initial, last.after)"))
        .filter("before IS DISTINCT FROM after")
    )
    return as_feed_rows(transitions, *_LINEAGE_COLUMNS).select(
        _LINEAGE_COLUMNS[0], "op", *_LINEAGE_COLUMNS[1:], *table.columns
    )


def repair_change_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "order_headers",
    feed: str = "order_header_feed",
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Repair a feed so consumers can add after images and subtract before images without drift.

    The result is written to `repaired_changes` and replays to the same table as the original feed.
    Both images of an update carry the `source_change_id` of the row that produced them.
    """
    tables = load_tables(spark, source)
    changes = rebuild_changes(tables[table], tables[feed], key or PRIMARY_KEYS[table])
    return write_table("repaired_changes", changes, output)
