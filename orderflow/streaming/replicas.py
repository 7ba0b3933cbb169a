"""Streaming jobs that replicate a change feed or its source table."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.times import day_of
from orderflow.schema import FEEDS, PRIMARY_KEYS
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import load_tables
from orderflow.streaming.runner import AVAILABLE_NOW, StreamOptions, run_stream
from orderflow.streaming.state import first_seen, follow_feed


def stream_apply_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: str = "order_detail_feed",
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Apply inserts, updates and deletes to a table replica, handling late and duplicate changes.

    Each batch writes only its own changes, but every version reads as the complete table.
    """
    table = FEEDS[feed]

    def initialize(draft: StagedVersion) -> None:
        draft.adopt(table, load_tables(spark, source))

    def process_batch(draft: StagedVersion, batch: DataFrame) -> None:
        follow_feed(draft, table, batch, *PRIMARY_KEYS[table])

    return run_stream(
        intake.read(spark, source, feed), output, intake, initialize, process_batch
    )[table]


def stream_land_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    intake: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Land every header change exactly once, with all its columns, partitioned by change day."""
    stream = intake.read(spark, source, "order_header_feed")
    stream = stream.withColumn("change_day", day_of("changed_at"))

    def initialize(draft: StagedVersion) -> None:
        draft.declare("landed_changes", stream.schema, partition_by="change_day")

    def process_batch(draft: StagedVersion, batch: DataFrame) -> None:
        first_seen(draft, "landed_changes", batch, partition_by="change_day")

    return run_stream(stream, output, intake, initialize, process_batch)[
        "landed_changes"
    ].select(
        "change_id",
        "change_day",
        "op",
        "job_seq",
        "changed_at",
        "captured_at",
        "sales_order_id",
        "status",
    )
