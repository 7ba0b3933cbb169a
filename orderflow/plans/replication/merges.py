"""Merge change feeds into tables and derive feeds from snapshot diffs."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import FEED_END
from orderflow.functions.times import day_of, moment
from orderflow.operators.changes import (
    join_fingerprints,
    apply_changes,
    as_feed_rows,
    diff_snapshots,
    deduplicate_changes,
    is_state_change,
    is_delete,
    union_all,
)
from orderflow.plans.activity.calls import (
    high_water_marks,
    max_id_aggregates,
    save_high_water_marks,
)
from orderflow.schema import FEEDS, INSERT, PRIMARY_KEYS, MUTABLE_TABLES
from orderflow.session import ObservedFrame, scratch_folder
from orderflow.sources.publish import StagedVersion, write_table, write_tables
from orderflow.sources.tables import Tables, load_published, load_tables


def merge_feeds(
    staged: StagedVersion,
    feeds: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS,
) -> None:
    """Merge each feed into its table, saving ID high-water marks so deleted IDs are never reused.

    Maximum IDs are observed during the merges. Only inputs without observed metrics need an
    extra scan.
    """
    base_tables = staged.only(*staged.layouts)
    observed_tables = {
        name: ObservedFrame(base_tables[name], **max_id_aggregates(name, *feeds))
        for name in feeds
    }
    observed_feeds = {
        name: ObservedFrame(feed, **max_id_aggregates(name, name))
        for name, feed in feeds.items()
    }
    staged.replace_all(
        {
            name: apply_changes(
                observed_tables[name].rows, observed_feeds[name].rows, keys[name]
            )
            for name in feeds
        }
    )

    table_metrics = {name: table.results() for name, table in observed_tables.items()}
    feed_metrics = {name: feed.results() for name, feed in observed_feeds.items()}
    tables_to_scan = base_tables.only(
        *[name for name in base_tables.layouts if not table_metrics.get(name)]
    )
    feeds_to_scan = {
        name: feed for name, feed in feeds.items() if not feed_metrics[name]
    }
    known_max_ids = [*table_metrics.values(), *feed_metrics.values()]
    save_high_water_marks(
        staged,
        high_water_marks(tables_to_scan, *feeds, known=known_max_ids, **feeds_to_scan),
    )


def merge_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str,
    feed: str,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Merge a change feed into its table on `key`, which defaults to the table's primary key."""
    tables = load_tables(spark, source, verify=True)
    staged = StagedVersion(spark, output, tables)
    merge_feeds(staged, {table: tables[feed]}, {table: key or PRIMARY_KEYS[table]})
    return staged.publish()[table]


def apply_order_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the header feed into the order headers and return the merged table."""
    return merge_feed(
        spark, source, output, table="order_headers", feed="order_header_feed"
    )


def compare_versions(old: Tables, new: Tables, name: str) -> DataFrame:
    """Return one row counting a table's rows per version and its added, changed and removed keys."""
    if old.layouts[name] == new.layouts[name]:
        comparison = old[name].selectExpr("true AS before", "true AS after")
    else:
        comparison = join_fingerprints(old[name], new[name], PRIMARY_KEYS[name])
    return comparison.selectExpr(
        f"'{name}' AS table_name",
        "count(before) AS rows_before",
        "count_if(before IS NULL) AS added",
        "count_if(before <> after) AS changed",
        "count_if(after IS NULL) AS removed",
        "count(after) AS rows_after",
    )


def publish_table_version(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all feeds to the mutable tables and publish them atomically as one version.

    An empty `output` is first initialized with the unmodified source tables. The job is idempotent:
    the same feed files are published only once, and new files produce a new version. Returns a
    per-table summary of the differences from the previous version.
    """
    source_tables = load_tables(spark, source, verify=True)
    output = output or scratch_folder(spark, "versions")
    current = load_published(spark, output)
    if not current.version:
        initial_tables = {name: source_tables[name] for name in MUTABLE_TABLES}
        current = write_tables(initial_tables, output, source_tables.only())

    feeds = {table: source_tables[feed] for feed, table in FEEDS.items()}
    feed_files = sorted(path for feed in feeds.values() for path in feed.inputFiles())
    total_size = source_tables.folder.size(
        [part for feed in FEEDS for part in source_tables.layouts[feed].parts]
    )
    batch_hash = sha256(f"{feed_files}|{total_size}".encode()).hexdigest()
    if batch_hash not in current.state.get("published_feeds", {}):
        staged = StagedVersion(spark, output)
        merge_feeds(staged, feeds)
        staged.state.setdefault("published_feeds", {})[batch_hash] = staged.version
        current = staged.publish()

    version = current.state["published_feeds"][batch_hash]
    old, new = (
        load_published(spark, output, number) for number in (version - 1, version)
    )
    return union_all([compare_versions(old, new, name) for name in MUTABLE_TABLES])


def write_snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    output: str | None = None,
    *,
    job_seq: int,
    at: datetime,
) -> DataFrame:
    """Write and return the diff between two snapshots of a table as a change feed."""
    changes = as_feed_rows(diff_snapshots(old, new, key)).select(
        "op",
        F.lit(job_seq).cast("long").alias("job_seq"),
        moment(at).alias("changed_at"),
        *old.columns,
    )
    return write_table("derived_changes", changes, output)


def derive_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    newer: str,
    table: str,
    job_seq: int = 1,
    at: datetime = FEED_END,
) -> DataFrame:
    """Derive a change feed by diffing a table against its snapshot in the folder `newer`."""
    old, new = (load_tables(spark, folder)[table] for folder in (source, newer))
    return write_snapshot_diff(
        old, new, PRIMARY_KEYS[table], output, job_seq=job_seq, at=at
    )


def compact_daily_changes(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key and `change_day`, with its `net_op` and `changes` count.

    Rows inserted and then deleted on the same day are omitted.
    """
    non_key_columns = [column for column in feed.columns if column not in key]
    daily_changes = (
        deduplicate_changes(feed.filter(is_state_change()))
        .groupBy(*key, day_of("changed_at").alias("change_day"))
        .agg(
            F.count("*").alias("changes"),
            (F.min_by("op", "change_id") != INSERT).alias("existed"),
            F.max_by(F.struct(non_key_columns), "change_id").alias("last"),
        )
        .select("*", "last.*")
    )
    existed_before = F.col("existed")
    exists_after = ~is_delete()
    net_op = (
        F.when(existed_before & exists_after, "update")
        .when(exists_after, "insert")
        .otherwise("delete")
    )
    return (
        daily_changes.filter(existed_before | exists_after)
        .withColumn("net_op", net_op)
        .drop("existed", "last")
    )


def net_order_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compact the header feed to at most one change per order and day, partitioned by day."""
    net_changes = compact_daily_changes(
        load_tables(spark, source)["order_header_feed"], PRIMARY_KEYS["order_headers"]
    )
    return write_table(
        "net_order_changes", net_changes, output, "change_day"
    ).selectExpr(
        "sales_order_id",
        "change_day",
        "net_op",
        "changes",
        "change_id AS last_change_id",
        "customer_id",
        "status",
        "sub_total",
        "modified_date",
    )
