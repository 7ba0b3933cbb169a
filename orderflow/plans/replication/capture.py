"""Change data capture: deliver the changes recorded by jobs to feed consumers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import EXTRACT_TIME, SEED
from orderflow.operators.changes import conform_to_schema, union_all
from orderflow.operators.counts import table_counts
from orderflow.plans.activity.cycle import run_change_cycle
from orderflow.schema import FEEDS, PRIMARY_KEYS, SCHEMAS, changes_of, feed_schema
from orderflow.session import run_in_parallel, materialize, scratch_folder
from orderflow.sources.files import Folder
from orderflow.sources.messages import MESSAGE_TABLES, feeds_to_messages, parse_messages
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_published, load_tables


def _get_changes_after(tables: Tables, table: str, job_seq: int) -> DataFrame:
    if changes_of(table) in tables:
        return tables[changes_of(table)].filter(F.col("job_seq") > job_seq)
    return conform_to_schema(tables[table].limit(0), feed_schema(table))


def _find_undelivered_changes(changes: DataFrame, inbox: str, feed: str) -> DataFrame:
    spark = changes.sparkSession
    if not Folder(spark, inbox).has(f"{feed}.parquet"):
        return changes
    min_change_id = changes.agg(F.min("change_id")).first()[0]
    delivered = load_tables(spark, inbox)[feed].filter(
        F.col("change_id") >= F.lit(min_change_id)
    )
    return materialize(changes.join(delivered, "change_id", "anti"))


def capture_changes(spark: SparkSession, source: str, *, inbox: str) -> DataFrame:
    """Append the changes published in `source` since the last capture to the feeds in `inbox`.

    Connects the jobs that modify tables to the streaming consumers. Delivery is append-only. Each
    capture records its start in a journal, so after an interruption the next run sends only the
    undelivered changes. Returns the number of rows delivered per feed.
    """
    tables = load_tables(spark, source)
    journal_path = f"{inbox}/_capture"
    progress = load_published(spark, journal_path).state
    delivered_seq = progress.get("job_seq", 0)
    published_seq = tables.state.get("job_seq", 0)
    if published_seq < delivered_seq:
        raise ValueError(
            f"{inbox} has the changes up to call {delivered_seq}, but {source} ends before it"
        )

    def save_progress(**state: object) -> None:
        staged = StagedVersion(spark, journal_path)
        staged.state.update(state)
        staged.publish()

    def deliver_changes(feed: str, changes: DataFrame) -> DataFrame:
        if progress.get("unfinished"):
            changes = _find_undelivered_changes(changes, inbox, feed)
        changes.write.mode("append").parquet(f"{inbox}/{feed}.parquet")
        return changes

    get_new_changes = partial(_get_changes_after, tables, job_seq=delivered_seq)
    feeds = {
        feed: conform_to_schema(get_new_changes(table), SCHEMAS[feed])
        for feed, table in FEEDS.items()
    }
    feeds["address_messages"] = feeds_to_messages(
        {table: get_new_changes(table) for table in MESSAGE_TABLES}
    )
    save_progress(unfinished=True)
    delivered = run_in_parallel(
        spark, [partial(deliver_changes, *feed) for feed in feeds.items()]
    )
    save_progress(unfinished=False, job_seq=published_seq)
    return table_counts(dict(zip(feeds, delivered)))


def list_delivered_changes(spark: SparkSession, source: str) -> DataFrame:
    """Combine an inbox's feeds and messages into one change log, with each row's primary key."""
    inbox = load_tables(spark, source)
    messages = parse_messages(inbox["address_messages"])
    feeds = [
        inbox[feed].withColumn("table_name", F.lit(table))
        for feed, table in FEEDS.items()
    ]
    key_exprs = [
        F.when(F.col("table_name") == table, F.concat_ws("/", *PRIMARY_KEYS[table]))
        for table in (*FEEDS.values(), *MESSAGE_TABLES)
    ]
    return union_all([*feeds, messages]).select(
        "change_id",
        "job_seq",
        "changed_at",
        "table_name",
        "op",
        F.coalesce(*key_exprs).alias("row_key"),
        "sales_order_id",
        "status",
        "phone",
    )


def run_captured_cycles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    inbox: str | None = None,
    cycles: int = 2,
    seed: int = SEED,
    start: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Run change cycles, delivering each cycle's changes to `inbox` before the next begins.

    Streaming queries can read `inbox` concurrently. Rerunning with the same arguments resumes
    where the job stopped. Returns the delivered changes, read back from `inbox`.
    """
    output = output or scratch_folder(spark, "cycle")
    inbox = inbox or scratch_folder(spark, "inbox")
    for cycle_index in range(cycles):
        run_change_cycle(
            spark, source, output, cycles=cycle_index + 1, seed=seed, start=start
        )
        capture_changes(spark, output, inbox=inbox)
    return list_delivered_changes(spark, inbox)
