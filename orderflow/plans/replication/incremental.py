"""Incremental extracts and loads by `modified_date`, with reconciliation for missed changes."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.rows import matching_condition_names, row_identifier_columns
from orderflow.functions.times import moment
from orderflow.operators.changes import (
    join_fingerprints,
    as_upserts,
    diff_snapshots,
    modified_between,
    union_all,
)
from orderflow.schema import PRIMARY_KEYS, MUTABLE_TABLES, TIME
from orderflow.session import run_in_parallel, materialize
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables, load_published, load_tables


def get_watermark(tables: Tables, name: str) -> datetime | None:
    """Return the latest `modified_date` extracted from a table, or None if no rows have been."""
    watermark = tables.state.get("marks", {}).get(name)
    return watermark and datetime.fromisoformat(watermark)


def _observe_watermark(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that reports the maximum `modified_date` once `df` is written."""
    observation = Observation()
    return (
        df.observe(observation, F.max("modified_date").cast("string").alias("mark")),
        observation,
    )


def _advance_watermark(
    staged: StagedVersion, name: str, observation: Observation
) -> datetime | None:
    """Advance the watermark and return the latest `modified_date` just written, if any."""
    if not (timestamp_str := observation.get["mark"]):
        return None
    max_modified = datetime.fromisoformat(timestamp_str)
    watermark = max(max_modified, get_watermark(staged, name) or max_modified)
    staged.state.setdefault("marks", {})[name] = watermark.isoformat()
    return max_modified


def incremental_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    since: datetime | None = datetime(2024, 10, 1),
    until: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Extract rows modified after `since` and up to `until` from every mutable table.

    With `since=None`, each table resumes from its stored watermark. The rows overwrite the same
    period in `output`, so overlapping or repeated windows create no duplicates. Rows and watermarks
    are published atomically. Hard deletes are not detected. Returns the extracted keys.
    """
    tables = load_tables(spark, source, verify=True)
    staged = StagedVersion(spark, output)

    def extract_increment(name: str) -> DataFrame:
        watermark = get_watermark(staged, name)
        start = since or watermark
        if watermark and start < watermark:
            before_window = modified_between(staged[name], None, start)
            after_window = modified_between(staged[name], max(start, until), None)
            staged.replace(name, before_window.union(after_window))
        increment, observation = _observe_watermark(
            modified_between(tables[name], start, until)
        )
        written = staged.append(name, increment)
        next_watermark = moment(
            _advance_watermark(staged, name, observation) or until
        ).alias("next_mark")
        return written.select(
            *row_identifier_columns(name), "modified_date", next_watermark
        )

    extracts = run_in_parallel(
        spark, [partial(extract_increment, name) for name in MUTABLE_TABLES]
    )
    staged.publish()
    return union_all(extracts)


def initialize_replica(name: str, snapshot: DataFrame, output: str) -> Tables:
    """Initialize a table replica from a full snapshot, unless it already exists in `output`."""
    staged = StagedVersion(snapshot.sparkSession, output)
    if name in staged:
        return load_published(staged.spark, output)
    replica, observation = _observe_watermark(
        snapshot.withColumn("loaded_at", F.lit(None).cast(TIME))
    )
    staged.replace(name, replica)
    _advance_watermark(staged, name, observation)
    return staged.publish()


def load_increment(
    name: str, source: DataFrame, key: Sequence[str], output: str, at: datetime
) -> Tables:
    """Upsert the rows of `source` modified after the stored watermark into the replica.

    The rows and new watermark are published atomically. A load is a no-op unless `at` is later
    than the previous load, so an interrupted series of loads can safely be rerun from the start.
    """
    staged = StagedVersion(source.sparkSession, output)
    last_load = staged.state.setdefault("loads", {}).get(name)
    if last_load and at <= datetime.fromisoformat(last_load):
        return load_published(staged.spark, output)
    increment = modified_between(source, get_watermark(staged, name), None)
    upserts, observation = _observe_watermark(
        as_upserts(increment.withColumn("loaded_at", moment(at)))
    )
    staged.patch(name, upserts, key)
    _advance_watermark(staged, name, observation)
    staged.state["loads"][name] = at.isoformat()
    return staged.publish()


def reconcile(copy: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between a replica and its source, with the columns affected.

    Nearly all rows match, so fingerprints are compared first and full rows are shuffled only for
    the mismatches.
    """
    fingerprints = join_fingerprints(copy, source, key)
    mismatched_keys = materialize(
        fingerprints.filter("before IS DISTINCT FROM after").select(*key)
    )
    copy, source = (
        df.join(mismatched_keys, list(key), "semi") for df in (copy, source)
    )

    diff_conditions = {
        c: F.expr(f"before.`{c}` IS DISTINCT FROM after.`{c}`") for c in copy.columns
    }
    in_copy = F.isnotnull("before")
    in_source = F.isnotnull("after")
    unmatched_finding = F.when(~in_source, "only_in_copy").when(
        ~in_copy, "only_in_source"
    )
    differing_columns = F.when(
        in_copy & in_source,
        F.array_join(matching_condition_names(diff_conditions), ","),
    )
    return diff_snapshots(copy, source, key).select(
        *key,
        unmatched_finding.otherwise("differs").alias("finding"),
        differing_columns.alias("differing_columns"),
        F.col("before.modified_date").alias("copy_modified"),
        F.col("after.modified_date").alias("source_modified"),
    )


def load_modified_rows(
    spark: SparkSession, source: str, output: str, *, table: str, at: datetime
) -> DataFrame:
    """Replicate a table to `output`: a full load on the first run, then incremental loads.

    Returns the replica, in which `loaded_at` is the `at` of the last upsert that wrote the row.
    """
    source_df = load_tables(spark, source, verify=True)[table]
    if table not in load_published(spark, output):
        return initialize_replica(table, source_df, output)[table]
    return load_increment(table, source_df, PRIMARY_KEYS[table], output, at)[table]


def reconcile_tables(
    spark: SparkSession, source: str, *, copy: str, table: str
) -> DataFrame:
    """Compare a table with its replica in another folder to detect missed deletes and updates."""
    source_df = load_tables(spark, source)[table]
    replica_df = load_tables(spark, copy)[table].select(source_df.columns)
    return reconcile(replica_df, source_df, PRIMARY_KEYS[table])
