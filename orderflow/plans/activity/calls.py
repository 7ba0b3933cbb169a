"""Shared helpers for mutation jobs: sequencing, id allocation, change feeds and audit records."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orderflow.functions.draws import Seed
from orderflow.operators.changes import (
    TableChange,
    build_change_feed,
    summarize_changes,
    union_all,
)
from orderflow.schema import FOREIGN_KEYS, PRIMARY_KEYS, MUTABLE_TABLES, changes_of
from orderflow.session import run_in_parallel
from orderflow.sources.publish import StagedVersion
from orderflow.sources.tables import Tables

# Include foreign keys so that a new row never reuses an id that an orphaned row still references.
_ID_COLUMNS_BY_TABLE = {
    name: [
        (name, *key),
        *[(child, column) for child, column, parent in FOREIGN_KEYS if parent == name],
    ]
    for name, key in PRIMARY_KEYS.items()
    if name in MUTABLE_TABLES and len(key) == 1
}

# A new change log starts above the change ids used by the feeds included in an extract.
FIRST_CHANGE_ID = 10**13


@dataclass(frozen=True)
class Call:
    """Metadata for a single run of a mutation job."""

    job_name: str
    job_seq: int
    at: datetime
    first_change_id: int

    @classmethod
    def following(cls, tables: Tables, job_name: str, at: datetime) -> "Call":
        """Return the next job run after the one that produced `tables`."""
        first_change_id = tables.state.get("next_change_id", FIRST_CHANGE_ID)
        return cls(job_name, tables.state.get("job_seq", 0) + 1, at, first_change_id)

    def feed(self, name: str, change: TableChange) -> DataFrame:
        """Build this run's change feed for one table. Change ids are interleaved across tables."""
        start = self.first_change_id + 2 * MUTABLE_TABLES.index(name)
        change_ids = range(start, 2**63, 2 * len(MUTABLE_TABLES))
        return build_change_feed(
            change, PRIMARY_KEYS[name], self.job_seq, self.at, change_ids
        )

    def seed(self, seed: Seed) -> Seed:
        """Derive a per-run seed so that successive runs do not always sample the same rows."""
        return f"{seed}/{self.job_name}/{self.job_seq}"


@dataclass(frozen=True)
class JobResult:
    """A job's changes per table, primary table first, and the resulting id high-water marks.

    `reports` are additional tables to publish in the same version. They have no change feed.
    """

    changes: Mapping[str, TableChange]
    high_water: Mapping[str, int] = field(default_factory=dict)
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def max_id_aggregates(table: str, *names: str) -> dict[str, Column]:
    """Return a max-id aggregate over `table` for each named table whose ids it can contain."""
    max_exprs = {
        name: [
            F.max(column)
            for id_table, column in _ID_COLUMNS_BY_TABLE.get(name, [])
            if id_table == table
        ]
        for name in names
    }
    return {
        name: F.array_max(F.array(*exprs)) for name, exprs in max_exprs.items() if exprs
    }


def high_water_marks(
    tables: Tables,
    *names: str,
    known: Iterable[Mapping[str, int | None]] = (),
    **feeds: DataFrame,
) -> dict[str, int]:
    """Return the highest id ever issued per table, including deleted rows, or 0 if there is none.

    Also considers the ids in any `feeds`, keyed by table name, and in `known`, which holds the
    results of `max_id_aggregates` for rows that have already been read.
    """
    names = [
        name
        for name in {**dict.fromkeys(names), **feeds}
        if name in _ID_COLUMNS_BY_TABLE
    ]
    id_sources = [
        (name, feeds[name], *PRIMARY_KEYS[name]) for name in names if name in feeds
    ]
    for name in names:
        id_sources += [
            (name, tables[table], col)
            for table, col in _ID_COLUMNS_BY_TABLE[name]
            if table in tables
        ]
    seen_ids = list(tables.state.get("high_water", {}).items())
    seen_ids += [
        (name, id_) for ids in known for name, id_ in ids.items() if id_ is not None
    ]
    if id_sources:
        max_id_dfs = [
            df.selectExpr(f"'{n}' AS name", f"max({c}) AS id")
            for n, df, c in id_sources
        ]
        seen_ids += union_all(max_id_dfs).dropna().collect()
    return {
        name: max((id_ for table, id_ in seen_ids if table == name), default=0)
        for name in names
    }


def save_high_water_marks(staged: StagedVersion, max_ids: Mapping[str, int]) -> None:
    """Record `max_ids` in the staged version's state so that later jobs do not reuse those ids."""
    staged.state.setdefault("high_water", {}).update(max_ids)


def stage_changes(
    staged: StagedVersion, job_run: Call, result: JobResult
) -> dict[str, DataFrame]:
    """Write the changed tables and their change feeds; return this run's stored feed per table.

    Tables with insert-only changes are appended to rather than rewritten.
    """

    def is_insert_only(change: TableChange) -> bool:
        return change.updated is None and change.deleted is None

    observations = {name: Observation() for name in result.changes}

    def append_changes(name: str, change: TableChange) -> DataFrame:
        if is_insert_only(change):
            change = replace(change, inserted=staged.append(name, change.inserted))
        feed = job_run.feed(name, change).observe(
            observations[name], F.max("change_id").alias("id")
        )
        return staged.append(changes_of(name), feed)

    changes = result.changes.items()
    feed_tasks = [partial(append_changes, name, change) for name, change in changes]
    rewrite_tasks = [
        partial(staged.replace, n, c.table) for n, c in changes if not is_insert_only(c)
    ]
    report_tasks = [
        partial(staged.replace, *report) for report in result.reports.items()
    ]
    written_dfs = run_in_parallel(
        staged.spark, feed_tasks + rewrite_tasks + report_tasks
    )
    max_change_id = max(
        obs.get["id"] or job_run.first_change_id for obs in observations.values()
    )
    staged.state.update(job_seq=job_run.job_seq, next_change_id=max_change_id + 1)
    save_high_water_marks(staged, result.high_water)
    return dict(zip(result.changes, written_dfs))


def build_audit_record(job_run: Call, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Build one audit row with the run's timestamp and its primary table's affected row count."""
    return summarize_changes(next(iter(feeds.values())), job_run.at).selectExpr(
        f"{job_run.job_seq}L AS job_seq",
        f"'{job_run.job_name}' AS job_name",
        "executed_at",
        "rows_affected",
    )


def commit(
    tables: Tables, output: str | None, job_run: Call, result: JobResult
) -> tuple[Tables, dict[str, DataFrame]]:
    """Publish tables, feeds and the audit record as one version; return it and the new feed rows."""
    staged = StagedVersion(tables.spark, output, tables)
    feeds = stage_changes(staged, job_run, result)
    staged.append("receipts", build_audit_record(job_run, feeds))
    return staged.publish(), feeds
