"""State management for micro-batches with at-least-once, out-of-order delivery."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.changes import (
    as_upserts,
    conform_to_schema,
    latest_changes,
    union_all,
)
from orderflow.operators.skipping import prune_by_key_ranges
from orderflow.schema import DELETE, ID
from orderflow.session import run_in_parallel, materialize
from orderflow.sources.publish import StagedVersion


def first_seen(
    draft: StagedVersion,
    ledger: str,
    rows: DataFrame,
    identity: Sequence[str] = ("change_id",),
    partition_by: str | None = None,
) -> DataFrame:
    """Deduplicate `rows`, then append and return those not already in the `ledger` table.

    Rows with equal `identity` must be exact duplicates. IDs increase over time, so filtering the
    ledger to the batch's ID range lets the scan skip nearly all of its row groups.
    """
    identity = list(identity)
    new_rows = rows.distinct()
    if draft.has_files(ledger):
        range_cols = [identity[0], partition_by] if partition_by else identity[:1]
        ranges = rows.agg(
            *[F.array(F.min(name), F.max(name)) for name in range_cols]
        ).first()
        pruned_ledger = draft[ledger]
        for name, (low, high) in zip(range_cols, ranges):
            pruned_ledger = pruned_ledger.filter(F.col(name).between(low, high))
        duplicates = pruned_ledger.join(
            rows.select(identity).distinct(), identity, "semi"
        )
        new_rows = new_rows.join(duplicates, identity, "anti")
    return draft.append(ledger, new_rows, partition_by)


def follow_feed(
    draft: StagedVersion, table: str, batch: DataFrame, key: str
) -> DataFrame:
    """Merge a change feed batch into `table` and return the changes that were applied.

    `<table>_applied` tracks the last applied change ID per key, including deletes, so a duplicate
    or stale change cannot overwrite a row or restore a deleted one.
    """
    ledger = f"{table}_applied"
    latest = latest_changes(
        batch.select("change_id", "op", *draft.schema(table).names), [key]
    )
    if ledger not in draft:
        draft.declare(ledger, f"{key} bigint, last_change_id bigint")
    if draft.has_files(ledger):
        latest = latest.join(
            prune_by_key_ranges(draft[ledger], batch, key), key, "left"
        )
        latest = latest.filter("(change_id <= last_change_id) IS NOT TRUE")
    ledger_upserts = as_upserts(latest.selectExpr(key, "change_id AS last_change_id"))
    patches = {table: latest, ledger: ledger_upserts}
    return run_in_parallel(
        draft.spark, [partial(draft.patch, *p, [key]) for p in patches.items()]
    )[0]


def lookup_stored_rows(
    draft: StagedVersion, table: str, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` whose key is in `lookup_keys`. The table must be unique on `key`."""
    rows = draft[table]
    if rows.schema[key[0]].dataType == ID:
        rows = prune_by_key_ranges(rows, lookup_keys, key[0])
    return rows.join(lookup_keys.select(*key).distinct(), list(key), "semi")


def compute_updated_totals(
    draft: StagedVersion, table: str, amounts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored totals plus the summed `amounts` for each group with a nonzero delta."""
    schema = draft.schema(table)
    measures = [name for name in schema.names if name not in key]
    sums = [F.sum(name).alias(name) for name in measures]
    deltas = conform_to_schema(
        conform_to_schema(amounts, schema).groupBy(*key).agg(*sums), schema
    )
    deltas = deltas.filter(" OR ".join(f"{name} <> 0" for name in measures))
    if not draft.has_files(table):
        return deltas
    deltas = materialize(deltas)
    return (
        deltas.unionByName(lookup_stored_rows(draft, table, deltas, key))
        .groupBy(*key)
        .agg(*sums)
    )


def add_to_totals(
    draft: StagedVersion, table: str, amounts: DataFrame, key: Sequence[str]
) -> None:
    """Add `amounts` to a table of totals, upserting only the affected groups."""
    draft.patch(
        table, as_upserts(compute_updated_totals(draft, table, amounts, key)), key
    )


def replace_by_keys(
    draft: StagedVersion,
    table: str,
    rows: DataFrame,
    affected_keys: DataFrame,
    key: Sequence[str],
) -> None:
    """Upsert `rows` and delete any key in `affected_keys` that has no replacement row."""
    deletes = affected_keys.select(*key).withColumns(
        {"op": F.lit(DELETE), "change_id": F.lit(0)}
    )
    upserts = as_upserts(rows).withColumn("change_id", F.lit(1))
    draft.patch(table, latest_changes(union_all([upserts, deletes]), key), key)
