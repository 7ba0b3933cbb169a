"""Set-based insert, update and delete. Each returns a `TableChange`; inputs are not modified."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import moment
from orderflow.operators.changes import (
    TableChange,
    conform_to_schema,
    partition_by_log_bucket,
    with_change_sequence,
)
from orderflow.operators.skew import salted_join
from orderflow.session import materialize

# Dictionary encoding costs more than it saves for intermediate data used by a single job.
_SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}


def insert_rows(
    table: DataFrame, new_rows: DataFrame, serial: Column | None = None
) -> TableChange:
    """Append `new_rows`, dropping extra columns and filling missing columns with null."""
    inserted = conform_to_schema(new_rows, table.schema)
    return TableChange(table.union(inserted), inserted=inserted, serial=serial)


def append_with_keys(
    table: DataFrame, new_rows: DataFrame, key: str, high_water: int
) -> tuple[TableChange, DataFrame]:
    """Append `new_rows` with sequential surrogate keys above `high_water`, in `position` order.

    Also returns `new_rows` with their assigned keys, for building child rows.
    """
    keyed = new_rows.withColumn(key, F.col("position") + (high_water + 1))
    return insert_rows(table, keyed, serial=F.col(key) - (high_water + 1)), keyed


def _build_update_columns(
    target: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    modified_at: datetime,
) -> dict[str, Column]:
    """Build update expressions for the assigned columns and, if present, `modified_date`."""
    dtypes = dict(target.dtypes)
    if unknown_cols := set(assignments) - set(dtypes):
        raise ValueError(f"no such columns: {sorted(unknown_cols)}")
    audit_cols = (
        {"modified_date": moment(modified_at)} if "modified_date" in dtypes else {}
    )
    return {
        column: F.when(condition, value.cast(dtypes[column])).otherwise(F.col(column))
        for column, value in {**audit_cols, **assignments}.items()
    }


def _update(
    df: DataFrame,
    target: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    modified_at: datetime,
    serial: Column | None = None,
) -> TableChange:
    """Apply an update to `df`, which has the columns of `target` plus any helper columns.

    `serial` is an optional helper column holding the sequence number of each changed row.
    """
    row_image = f"struct({', '.join(f'`{column}`' for column in target.columns)})"
    applied = df.withColumns(
        {"_hit": condition, "_before": F.expr(row_image)}
    ).withColumns(
        _build_update_columns(target, F.col("_hit"), assignments, modified_at)
    )
    image_cols = [F.col("_before").alias("before"), F.expr(row_image).alias("after")]
    updated = applied.filter("_hit").select(
        image_cols if serial is None else [*image_cols, serial]
    )
    table = conform_to_schema(applied, target.schema)
    return TableChange(table, updated=updated, serial=serial, extended=applied)


def update_where(
    table: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    modified_at: datetime,
) -> TableChange:
    """Apply `assignments` and set `modified_date` on the rows matching `condition`.

    The condition and all assignments are evaluated against the pre-update row.
    """
    return _update(table, table, condition, assignments, modified_at)


def update_by_keys(
    table: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    modified_at: datetime,
    guard: Column | None = None,
) -> TableChange:
    """Update rows that match `keys` and satisfy `guard`, ignoring duplicate and unmatched keys."""
    distinct_keys = keys.select(*on).distinct().withColumn("_listed", F.lit(True))
    condition = F.col("_listed") if guard is None else F.col("_listed") & guard
    return _update(
        table.join(distinct_keys, list(on), "left"),
        table,
        condition,
        assignments,
        modified_at,
    )


def _materialize_update_join(
    table: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Materialize `table` joined to `updates`, with a `_serial` for rows `assignments` changes."""
    table = partition_by_log_bucket(table, key)
    updates = partition_by_log_bucket(updates, key)
    joined = salted_join(table, updates, ["_lane", *key], spread_by=key)
    is_changed = F.struct(*assignments) != F.struct(
        *[value.alias(c) for c, value in assignments.items()]
    )
    return materialize(with_change_sequence(joined, key, is_changed), _SCRATCH_OPTIONS)


def update_from(
    table: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    modified_at: datetime,
    otherwise: Column | None = None,
    row_key: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    in_bulk: bool = False,
) -> TableChange:
    """Update `columns` from the matching row of `source`, which must be unique on `on`.

    Unmatched rows are unchanged unless `otherwise` provides a default. Pass the table's primary key
    as `row_key` if the join key may be skewed. Rows whose values do not change, including
    `modified_date`, are not reported as updated. The `source` columns listed in `carry` appear only
    in `TableChange.extended`.

    Use `in_bulk` when updating most of a table by primary key. Rows are then shuffled once and
    materialized with change feed sequence numbers, so neither the table nor the feed needs another
    shuffle.
    """
    updates = source.select(*on, F.struct(*columns).alias("_source"), *carry)
    is_matched = F.isnotnull("_source")
    assignments = {
        c: F.when(is_matched, F.col("_source")[c]).otherwise(otherwise) for c in columns
    }
    condition = is_matched if otherwise is None else F.lit(True)
    if in_bulk:
        if row_key or table.select(*on).dtypes != source.select(*on).dtypes:
            raise ValueError(
                f"{on} must be the table's key, with the same types in the source"
            )
        joined = _materialize_update_join(
            table,
            updates,
            on,
            _build_update_columns(table, condition, assignments, modified_at),
        )
    else:
        joined = salted_join(table, updates, on, spread_by=row_key or on)
    change = _update(
        joined,
        table,
        condition,
        assignments,
        modified_at,
        F.col("_serial") if in_bulk else None,
    )
    return replace(change, updated=change.updated.filter("before <> after"))


def remap_foreign_keys(
    table: DataFrame,
    id_mapping: DataFrame,
    row_key: Sequence[str],
    modified_at: datetime,
) -> TableChange:
    """Remap a foreign key using the (old ID, new ID) pairs in `id_mapping`.

    The first column must be named after the foreign key column in `table` and hold unique values.
    """
    fk_col, _ = id_mapping.columns
    joined = salted_join(
        table, id_mapping.toDF(fk_col, "_new"), fk_col, spread_by=row_key
    )
    return _update(
        joined, table, F.isnotnull("_new"), {fk_col: F.col("_new")}, modified_at
    )


def delete_where(table: DataFrame, condition: Column) -> TableChange:
    """Delete the rows matching `condition`; rows where it evaluates to null are retained."""
    should_delete = F.coalesce(condition, F.lit(False))
    return TableChange(table.filter(~should_delete), deleted=table.filter(condition))


def _join_on_keys(
    table: DataFrame, keys: DataFrame, on: str, row_key: Sequence[str], how: str
) -> DataFrame:
    distinct_keys = keys.select(on).distinct()
    return conform_to_schema(
        salted_join(table, distinct_keys, on, how, spread_by=row_key), table.schema
    )


def filter_by_keys(
    table: DataFrame, keys: DataFrame, on: str, row_key: Sequence[str]
) -> DataFrame:
    """Return the rows whose `on` value is in `keys`. `row_key` is the table's primary key."""
    return _join_on_keys(table, keys, on, row_key, "semi")


def delete_by_keys(
    table: DataFrame, keys: DataFrame, on: str, row_key: Sequence[str]
) -> TableChange:
    """Delete the rows whose `on` value is in `keys`. `row_key` is the table's primary key."""
    remaining = _join_on_keys(table, keys, on, row_key, "anti")
    return TableChange(remaining, deleted=filter_by_keys(table, keys, on, row_key))


def delete_cascade(
    parent: DataFrame,
    child: DataFrame,
    keys: DataFrame,
    on: str,
    child_key: Sequence[str],
) -> tuple[TableChange, TableChange]:
    """Delete the rows matching `keys` from a parent table and its child table.

    The keys are materialized first so that both deletes use the same set and Spark knows its size.
    """
    keys = materialize(keys.select(on).distinct())
    return delete_by_keys(parent, keys, on, [on]), delete_by_keys(
        child, keys, on, child_key
    )
