"""Tests for table mutations and for building and replaying change data capture (CDC) feeds."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.operators.changes import (
    apply_changes,
    build_change_feed,
    summarize_changes,
    modified_between,
    compute_patch,
)
from orderflow.operators.mutate import (
    append_with_keys,
    delete_cascade,
    delete_where,
    update_by_keys,
    update_from,
    update_where,
)
from orderflow.schema import OPS
from tests.support.checks import assert_same_rows
from tests.support.tables import DEFAULT_TIMESTAMP, collect_sorted_rows

NOW = datetime(2025, 6, 1)
VALUES = st.none() | st.sampled_from(["", "a", "A"])
SNAPSHOTS = st.dictionaries(st.integers(0, 5), VALUES)
FEW_EXAMPLES = settings(max_examples=10, deadline=None, derandomize=True, database=None)


@pytest.fixture
def table(spark):
    rows = [
        (1, 10, 11, DEFAULT_TIMESTAMP),
        (2, 20, 21, DEFAULT_TIMESTAMP),
        (3, None, 31, DEFAULT_TIMESTAMP),
    ]
    return spark.createDataFrame(
        rows, "id long, a int, b int, modified_date timestamp_ntz"
    )


def test_update_reads_pre_update_values_and_skips_null_conditions(table):
    change = update_where(
        table, F.col("a") < 11, {"a": F.col("b"), "b": F.col("a")}, NOW
    )
    assert collect_sorted_rows(change.table) == [
        (1, 11, 10, NOW),
        *collect_sorted_rows(table)[1:],
    ]


def test_update_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="nowhere"):
        update_where(table, F.lit(True), {"nowhere": F.lit(1)}, NOW)


def test_duplicate_keys_update_row_once(spark, table):
    keys_df = spark.createDataFrame([(2,), (2,), (99,), (None,)], "id long")
    change = update_by_keys(table, keys_df, ["id"], {"a": F.col("a") + 1}, NOW)
    assert collect_sorted_rows(change.table, "id", "a") == [(1, 10), (2, 21), (3, None)]


def test_update_from_writes_source_nulls_and_preserves_unmatched_rows(spark, table):
    source_df = spark.createDataFrame([(1, None), (3, 7)], "id long, a int")
    change = update_from(table, source_df, ["id"], ["a"], NOW)
    assert collect_sorted_rows(change.table, "id", "a") == [(1, None), (2, 20), (3, 7)]


@pytest.mark.parametrize("default", [None, 0])
def test_bulk_and_standard_updates_produce_same_table_and_change_feed(
    strained, table, default
):
    # Use more keys than the change log has buckets, with null keys, duplicate keys and unchanged rows.
    target_df = strained.range(80_000).selectExpr(
        "nullif(id % 70000, 5) AS id",
        "CAST(nullif(id % 3, 2) AS int) AS a",
        "0 AS b",
        f"CAST(IF(id % 7 = 0, '{DEFAULT_TIMESTAMP}', '{NOW}') AS timestamp_ntz) AS modified_date",
    )
    target_df = target_df.union(table).union(table)
    source_df = strained.range(0, 90_000, 2).selectExpr(
        "nullif(id, 8) AS id", "CAST(nullif(id % 5, 4) AS int) AS a"
    )
    default_col = None if default is None else F.lit(default)
    standard, bulk = (
        update_from(
            target_df, source_df, ["id"], ["a"], NOW, default_col, in_bulk=in_bulk
        )
        for in_bulk in (False, True)
    )
    assert_same_rows(bulk.table, standard.table)
    feeds = [
        build_change_feed(change, ["id"], 1, NOW, range(0, 10**9, 2))
        for change in (bulk, standard)
    ]
    assert feeds[0].dtypes == feeds[1].dtypes
    assert_same_rows(*feeds)


def test_bulk_update_rejects_mismatched_key_types(spark, table):
    source_df = spark.createDataFrame([(1, 7)], "id int, a int")
    with pytest.raises(ValueError, match="same types"):
        update_from(table, source_df, ["id"], ["a"], NOW, in_bulk=True)


def test_cascade_delete_removes_matching_orphan_rows(spark, table):
    children_df = spark.createDataFrame([(7, 1), (8, 2), (9, 4)], "child long, id long")
    keys_df = spark.createDataFrame([(1,), (1,), (4,)], "id long")
    parent, child = delete_cascade(table, children_df, keys_df, "id", ["child"])
    assert collect_sorted_rows(parent.table, "id") == [(2,), (3,)]
    assert (collect_sorted_rows(child.table), collect_sorted_rows(child.deleted)) == (
        [(8, 2)],
        [(7, 1), (9, 4)],
    )


def test_replaying_successive_change_feeds_reproduces_final_table(spark, table):
    inserted, _ = append_with_keys(
        table, spark.range(70_000).toDF("position"), "id", high_water=50
    )
    updated = update_where(inserted.table, F.col("id") % 2 == 0, {"b": F.lit(0)}, NOW)
    deleted = delete_where(updated.table, F.col("a") > 10)
    feeds = [
        build_change_feed(change, ["id"], n, NOW, range(n * 10**7, (n + 1) * 10**7, 2))
        for n, change in enumerate((inserted, updated, deleted), 1)
    ]
    combined_df = feeds[0].union(feeds[1]).union(feeds[2])

    assert_same_rows(apply_changes(table, combined_df, ["id"]), deleted.table)
    assert combined_df.select("change_id").distinct().count() == combined_df.count()
    assert [tuple(summarize_changes(feed_df, NOW).first()) for feed_df in feeds] == [
        (70_000, NOW),
        (35_001, NOW),
        (1, NOW),
    ]


def test_adjacent_time_windows_do_not_overlap(table):
    assert modified_between(table, None, DEFAULT_TIMESTAMP).count() == 3
    assert modified_between(table, DEFAULT_TIMESTAMP, None).count() == 0


@FEW_EXAMPLES
@given(
    SNAPSHOTS,
    st.lists(st.tuples(st.sampled_from([*OPS, "other"]), st.integers(0, 5), VALUES)),
)
def test_apply_changes_matches_row_by_row_replay(spark, snapshot, changes):
    expected = dict(snapshot)
    for op, key, value in changes:
        if op == "delete":
            expected.pop(key, None)
        elif op in ("insert", "update_after"):
            expected[key] = value
    rows = [(change_id, *change) for change_id, change in enumerate(changes)]
    feed_df = spark.createDataFrame(
        rows[::-1] * 2, "change_id long, op string, id long, v string"
    )
    target_df = spark.createDataFrame(list(snapshot.items()), "id long, v string")
    assert collect_sorted_rows(apply_changes(target_df, feed_df, ["id"])) == sorted(
        expected.items()
    )


@FEW_EXAMPLES
@given(SNAPSHOTS, SNAPSHOTS)
def test_patch_transforms_old_snapshot_into_new(spark, old_snapshot, new_snapshot):
    old_df, new_df = (
        spark.createDataFrame(list(s.items()), "id long, v string")
        for s in (old_snapshot, new_snapshot)
    )
    patch_df = compute_patch(old_df, new_df, ["id"]).withColumn("change_id", F.lit(1))
    assert collect_sorted_rows(apply_changes(old_df, patch_df, ["id"])) == sorted(
        new_snapshot.items()
    )
