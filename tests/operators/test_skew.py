"""Salted joins and bucketed windows match unoptimized results and reduce partition skew."""

import random

import pytest
from pyspark.sql import functions as F

from orderflow.operators.quantiles import exact_percentiles
from orderflow.operators.running import (
    following,
    min_after,
    previous_non_null,
    sum_before,
    with_position,
    with_running,
)
from orderflow.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    build_hot_key_predicate,
    salted_join,
)
from tests.support.checks import assert_same_rows
from tests.support.tables import collect_sorted_rows, settings

ROW_COUNT = 120_000


@pytest.fixture
def lopsided(spark):
    """Yield skewed rows (a third have key 0) with AQE and automatic broadcast joins disabled."""
    overrides = {
        HOT_KEY_ROWS_SETTING: "5000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, overrides):
        yield spark.range(ROW_COUNT).withColumn(
            "key", F.expr("IF(id % 3 = 0, 0, id % 1000 + 1)")
        )


def max_partition_size(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(F.count(df.columns[-1]))
    return max(size for _, size in partition_sizes.collect())


def test_hot_key_predicate_matches_only_frequent_keys(lopsided):
    hot_rows = lopsided.filter(build_hot_key_predicate(lopsided, ["key"]))
    assert collect_sorted_rows(hot_rows.select("key").distinct()) == [(0,)]
    assert build_hot_key_predicate(lopsided, ["id"]) is None


def test_skew_handling_scales_to_many_hot_keys(spark, lopsided):
    df = lopsided.withColumn("key", F.col("id") % 1500)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "50"}):
        joined = salted_join(df, df.groupBy("key").count(), "key", spread_by="id")
        numbered = with_position(df, ["key"], ["id"])
    assert joined.filter("count = 80").count() == ROW_COUNT
    assert numbered.filter("position = id div 1500").count() == ROW_COUNT
    partitions_per_key = (
        joined.select("key", F.spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key.filter("count > 1").count() == 1500


def test_salted_join_reduces_partition_skew(lopsided):
    key_counts = lopsided.groupBy("key").count()
    assert max_partition_size(lopsided.join(key_counts, "key")) > ROW_COUNT / 3
    assert (
        max_partition_size(salted_join(lopsided, key_counts, "key", spread_by="id"))
        < ROW_COUNT / 8
    )


@pytest.mark.parametrize("key", [["key"], []])
def test_bucketed_window_reduces_partition_skew(lopsided, key):
    assert max_partition_size(with_position(lopsided, key, ["id"])) < ROW_COUNT / 6


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    keys = [1] * 30 + [None] * 10 + [2] * 10 + [3, 4]
    left = strained.createDataFrame(list(enumerate(keys)), "id long, key long")
    right = strained.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key long, v string"
    )
    assert_same_rows(
        salted_join(left, right, "key", how, spread_by="id"),
        left.join(right, "key", how),
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), "id", "full", spread_by="id")


@pytest.mark.parametrize("key", [["key"], []])
def test_running_aggregates_match_python_reference(strained, key):
    rng = random.Random(3)
    positions = rng.sample([*range(-50, 200), *range(2**62, 2**62 + 30), -(2**63)], 200)
    rows = [
        (rng.choice([1, 1, 1, 2, None, pos]), pos, rng.choice([None, None, pos % 17]))
        for pos in sorted(positions)
    ]
    expected = []
    for group, pos, value in rows:
        group_rows = [
            (p, v) for g, p, v in rows if v is not None and (not key or g == group)
        ]
        before = [v for p, v in group_rows if p < pos]
        after = [v for p, v in group_rows if p > pos]
        preceding_aggs = (before[-1], sum(before)) if before else (None, None)
        expected.append(
            (pos, *preceding_aggs, *((after[0], min(after)) if after else (None, None)))
        )

    df = strained.createDataFrame(
        rng.sample(rows, len(rows)), "key long, place long, v long"
    )
    aggs = {
        "a": previous_non_null("v"),
        "b": sum_before("v"),
        "c": following("v"),
        "d": min_after("v"),
    }
    assert (
        collect_sorted_rows(with_running(df, key, ["place"], **aggs), "place", *aggs)
        == expected
    )


def test_exact_percentiles_use_nearest_rank(strained):
    counts = [("a", value, 1) for value in range(1, 201)] + [
        ("b", -4, 99),
        ("b", 9, 1),
        ("b", None, 7),
    ]
    histogram = strained.createDataFrame(counts, "key string, value long, n long")
    actual = exact_percentiles(
        histogram, ["key"], "value", "n", {"p50": 50, "p99": 99, "top": 100}
    )
    assert collect_sorted_rows(actual) == [("a", 100, 198, 200), ("b", -4, -4, 9)]
