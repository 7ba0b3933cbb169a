"""Tests for sampling, row generation and random selection from candidate pools."""

import pytest
from pyspark.sql import functions as F

from orderflow.functions.draws import Draws
from orderflow.operators import picks
from orderflow.operators.generate import draw_count, fan_out, generate_rows, repeat_rows
from orderflow.operators.picks import (
    SMALL_DRAW_THRESHOLD,
    assign_random_fk,
    drawn_part,
    build_grouped_pool,
    pick_weighted,
    pick_with_fallback,
    pool_of,
    weighted_pool_of,
)
from orderflow.operators.sampling import in_exact_sample, sample_n, sample_percent
from tests.support.checks import assert_binomial, assert_proportions, assert_uniform
from tests.support.tables import collect_sorted_rows, settings

DRAWS = Draws(5, "id")


def values(df, name):
    return [value for (value,) in collect_sorted_rows(df, name)]


def test_sample_percent_selects_only_eligible_rows(spark):
    df = spark.range(10_000)
    is_even = F.col("id") % 2 == 0
    sampled_ids = values(sample_percent(df, DRAWS, 12.5, is_even), "id")
    assert all(value % 2 == 0 for value in sampled_ids)
    assert_binomial(len(sampled_ids), 5000, 0.125)
    assert [
        sample_percent(df, DRAWS, percent, is_even).count() for percent in (0, 100)
    ] == [0, 5000]


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (1, 1), (777, 777), (5000, 5000), (6000, 5000)]
)
def test_multi_pass_exact_sample_matches_top_k_sample(spark, size, expected):
    df = spark.range(5000)
    top_k_ids = values(sample_n(df, DRAWS, size), "id")
    multi_pass_df = df.filter(
        in_exact_sample(df.repartition(3), DRAWS, size, top_k_rows=1)
    )
    assert len(top_k_ids) == expected
    assert values(multi_pass_df, "id") == top_k_ids


def test_exact_sample_is_uniform(spark):
    sampled_ids = values(sample_n(spark.range(20_000), DRAWS, 4000), "id")
    assert_uniform((value // 2000 for value in sampled_ids), range(10))


def test_row_counts_cover_requested_range(spark):
    assert_uniform((draw_count(10, 20, seed) for seed in range(5000)), range(10, 21))
    assert values(generate_rows(spark, 3), "position") == [0, 1, 2]
    assert generate_rows(spark, 0).count() == 0


def test_fan_out_allows_parents_without_children(spark):
    children_df = (
        fan_out(spark.range(6000), DRAWS, 0, 2)
        .groupBy("id")
        .agg(F.collect_list("line_no"))
    )
    line_numbers = [tuple(sorted(row[1])) for row in children_df.collect()]
    assert_uniform(line_numbers + [()] * (6000 - len(line_numbers)), [(), (1,), (1, 2)])


def test_repeated_rows_are_numbered_consecutively_across_blocks(spark):
    df = spark.createDataFrame(
        [(n,) for n in (None, -1, 0, 1, 10_000, 25_001)], "times int"
    )
    grouped_copies = repeat_rows(df, F.col("times"), "n").groupBy("times")
    stats_df = grouped_copies.agg(
        F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")
    )
    assert collect_sorted_rows(stats_df) == [
        (n, n, n, 1, n) for n in (1, 10_000, 25_001)
    ]


def test_random_fk_is_uniform_and_independent_of_join_strategy(spark, monkeypatch):
    def collect_assignments():
        names_df = spark.createDataFrame([(f"n{n}",) for n in range(13)], "name string")
        return collect_sorted_rows(
            assign_random_fk(
                spark.range(6500), DRAWS, "name", pool_of(names_df, "name")
            )
        )

    broadcast_result = collect_assignments()
    assert_uniform((name for _, name in broadcast_result), (f"n{n}" for n in range(13)))
    monkeypatch.setattr(picks, "BROADCAST_POOL_ROWS", 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert collect_assignments() == broadcast_result


def test_pruned_pool_matches_full_pool_for_small_inputs(spark):
    pool = pool_of(spark.range(5000).toDF("item"), "item")
    df = spark.range(5)
    pruned_pool = drawn_part(pool, df, DRAWS, "item")
    expected_df, actual_df = (
        assign_random_fk(df, DRAWS, "item", p) for p in (pool, pruned_pool)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert values(pruned_pool.rows, "item") == sorted(set(values(expected_df, "item")))
    with pytest.raises(ValueError, match="whole pool"):
        drawn_part(pool, spark.range(SMALL_DRAW_THRESHOLD + 1), DRAWS, "item")


def test_fallback_is_sampled_independently_per_row(strained):
    links_df = strained.createDataFrame(
        [(1, 10), (1, 11), (1, 13), (2, 12)], "owner long, place long"
    )
    df = strained.range(3000).withColumn("owner", F.col("id") % 3 + 1)
    grouped_pool = build_grouped_pool(links_df, "owner", "place")
    fallback_pool = pool_of(links_df.select("place"), "place")
    actual = collect_sorted_rows(
        pick_with_fallback(df, DRAWS, "place", grouped_pool, fallback_pool),
        "owner",
        "picked_from",
        "place",
    )
    proportions = {(1, "own", place): 1 / 9 for place in (10, 11, 13)} | {
        (2, "own", 12): 1 / 3
    }
    assert_proportions(
        actual, proportions | {(3, "any", place): 1 / 12 for place in range(10, 14)}
    )


def test_pick_with_fallback_returns_null_when_both_pools_are_empty(spark):
    links_df = spark.createDataFrame([], "id long, place long")
    grouped_pool = build_grouped_pool(links_df, "id", "place")
    fallback_pool = pool_of(links_df.select("place"), "place")
    result_df = pick_with_fallback(
        spark.range(1), DRAWS, "place", grouped_pool, fallback_pool
    )
    assert collect_sorted_rows(result_df, "picked_from", "place") == [("none", None)]


@pytest.mark.parametrize("broadcast_rows", [0, picks.BROADCAST_POOL_ROWS])
def test_pick_weighted_follows_per_group_weights(strained, monkeypatch, broadcast_rows):
    monkeypatch.setattr(picks, "BROADCAST_POOL_ROWS", broadcast_rows)
    weights = {
        (0, "a"): 90,
        (0, "b"): 1,
        (0, "c"): 2,
        (0, "d"): 7,
        (1, "e"): 1,
        (1, "f"): 0,
    }
    frequencies_df = strained.createDataFrame(
        [(*key, weight) for key, weight in weights.items()],
        "side long, value string, weight long",
    )
    df = strained.range(30_000).withColumn("side", F.col("id") % 3)
    pool = weighted_pool_of(frequencies_df, ["side"])
    actual = collect_sorted_rows(pick_weighted(df, DRAWS, "v", pool), "side", "value")
    assert len(actual) == 30_000
    proportions = {key: weight / 300 for key, weight in weights.items() if key[0] == 0}
    assert_proportions(actual, proportions | {(1, "e"): 1 / 3, (2, None): 1 / 3})
