"""Tests for connected components, hierarchies and co-occurrence against Python references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from orderflow.operators.components import connected_components
from orderflow.operators.cooccurrence import frequent_pairs
from orderflow.operators.hierarchy import (
    build_ancestor_closure,
    distinct_count_contributions,
    resolve_root_paths,
)
from tests.support.tables import collect_sorted_rows


def test_connected_components_of_chain_star_and_cycle(spark):
    ids = random.Random(1).sample(range(-3000, 3000), 3000)
    chain = ids[:2000]
    star = ids[2000:2990]
    cycle = ids[2990:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(cycle * 2),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == sorted(
        (n, min(group)) for group in (chain, star, cycle) for n in group
    )


@pytest.fixture
def parents():
    deep_chain = {n: n - 1 if n else None for n in range(70)}
    cycle = {100 + n: 100 + (n + 1) % 7 for n in range(7)}
    orphaned_chain = {200 + n: 199 + n for n in range(9)}
    return {**deep_chain, **cycle, **orphaned_chain, 110: 103, 111: 110, 120: 120}


def make_nodes_df(spark, parents):
    rows = [(node, parent, str(node)) for node, parent in parents.items()]
    return spark.createDataFrame(rows, "node long, parent long, name string")


def test_root_paths_resolve_any_depth_and_distinguish_cycles_from_orphans(
    spark, parents
):
    def build_expected_row(node):
        if node < 100:
            return node, "rooted", 0, node, "/".join(map(str, range(node + 1)))
        return node, "loop" if node < 200 else "broken", None, None, None

    assert collect_sorted_rows(
        resolve_root_paths(make_nodes_df(spark, parents), "/")
    ) == [*map(build_expected_row, sorted(parents))]


def test_closure_lists_each_ancestor_once_even_with_cycles(spark, parents):
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    assert collect_sorted_rows(
        build_ancestor_closure(make_nodes_df(spark, parents))
    ) == sorted(expected)


def test_contributions_sum_to_distinct_count_per_subtree(spark, parents):
    rng = random.Random(2)
    parents |= {
        300 + n: rng.choice([*parents, *range(300, 300 + n)]) for n in range(60)
    }
    node_items = {(rng.choice([*parents]), rng.randrange(40)) for _ in range(400)}
    node_items_df = spark.createDataFrame(sorted(node_items), "node long, item long")
    closure_df = build_ancestor_closure(make_nodes_df(spark, parents))
    grouped_contributions = (
        distinct_count_contributions(node_items_df, closure_df)
        .join(closure_df, "node")
        .groupBy("ancestor")
    )
    expected_df = (
        node_items_df.join(closure_df, "node")
        .drop("node")
        .distinct()
        .groupBy("ancestor")
        .count()
    )
    assert collect_sorted_rows(
        grouped_contributions.sum("share")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("min_baskets", "block_items"), [(1, 4), (3, 4), (4, 9), (3, 100)]
)
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, block_items):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 40, 30, 25, 9, 9, *[4, 2, 1] * 20]
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = frequent_pairs(
        spark.createDataFrame(basket_items, "basket long, item long"),
        min_baskets,
        block_items,
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(300_000).selectExpr(
        "explode(array(1L, 2L)) AS basket", "id AS item"
    )
    small_basket_df = spark.createDataFrame(
        [(3, 5), (3, 299_999)], large_baskets_df.schema
    )
    assert collect_sorted_rows(
        frequent_pairs(large_baskets_df.union(small_basket_df), 3)
    ) == [(5, 299_999, 3)]
