"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Generating every item pair is quadratic in the size of the largest basket. Two techniques address
this without dropping any qualifying pair:

- Prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in
  data cleaning", 2006). A pair that shares k baskets shares one that is among neither item's k - 1
  largest, so each item is pruned from up to k - 1 oversized baskets. Those baskets generate no
  candidate pairs for the item and are only probed for candidates generated by other baskets.
- Blocking. The remaining items of an oversized basket are split into blocks. Block pairs are the
  unit of work, so a task processes at most two blocks of a basket at a time.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.generate import repeat_rows
from orderflow.operators.running import with_position
from orderflow.operators.skew import salted_join
from orderflow.session import materialize, materialize_with_metrics

BLOCK_ITEMS = 32


def _expand_item_pairs(block_pairs: DataFrame) -> DataFrame:
    """Explode block pairs into item pairs. `highs` must equal `lows` or hold only greater items."""
    exploded = block_pairs.selectExpr("explode(lows) AS item_a", "highs")
    return exploded.selectExpr("item_a", "explode(highs) AS item_b").filter(
        "item_a < item_b"
    )


def _build_block_pairs(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Split baskets into sorted blocks and pair each block with itself and every later block."""
    blocks = materialize(
        with_position(basket_items, ["basket"], ["item"])
        .groupBy("basket", F.expr(f"position div {block_items} + 1").alias("block"))
        .agg(F.collect_list("item").alias("items"))
    )
    high_blocks = repeat_rows(
        blocks.toDF("basket", "later", "highs"), F.col("later"), "block"
    )
    low_blocks = blocks.toDF("basket", "block", "lows")
    return high_blocks.join(low_blocks, ["basket", "block"]).select("lows", "highs")


def _add_pruned_basket_counts(
    pairs: DataFrame, pruned: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add the shared baskets from which either item was pruned to each pair's `baskets` count."""
    pruned_by_item = pruned.groupBy("item").agg(F.collect_list("basket"))
    joined = salted_join(
        pairs, pruned_by_item.toDF("item_a", "of_a"), "item_a", spread_by="item_b"
    )
    joined = salted_join(
        joined,
        pruned_by_item.toDF("item_b", "of_b"),
        "item_b",
        spread_by="item_a",
        keys_like=pairs,
    )
    b_only_expr = "array_except(of_b, coalesce(of_a, array()))"
    probes = joined.selectExpr(
        "item_a",
        "item_b",
        f"stack(2, item_b, of_a, item_a, {b_only_expr}) AS (item, list)",
    ).selectExpr("item_a", "item_b", "item", "explode(list) AS basket")
    matches = salted_join(
        probes,
        large_baskets,
        ["basket", "item"],
        "semi",
        spread_by=["item_a", "item_b"],
    )
    return (
        pairs.union(matches.selectExpr("item_a", "item_b", "1L"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return pairs `item_a` < `item_b` whose shared `baskets` count is at least `min_baskets`.

    `basket_items` must contain distinct (`basket`, `item`) rows, where `item` is an integer.
    """
    oversized = (
        basket_items.groupBy("basket").count().filter(F.col("count") > block_items)
    )
    oversized, metrics = materialize_with_metrics(oversized, baskets=F.count("*"))
    small_baskets = salted_join(
        basket_items, oversized, "basket", "anti", spread_by="item"
    )
    blocks = small_baskets.groupBy("basket").agg(F.collect_list("item").alias("lows"))
    blocks = blocks.selectExpr("lows", "lows AS highs")

    def count_pairs(df: DataFrame) -> DataFrame:
        return (
            _expand_item_pairs(df)
            .groupBy("item_a", "item_b")
            .agg(F.count("*").alias("baskets"))
        )

    if not metrics["baskets"]:
        return count_pairs(blocks).filter(F.col("baskets") >= min_baskets)

    large_baskets = materialize(
        salted_join(basket_items, oversized, "basket", "inner", spread_by="item")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    )
    pruned = large_baskets.withColumn("rank", size_rank).filter(
        F.col("rank") < min_baskets
    )
    remaining = large_baskets.join(pruned, ["basket", "item"], "anti").select(
        "basket", "item"
    )
    candidates = materialize(
        count_pairs(blocks.union(_build_block_pairs(remaining, block_items)))
    )
    return _add_pruned_basket_counts(candidates, pruned, large_baskets).filter(
        F.col("baskets") >= min_baskets
    )
