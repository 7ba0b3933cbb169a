"""Connected components by graph contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours.
Nodes are ranked by ID as long as that halves the edge count, so stars and other shallow graphs
converge in one or two iterations. After that, each iteration uses a new random ranking, so even a
long chain loses a constant fraction of its nodes and converges in O(log n) iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). High-degree nodes do not cause
skew: merge targets are chosen by aggregation and relabelling uses a salted join.
"""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.draws import Draws
from orderflow.operators.skew import salted_join
from orderflow.session import materialize, materialize_with_metrics, release


def _choose_merges(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each `node` in `edges` to a target `component`, ranking by ID or randomly by `seed`."""
    rank = F.col("other") if seed is None else Draws(seed, "other").bits("contraction")
    candidates = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    return candidates.groupBy("node").agg(F.min_by("other", rank).alias("component"))


def relabel(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace node IDs in `column` with their component IDs, leaving unmapped nodes unchanged.

    `mapping` has one row per `node` with its `component`. See `salted_join` for `spread_by` and
    `keys_like`.
    """
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _merged")
    joined = salted_join(df, lookup, column, spread_by=spread_by, keys_like=keys_like)
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (`a`, `b`) with its `component`.

    A component is identified by its smallest node ID.
    """
    edges, metrics = materialize_with_metrics(edges, left=F.count("*"))
    mappings = []
    prev_edge_count = inf
    rank_by_id = True
    while metrics["left"] or not mappings:
        rank_by_id = rank_by_id and 2 * metrics["left"] <= prev_edge_count
        prev_edge_count = metrics["left"]
        mapping = materialize(
            _choose_merges(edges, None if rank_by_id else len(mappings))
        )
        mappings.append(mapping)
        merged = relabel(
            relabel(edges, "a", mapping, "b"), "b", mapping, "a", keys_like=edges
        )
        merged = merged.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        contracted, metrics = materialize_with_metrics(
            merged.distinct(), left=F.count("*")
        )
        release(edges)
        edges = contracted

    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = relabel(mapping, "component", components, "node")
    if not rank_by_id:
        components = materialize(components)
        min_node_ids = (
            components.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        components = relabel(components, "component", min_node_ids, "node")
    return components.select("node", "component")
