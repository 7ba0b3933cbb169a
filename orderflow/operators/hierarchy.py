"""Traverse parent-child hierarchies of any depth, including those with cycles.

Uses pointer jumping: each iteration self-joins the paths found so far and doubles their length, so
depth d takes about log2(d) iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.skew import salted_join
from orderflow.session import materialize, materialize_with_metrics


def resolve_root_paths(nodes: DataFrame, separator: str = " > ") -> DataFrame:
    """Resolve each node's `state`, `root`, `depth` and `path` from `node`, `parent` and `name`.

    `state` is 'rooted' if the path reaches a root, 'broken' if it reaches a missing parent, or
    'loop' if it enters a cycle. The other three columns are null unless the node is rooted.
    """
    paths = nodes.selectExpr(
        "node",
        "parent",
        "IF(parent IS NULL, 'rooted', NULL) AS state",
        "node AS root",
        "0 AS depth",
        "name AS path",
    )
    prev_unresolved_count = None
    while True:
        parent_paths = paths.selectExpr(
            "node AS parent", "struct(parent, state, root, depth, path) AS up"
        )
        joined = salted_join(
            paths.filter("state IS NULL"), parent_paths, "parent", spread_by="node"
        )
        extended = joined.select(
            "node",
            "up.parent",
            F.expr("IF(up IS NULL, 'broken', up.state)"),
            "up.root",
            F.expr("up.depth + depth + 1"),
            F.concat("up.path", F.lit(separator), "path"),
        )
        paths, metrics = materialize_with_metrics(
            paths.filter("state IS NOT NULL").union(extended),
            open=F.count_if(F.isnull("state")),
        )
        # Every iteration resolves at least one path until only paths that enter a cycle remain.
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]
    return paths.selectExpr(
        "node",
        "coalesce(state, 'loop') AS state",
        *[
            f"IF(state = 'rooted', {name}, NULL) AS {name}"
            for name in ("root", "depth", "path")
        ],
    )


def build_ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Build the transitive closure of the `node` to `parent` edges.

    Each `node` is paired with every existing `ancestor`, including itself. `closure` holds the
    ancestors within the current distance and `jumps` those at exactly that distance. Joining
    `jumps` to `closure` doubles the distance and produces each new pair only once.
    """
    node_ids = nodes.selectExpr("node AS parent")
    edges = salted_join(nodes, node_ids, "parent", "semi", spread_by="node").select(
        "node", "parent"
    )
    closure = nodes.selectExpr("node", "node AS ancestor").union(edges)
    prev_size = None
    jumps = edges
    while True:
        parent_closure = closure.selectExpr("node AS parent", "ancestor")
        extended = salted_join(
            jumps, parent_closure, "parent", "inner", spread_by="node"
        )
        next_jumps = jumps.toDF("parent", "ancestor")
        doubled_jumps = salted_join(
            jumps, next_jumps, "parent", "inner", spread_by="node"
        )
        pairs = (
            closure.selectExpr("node", "ancestor", "false AS is_jump")
            .union(extended.selectExpr("node", "ancestor", "false"))
            .union(doubled_jumps.selectExpr("node", "ancestor", "true"))
            .groupBy("node", "ancestor")
            .agg(F.bool_or("is_jump").alias("is_jump"))
        )
        pairs, metrics = materialize_with_metrics(pairs, size=F.count("*"))
        closure = pairs.drop("is_jump")
        jumps = pairs.filter("is_jump").selectExpr("node", "ancestor AS parent")
        if metrics["size"] == prev_size:
            return closure
        prev_size = metrics["size"]


def distinct_count_contributions(
    node_items: DataFrame, closure: DataFrame
) -> DataFrame:
    """Return (`node`, `share`) rows whose sum over any subtree is its distinct item count.

    `node_items` must be unique on (`node`, `item`); `closure` comes from `build_ancestor_closure`.
    An item contributes +1 at each of its nodes and -1 at the lowest common ancestor of each
    consecutive pair in preorder (Hui, "Color set size problem", 1992). This avoids propagating
    items to every ancestor. Nodes in a cycle are mutual ancestors, so they act as a single node.
    """
    depths = closure.groupBy(F.col("node").alias("ancestor")).agg(
        F.count("*").alias("depth")
    )
    path = F.sort_array(F.collect_list(F.struct("depth", "ancestor")))["ancestor"]
    paths = materialize(
        salted_join(closure, depths, "ancestor", spread_by="node")
        .groupBy("node")
        .agg(path.alias("path"))
        .orderBy("path", "node")
        .withColumn("turn", F.monotonically_increasing_id())
    )
    adjacent_pairs = (
        salted_join(node_items, paths.drop("path"), "node", "inner", spread_by="item")
        .withColumn(
            "prior", F.lag("node").over(Window.partitionBy("item").orderBy("turn"))
        )
        .groupBy("node", "prior")
        .count()
        .join(paths, "node")
        .join(paths.selectExpr("node AS prior", "path AS prior_path"), "prior", "left")
    )
    lca_expr = "try_element_at(array_intersect(path, prior_path), -1)"
    return adjacent_pairs.selectExpr(
        f"stack(2, node, count, {lca_expr}, -count) AS (node, share)"
    ).dropna()
