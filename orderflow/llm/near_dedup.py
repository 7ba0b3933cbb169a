"""Near-duplicate detection by an inverted-index join on MinHash coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed under every (coordinate, value) pair of its signature. With the pairs sorted
   rarest first, two nodes that reach the match threshold must share a pair in their prefixes.
3. The nodes of each prefix posting list are assigned to the candidate cell of the list's leader,
   its most representative node.
4. Cells are split into tiles of bounded size, in which collisions are counted by prefix and skip
   merging and edges are verified on full sets (see `signatures`). A first pass joins each block
   of a cell with the cell's leader, which connects a near-duplicate cluster at linear cost. A second
   joins the nodes outside the cell's largest component with the whole cell, so no edge is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import (
    hint_shuffle_hash,
    broadcast_if_small,
    map_text_slices,
    aggregate_by_key,
    store,
    sanitized_text,
    with_struct_fields,
)
from orderflow.llm.signatures import MinHash
from orderflow.operators.components import connected_components, relabel
from orderflow.operators.generate import repeat_rows
from orderflow.session import release

BLOCK_BYTES = 1 << 20

# Per-row overhead in a tile, in addition to the text.
_INDEX_BYTES = 4096


def _prefix_postings(nodes: DataFrame, threshold: int) -> DataFrame:
    """Return the shortest posting lists of each `node`, with a representativeness score, `typical`.

    Singleton lists sort first but cannot produce a match, so they are dropped. A node with fewer
    than `threshold` remaining lists cannot match any other node.
    """
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("node", F.xxhash64("coordinate", "value").alias("list"))
    list_sizes = aggregate_by_key(postings, "list").filter("rows > 1")
    ranked = (
        postings.join(list_sizes, "list")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("rows", "list"))).alias("lists"),
            F.sum("rows").alias("typical"),
        )
        .filter(F.size("lists") >= threshold)
    )
    prefix = F.slice("lists.list", 1, F.size("lists") - threshold + 1)
    return ranked.select("node", "typical", F.explode(prefix).alias("list"))


def _build_candidate_cells(postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return `cell`, `node` and `text`, such that nodes in the same posting list share a cell."""
    leader = F.max_by("node", F.struct("typical", "node"))
    leaders = aggregate_by_key(postings, "list", cell=leader).filter("rows > 1")
    members = (
        postings.join(leaders, "list")
        .groupBy("node")
        .agg(F.collect_set("cell").alias("of"))
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), sanitized_text().alias("text")
    )
    members = texts.join(hint_shuffle_hash(members), "node")
    return members.selectExpr("explode(of) AS cell", "node", "text").distinct()


def _block_count(block_bytes: int) -> Column:
    row_bytes = F.least(F.octet_length("text") + _INDEX_BYTES, F.lit(block_bytes))
    return F.ceil(F.sum(row_bytes) / block_bytes)


def _own(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_buckets_col)) + 1


def _find_similar_pairs(
    tiles: DataFrame, key: list[str], minhash: MinHash
) -> DataFrame:
    # Repartition, or Spark may reuse a partitioning by cell and run all a cell's tiles in one task.
    tiles = tiles.select(*key, "component", "text", "probes", "indexed").repartition(
        *key
    )
    grouped = tiles.groupBy(*key)
    return store(
        grouped.applyInArrow(lambda tile: minhash.link_tile(tile), "a long, b long")
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the `component` of each id in `node_col`. Joining on that id avoids skew."""
    singletons = df.withColumn("component", F.col(node_col).cast("long"))
    return relabel(singletons, "component", components, spread_by="component")


def _update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the `components` connected by `edges`. One component may contain most of the nodes."""
    new_components = store(connected_components(edges))
    relabelled = relabel(components, "component", new_components, spread_by="node")
    return relabelled.unionByName(new_components.join(components, "node", "anti"))


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    is_multi_block_leader = F.expr("node = cell AND blocks > 1")
    leaders = repeat_rows(
        members.filter(is_multi_block_leader), F.col("blocks"), "block"
    )
    tiles = (
        members.filter(~is_multi_block_leader)
        .withColumn("block", _own("blocks"))
        .union(leaders)
    )
    return tiles.withColumns({"probes": F.lit(True), "indexed": F.lit(True)})


def _build_unmatched_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    sizes = members.groupBy("cell", "component").count()
    largest = aggregate_by_key(
        sizes, "cell", main=F.max_by("component", F.struct("count", "component"))
    )
    members = store(members.join(largest.drop("rows"), "cell"))
    is_unmatched = F.col("component") != F.col("main")
    batch_counts = aggregate_by_key(
        members.filter(is_unmatched), "cell", batches=_block_count(block_bytes)
    )
    members = members.join(batch_counts, "cell")
    probe_side = repeat_rows(members.filter(is_unmatched), F.col("blocks"), "block")
    probe_side = probe_side.withColumns(
        {"batch": _own("batches"), "probes": F.lit(True)}
    )
    index_side = members.withColumn("batch", F.explode(F.sequence(F.lit(1), "batches")))
    index_side = index_side.withColumns(
        {"block": _own("blocks"), "probes": F.lit(False)}
    )
    return probe_side.unionByName(index_side).withColumn("indexed", ~F.col("probes"))


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    Texts are ASCII-lowercased and split into words on ASCII whitespace. A text shorter than a
    shingle forms one shingle; a null or blank text has none and matches nothing. `component_id` is
    the smallest id in the connected component, and that document is marked `kept`.

    Rows with the same id are one document, which can match through any of its texts. A row with a
    null id matches nothing and is kept. Other columns are ignored. `block_bytes` bounds the work
    per task and does not affect the result.
    """
    schema = "n_shingles long, digest binary, signature array<long>"
    sketched = with_struct_fields(
        docs.select("doc_id", "text"), map_text_slices(minhash.sketch, schema)
    )
    sketches = store(sketched.drop("text"))
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    node = F.min("doc_id").cast("long")
    nodes = store(
        aggregate_by_key(eligible, "digest", node=node, signature=F.first("signature"))
    )
    duplicates = nodes.filter("rows > 1").select("digest", "node")
    doc_sizes = store(
        sketches.join(duplicates, "digest", "left").select(
            "doc_id", "n_shingles", "node"
        )
    )
    exact_edges = doc_sizes.filter("doc_id <> node").selectExpr(
        "CAST(doc_id AS long) AS a", "node AS b"
    )
    release(sketches)

    postings = store(_prefix_postings(nodes, minhash.threshold))
    release(nodes)
    members = store(_build_candidate_cells(postings, docs))
    block_counts = store(
        aggregate_by_key(members, "cell", blocks=_block_count(block_bytes)).drop("rows")
    )
    labelled = members.withColumn("component", F.col("node"))
    edges = _find_similar_pairs(
        _build_leader_tiles(labelled.join(block_counts, "cell")),
        ["cell", "block"],
        minhash,
    )
    components = store(connected_components(edges.union(exact_edges)))

    if not (large_cells := block_counts.filter("blocks > 1")).isEmpty():
        large_cell_members = _with_component(
            members.join(large_cells, "cell"), "node", components
        )
        tiles = _build_unmatched_tiles(large_cell_members, block_bytes)
        if not (
            edges := _find_similar_pairs(tiles, ["cell", "batch", "block"], minhash)
        ).isEmpty():
            components = store(_update_components(components, edges))
    release(postings, members)

    return _with_component(doc_sizes, "doc_id", components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` marks as `kept`, with all their columns."""
    duplicate_ids = near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    duplicate_ids = broadcast_if_small(duplicate_ids.distinct())
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")
