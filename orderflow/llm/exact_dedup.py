"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Chunk boundaries depend on content, so identical passages give identical chunks at any position.
Chunks are shuffled once, to deduplicate them and detect hash collisions. Each document is then
represented by its recipe, the ordered list of its chunk ids. Equal recipes imply equal texts, so
full documents are never shuffled.
"""

from functools import reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.frames import let, aggregate_by_key, store, sanitized_text

CLAUSES_PER_CHUNK = 16

# A clause ends after a full stop or line break, or after 256 other characters.
_CLAUSE = r"[^.\n]{1,256}+[.\n]?|[.\n]"
_MAX_CHUNK_FACTOR = 8


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Both branches are much faster than `translate`."""
    replaced = reduce(
        lambda acc, letter: F.replace(acc, F.lit(letter), F.lit(letter.lower())),
        ascii_uppercase,
        text,
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        replaced
    )


def content_defined_chunks(
    text: Column, clauses_per_chunk: int = CLAUSES_PER_CHUNK
) -> Column:
    """Split `text` into content-defined chunks that concatenate back to the original.

    A chunk starts at every clause whose hash is a multiple of `clauses_per_chunk`. Long segments
    without such a clause are split at fixed intervals from their start to bound the chunk size.
    """
    max_size = F.lit(clauses_per_chunk * _MAX_CHUNK_FACTOR)

    def mark_boundary(clause: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | (F.xxhash64(clause) % clauses_per_chunk == 0), index
        )

    def chunk_clauses(clauses: Column) -> Column:
        def split(start: Column, end: Column) -> Column:
            return F.transform(
                F.sequence(start, end - 1, max_size),
                lambda i: F.concat_ws(
                    "", F.slice(clauses, i + 1, F.least(end - i, max_size))
                ),
            )

        def split_at_boundaries(starts: Column) -> Column:
            ends = F.slice(starts, 2, F.size(starts))
            return F.flatten(
                F.zip_with(
                    starts, ends, lambda a, b: split(a, F.coalesce(b, F.size(clauses)))
                )
            )

        return let(
            F.array_compact(F.transform(clauses, mark_boundary)), split_at_boundaries
        )

    return let(F.regexp_extract_all(text, F.lit(_CLAUSE), 0), chunk_clauses)


def _collision_variants(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return the position and variant number of each hash-colliding chunk, per `text_sha256`."""
    colliding = store(chunks.join(collisions, "hash", "semi").distinct())
    variant_number = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variants = (
        colliding.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    return (
        colliding.join(store(variants), ["hash", "chunk"])
        .groupBy("text_sha256")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "variant"))).alias("variants")
        )
    )


def build_chunk_recipes(
    docs: DataFrame, clauses_per_chunk: int = CLAUSES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `text_sha256` and `recipe` for each row's ASCII-lowercased text.

    A chunk's id is its `hash_bits`-bit hash. Collisions, which are expected among billions of
    chunks, are detected by comparing chunk contents and resolved with a variant number.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftright(F.xxhash64(chunk), 64 - hash_bits)

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    texts = texts.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    digest = F.sha2("text", 256).alias("text_sha256")
    chunked = content_defined_chunks(F.col("text"), clauses_per_chunk)
    chunks = texts.select(digest, F.posexplode(chunked).alias("place", "chunk"))
    chunks = chunks.withColumn("hash", hash_chunk(F.col("chunk")))

    distinct_chunks = chunks.select("hash", "chunk").distinct()
    collisions = store(
        distinct_chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    recipes = store(
        texts.select("doc_id", digest, F.transform(chunked, hash_chunk).alias("hashes"))
    )
    if not collisions.isEmpty():
        recipes = store(
            recipes.join(
                store(_collision_variants(chunks, collisions)), "text_sha256", "left"
            )
        )
    recipe_cols = recipes.drop("doc_id", "text_sha256").columns
    return recipes.select(
        "doc_id", "text_sha256", F.struct(*recipe_cols).alias("recipe")
    )


def exact_duplicates(
    docs: DataFrame, clauses_per_chunk: int = CLAUSES_PER_CHUNK, hash_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Each group
    keeps its largest id. Repeated rows each count and get the same `kept` value. A row with a null
    id is kept only if all ids in its group are null. Other columns are ignored.
    """
    recipes = build_chunk_recipes(docs, clauses_per_chunk, hash_bits)
    groups = aggregate_by_key(recipes, "recipe", keep_id=F.max("doc_id"))
    return recipes.join(groups, "recipe").selectExpr(
        "doc_id",
        "keep_id",
        "rows AS group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
    )
