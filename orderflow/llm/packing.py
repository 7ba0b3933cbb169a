"""Pack documents into fixed-length training sequences without unnecessary splits.

Spark computes a histogram of chunk lengths, which has at most `capacity` rows at any scale. A
single bin-packing plan for the whole corpus is built from it (see `bin_plan`). Spark then numbers
the chunks of each length and joins each chunk to its planned slot by length and number.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.bin_plan import BinGroup, plan_bins
from orderflow.llm.bpe import DEFAULT_TOKENIZER, ID_BYTES, encode
from orderflow.llm.frames import store

CAPACITY = 2048

# Minimum number of hash buckets for numbering chunks of one length. Larger inputs use more.
_MIN_BUCKETS = 64
_PIECES_PER_BUCKET = 1_000_000
_MAX_BROADCAST_SLOTS = 200_000


def chunk_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    tokenizer: str = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Return `doc_id`, `piece`, `start`, `length` and packed `ids` for each document chunk.

    Each document is tokenized and terminated with `eos_id`, so a null or blank text gives a single
    one-token chunk. Only documents longer than `capacity` are split, into full chunks and a
    remainder. Rows with duplicate or null ids are included. Other columns are ignored.
    """
    eos = F.lit(eos_id.to_bytes(ID_BYTES, "little"))
    encoded = encode(docs.select("doc_id", "text"), tokenizer)
    num_tokens = (F.octet_length("ids") / ID_BYTES).cast("long") + 1

    def build_chunk(start):
        ids = F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        )
        return F.struct(
            (start / capacity).cast("int").alias("piece"),
            start.alias("start"),
            F.least(num_tokens - start, F.lit(capacity)).alias("length"),
            F.when(num_tokens - start <= capacity, F.concat(ids, eos))
            .otherwise(ids)
            .alias("ids"),
        )

    starts = F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))
    return encoded.select("doc_id", F.inline_outer(F.transform(starts, build_chunk)))


def _build_slot_table(plan: list[BinGroup], capacity: int) -> pa.Table:
    """Build the lookup table that maps chunks to sequences and offsets.

    Each row covers the chunks of one `length` numbered in [`first`, `beyond`), with `each` per bin.
    """
    names = ["length", "first", "beyond", "each", "first_sequence", "first_offset"]
    rows = []
    next_number = [0] * (capacity + 1)
    sequence_id = 0
    for contents, num_bins in plan:
        offset = 0
        for length, per_bin in contents:
            first, next_number[length] = (
                next_number[length],
                next_number[length] + per_bin * num_bins,
            )
            rows.append(
                (length, first, next_number[length], per_bin, sequence_id, offset)
            )
            offset += per_bin * length
        sequence_id += num_bins
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(names)).T), names)


def _number_within_length(chunks: DataFrame, num_buckets: int) -> DataFrame:
    """Add `number`, a zero-based index within each length, using hash buckets to avoid skew."""
    bucket = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(num_buckets))
    chunks = chunks.withColumn("lane", bucket)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    sizes = chunks.groupBy("length", "lane").count()
    offsets = sizes.select(
        "length", "lane", (running_total - F.col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", "tie"
    )
    number = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return chunks.join(offsets, ["length", "lane"]).withColumn("number", number)


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Chunks of equal length are
    assigned to slots in an order determined by their values, so the result does not depend on
    partitioning. Existing `sequence_id` and `offset` columns are replaced; others pass through and
    must not be maps. Raises `ValueError` if a length is not between 1 and `capacity`.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunks = store(
        chunks.select(
            "length", F.struct("*").alias("row"), F.xxhash64("*").alias("tie")
        )
    )
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )

    slot_table = _build_slot_table(plan_bins(counts), capacity)
    slots = chunks.sparkSession.createDataFrame(slot_table)
    if len(slot_table) <= _MAX_BROADCAST_SLOTS:
        slots = F.broadcast(slots)
    numbered = _number_within_length(
        chunks, _MIN_BUCKETS + int(counts.max()) // _PIECES_PER_BUCKET
    )
    return (
        numbered.join(slots, "length")
        .filter("first <= number AND number < beyond")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) DIV each AS sequence_id",
            "first_offset + (number - first) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed chunks into one row per `sequence_id`, with `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
