"""Exact substring deduplication: remove long passages that occur more than once in the corpus.

Prefix doubling ranks suffixes until each is unique or is known to share `window` bytes with
another (see `prefix_doubling`). This shuffles every byte several times, so two steps first reduce
the input without affecting the result: identical texts are deduplicated and ranked once, and
segments that sparse fingerprints prove unique (see `anchors`) are skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.anchors import Anchors
from orderflow.llm.frames import (
    hint_shuffle_hash,
    let,
    map_text_slices,
    aggregate_by_key,
    iter_text_slices,
    store,
    sanitized_text,
    with_lookup,
)
from orderflow.llm.prefix_doubling import POSITIONS_PER_BUCKET, find_repeated_runs
from orderflow.llm.words import lengths_to_offsets
from orderflow.session import release

WINDOW = 200
SHARD_BYTES = POSITIONS_PER_BUCKET


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def _distinct_texts(docs: DataFrame, window: int) -> DataFrame:
    """Return `digest`, `rows`, `n_bytes` and `fingerprints` for each distinct text.

    Texts shorter than `window` bytes are excluded.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        fingerprints = [Anchors.of(text, window).witnesses() for text in encoded]
        return pa.array(fingerprints, pa.list_(pa.int64()))

    texts = docs.filter(F.octet_length(sanitized_text()) >= window).select(
        _text_digest().alias("digest"),
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        map_text_slices(compute_fingerprints, "array<long>").alias("fingerprints"),
    )
    return aggregate_by_key(
        texts, "digest", n_bytes=F.max("n_bytes"), fingerprints=F.first("fingerprints")
    )


def _repeated_fingerprints(texts: DataFrame) -> DataFrame:
    """Collect, per text `key`, the fingerprints that occur more than once across all texts."""
    anchors = texts.select(
        F.xxhash64("digest").alias("key"), F.explode("fingerprints").alias("at")
    )
    repeated = store(anchors.groupBy("at").count().filter("count > 1").select("at"))
    return (
        anchors.join(repeated, "at")
        .groupBy("key")
        .agg(F.collect_set("at").alias("repeated"))
    )


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate duplicate segments, chunking long ones with a `window - 1` byte overlap."""
    for batch in batches:
        rows = []
        for digest, text, repeated in zip(
            batch["digest"], batch["text"], batch["repeated"]
        ):
            digest, text = digest.as_py(), text.as_py()
            for start, end, group_key in Anchors.of(text, window).suspect_runs(
                repeated.values
            ):
                for offset in range(start, end - window + 1, shard_bytes):
                    chunk = text[offset : min(offset + shard_bytes + window - 1, end)]
                    rows.append(
                        {
                            "topic": group_key,
                            "digest": digest,
                            "start": offset,
                            "data": chunk,
                        }
                    )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        row_offset = 0
        for data in iter_text_slices(batch["data"], shard_bytes):
            batch_slice, segments = batch.slice(row_offset, len(data)), data.to_pylist()
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "digests": [batch_slice["digest"].to_pylist()],
                    "origins": [batch_slice["start"].to_numpy()],
                    "lengths": [[len(segment) for segment in segments]],
                    "data": [b"\0".join([*segments, b""])],
                }
            )
            row_offset = row_offset + len(data)
            shard_id = shard_id + 1


def _build_candidate_shards(
    docs: DataFrame, texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Pack candidate duplicate segments into evenly sized shards, colocating similar segments."""
    repeated_fingerprints = store(_repeated_fingerprints(texts))
    segments = store(
        docs.select(
            _text_digest().alias("digest"),
            sanitized_text().cast("binary").alias("text"),
        )
        .filter(F.octet_length("text") >= window)
        .withColumn("key", F.xxhash64("digest"))
        .join(hint_shuffle_hash(repeated_fingerprints), "key")
        .dropDuplicates(["digest"])
        .mapInArrow(
            partial(
                _extract_candidate_segments, window=window, shard_bytes=shard_bytes
            ),
            "topic long, digest binary, start long, data binary",
        )
    )
    sort_cols = ["topic", "digest", "start"]
    shards = store(
        segments.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_pack_shards, shard_bytes=shard_bytes),
            "shard long, digests array<binary>, origins array<long>, lengths array<long>, "
            "data binary",
        )
    )
    release(repeated_fingerprints, segments)
    return shards


def _runs_to_text_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert shard-relative runs to byte spans in the source texts."""
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        origins, lengths, starts, ends = (
            shard[name].values.to_numpy()
            for name in ("origins", "lengths", "starts", "ends")
        )
        offsets = lengths_to_offsets(lengths + 1)
        segment_ids = np.searchsorted(offsets, starts, "right") - 1
        shift = origins[segment_ids] - offsets[segment_ids]
        digests = shard["digests"].values.take(segment_ids)
        yield pa.record_batch(
            {"digest": digests, "start": starts + shift, "end": ends + shift}
        )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans for each `digest`.

    Starts and ends are sorted independently. A merged span ends wherever the next start is greater
    than the current end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    run_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    run_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    runs = F.zip_with(
        run_starts, run_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    sorted_bounds = [
        F.sort_array(F.collect_list(c)).alias(f"{c}s") for c in ("start", "end")
    ]
    return (
        spans.groupBy("digest")
        .agg(*sorted_bounds)
        .select("digest", runs.alias("removed"))
    )


def _remove_spans(spans: Column) -> Column:
    def concat_remaining_bytes(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0).cast("array<int>")
        ends = F.array_append(spans["start"].cast("array<int>"), F.octet_length(data))
        parts = F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a))
        # The casts only reinterpret the bytes, so `concat_ws` can concatenate them in one step.
        return F.concat_ws("", parts.cast("array<string>")).cast("binary")

    data = sanitized_text().cast("binary")
    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    return F.struct(
        F.coalesce(spans, empty_spans).alias("removed"),
        F.when(spans.isNull(), data)
        .otherwise(let(data, concat_remaining_bytes))
        .alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add `removed` (merged spans of duplicated bytes) and `kept` (the remaining bytes).

    A UTF-8 byte is removed if it belongs to a `window`-byte substring that also occurs at another
    position in any row, including overlapping positions in the same row. Every occurrence is
    removed, including the first. Spans have a `start` and an exclusive `end`. `kept` is binary
    because a span can end inside a multi-byte character.

    IDs are ignored, so a repeated row counts as a duplicate. Nothing is removed from null, empty or
    short texts. Existing `removed` and `kept` columns are overwritten; all others are preserved.
    `shard_bytes` limits the work per row of suffix ranks and does not affect the result.
    """
    if window < 1:
        raise ValueError(f"a window of {window} bytes is too short")
    texts = store(_distinct_texts(docs, window))
    duplicate_text_spans = store(
        texts.filter("rows > 1").selectExpr("digest", "0L AS start", "n_bytes AS end")
    )
    shards = _build_candidate_shards(docs, texts, window, shard_bytes)
    release(texts)

    runs = shards.drop("data").join(find_repeated_runs(shards, window), "shard")
    spans = runs.mapInArrow(_runs_to_text_spans, "digest binary, start long, end long")
    spans_to_remove = store(_merged(spans.union(duplicate_text_spans)))
    release(shards, duplicate_text_spans)
    return with_lookup(docs, _text_digest(), spans_to_remove, _remove_spans)
