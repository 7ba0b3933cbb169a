"""Line deduplication by pairwise alignment.

Each document is reduced to a signature of line hashes. Its seeds are the shortest runs of lines
long enough to be removed, so any block that two documents share is covered by shared seeds. Pairing
each document that contains a seed with the first such document is therefore equivalent to an
all-pairs comparison, and a seed in n documents gives fewer than n pairs. Patience diff aligns each
pair's signatures. Because it preserves order, it misses moved or repeated seeds, which are then
matched individually. Common blocks are removed from the later document. Short boilerplate is found
by document frequency, without pairing. Texts are shuffled at most once, to join with the removals.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.frames import (
    let,
    aggregate_by_key,
    store,
    sanitized_text,
    with_lookup,
)
from orderflow.llm.patience import common_blocks, index_positions
from orderflow.operators.skew import skew_split_count
from orderflow.session import release

MIN_BLOCK_CHARS = 20
BOILERPLATE_MIN_DOCUMENTS = 16

WHITESPACE = " \t\n\v\f\r"

_LINE_FIELDS = ("numbers", "hashes", "chars", "is_phrase")

# A half-open range [start, end) of positions in a line signature.
Span = tuple[int, int]


def _document_key() -> Column:
    """Return a key that identifies and orders documents, even with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64(sanitized_text()).alias("version"))


def _build_line_signatures(docs: DataFrame) -> DataFrame:
    """Return the `numbers`, `hashes` and `chars` of the non-blank lines of each `doc`.

    `is_phrase` flags lines that contain more than one word.
    """

    def to_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("numbers"),
            F.xxhash64(line).alias("hashes"),
            F.length(line).alias("chars"),
            line.rlike(f"[{WHITESPACE}]").alias("is_phrase"),
        )

    trimmed = F.transform(
        F.split(sanitized_text(), "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    lines = F.filter(F.transform(trimmed, to_struct), lambda line: line["chars"] > 0)
    doc_lines = docs.select(
        _document_key().alias("doc"), lines.alias("lines")
    ).distinct()
    return doc_lines.select("doc", *[f"lines.{name}" for name in _LINE_FIELDS])


def _find_short_boilerplate(
    signatures: DataFrame, min_block_chars: int, min_docs: int
) -> DataFrame:
    """Return the `doc` and line `number` of short phrases found in at least `min_docs` documents.

    Occurrences in the first document that contains a phrase are excluded.
    """
    lines = signatures.select("doc", F.inline(F.arrays_zip(*_LINE_FIELDS)))
    phrases = lines.filter(F.col("is_phrase") & (F.col("chars") < min_block_chars))
    postings = store(
        phrases.groupBy("doc", "hashes").agg(F.collect_list("numbers").alias("at"))
    )
    first_docs = aggregate_by_key(postings, "hashes", first=F.min("doc")).filter(
        F.col("rows") >= min_docs
    )
    duplicates = postings.join(first_docs, "hashes").filter("first < doc")
    return duplicates.select("doc", F.explode("at").alias("number"))


def _find_seeds(
    signature: dict, min_block_chars: int
) -> dict[tuple[int, ...], list[Span]]:
    """Find the shortest spans of at least `min_block_chars` that start or end at each line.

    Spans are keyed by their line hashes. A span ending at a line has at least two lines, so that
    seeds also cover the blank lines in between.
    """
    hashes = signature["hashes"]
    char_offsets = [0, *accumulate(signature["chars"])]
    spans = set()
    for i in range(len(hashes)):
        start = (
            bisect_right(char_offsets, char_offsets[i + 1] - min_block_chars, hi=i) - 1
        )
        end = bisect_left(char_offsets, char_offsets[i] + min_block_chars, lo=i + 1)
        spans.update([(start, i + 1), (i, end)])
    seeds = defaultdict(list)
    for start, end in spans:
        if start >= 0 and end <= len(hashes):
            seeds[tuple(hashes[start:end])].append((start, end))
    return seeds


def _seed_hashes(min_block_chars: int) -> Column:
    """Return one hash for each distinct seed in a line signature."""

    def hash_seeds(signatures: pa.Array) -> pa.Array:
        seeds_by_doc = (
            _find_seeds(signature.as_py(), min_block_chars) for signature in signatures
        )
        # Unlike strings, integer tuples hash deterministically across processes.
        return pa.array(
            [[*map(hash, seeds)] for seeds in seeds_by_doc], pa.list_(pa.int64())
        )

    return F.arrow_udf(hash_seeds, "array<long>")(F.struct("hashes", "chars"))


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return (`earlier`, `later`) document pairs that share a seed, each with its `lines` count."""
    postings = signatures.select(
        F.struct("doc", F.size("hashes").alias("lines")).alias("later"),
        F.explode("seeds").alias("seed"),
    )
    first_docs = aggregate_by_key(postings, "seed", earlier=F.min("later")).filter(
        "rows > 1"
    )
    matches = postings.join(first_docs, "seed")
    return matches.select("earlier", "later").filter("earlier < later").distinct()


def _build_alignment_groups(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Group the pairs' signatures so that each reference document is followed by its queries.

    The reference (`host`) is the longer document of a pair, so a long signature is not copied for
    each of many short queries. Its queries are salted (`room`) to spread them across tasks.
    """
    ref_is_later = F.col("later.lines") > F.col("earlier.lines")
    reference = F.when(ref_is_later, F.col("later.doc")).otherwise(F.col("earlier.doc"))
    query = F.when(ref_is_later, F.col("earlier.doc")).otherwise(F.col("later.doc"))
    salt = F.pmod(F.xxhash64(query), F.lit(skew_split_count(pairs.sparkSession)))
    queries = store(
        pairs.select(reference, salt, query, ref_is_later).toDF(
            "host", "room", "doc", "host_is_later"
        )
    )
    references = queries.selectExpr(
        "host", "room", "host AS doc", "NULL AS host_is_later"
    ).distinct()
    return (
        queries.union(references)
        .join(signatures, "doc")
        .repartition("host", "room")
        .sortWithinPartitions("host", "room", F.asc_nulls_first("host_is_later"))
        .withColumn(
            "doc", F.when(F.col("host_is_later"), F.col("host")).otherwise(F.col("doc"))
        )
    )


class _AlignmentIndex:
    """A reference signature, indexed so alignment cost scales with its overlap with the query."""

    def __init__(self, signature: dict, min_block_chars: int):
        self.outline = signature
        self.places = index_positions(signature["hashes"])
        self.min_block_chars = min_block_chars
        self.seeds = _find_seeds(signature, min_block_chars)

    def _aligned(self, query: dict) -> Iterator[Span]:
        """Yield the later document's spans for blocks that both documents have in the same order."""
        common = {
            pos
            for line_hash in set(query["hashes"])
            for pos in self.places.get(line_hash, ())
        }
        # Collapse each run of unmatched lines to a single line.
        positions = sorted(
            {0, *common, *(pos + 1 for pos in common)} - {len(self.outline["hashes"])}
        )
        ref_hashes = [self.outline["hashes"][pos] for pos in positions]
        for ref_start, query_start, length in common_blocks(
            ref_hashes, query["hashes"]
        ):
            start = positions[ref_start] if query["host_is_later"] else query_start
            yield start, start + length

    def _shared_seeds(self, query: dict) -> Iterator[Span]:
        """Yield the later document's spans for seeds that occur anywhere in the earlier one."""
        for seed, query_spans in _find_seeds(query, self.min_block_chars).items():
            if ref_spans := self.seeds.get(seed):
                yield from ref_spans if query["host_is_later"] else query_spans

    def blocks_of_later(self, query: dict) -> Iterator[tuple[int, int]]:
        """Yield the first and last line number of each block to remove from the later document."""
        later = self.outline if query["host_is_later"] else query
        line_numbers, block_ends = later["numbers"], {}
        for start, end in self._aligned(query):
            if sum(later["chars"][start:end]) >= self.min_block_chars:
                block_ends.update(dict.fromkeys(range(start, end), end))
                yield line_numbers[start], line_numbers[end - 1]
        for start, end in self._shared_seeds(query):
            if end > block_ends.get(start, 0):
                yield line_numbers[start], line_numbers[end - 1]


def _align_batches(
    batches: Iterator[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    reference = None
    for batch in batches:
        removals = []
        for index, row in enumerate(
            batch.drop_columns(["doc", "host"]).to_struct_array()
        ):
            signature = row.as_py()
            if signature["host_is_later"] is None:
                reference = _AlignmentIndex(signature, min_block_chars)
            else:
                removals += [
                    (index, *block) for block in reference.blocks_of_later(signature)
                ]
        if removals:
            indices, first, last = (
                pa.array(values, pa.int32()) for values in zip(*removals)
            )
            yield pa.record_batch(
                {"doc": batch["doc"].take(indices), "first": first, "last": last}
            )


def _remove_lines(numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_numbers, lambda number: lines[number])
        )

    deduplicated_text = let(F.split(sanitized_text(), "\n"), join_remaining_lines)
    return F.struct(
        F.when(numbers.isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.coalesce(numbers, F.array().cast("array<int>")).alias("removed_lines"),
    )


def remove_common_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    boilerplate_holders: int = BOILERPLATE_MIN_DOCUMENTS,
) -> DataFrame:
    """Remove blocks shared with earlier documents from `text` and add `removed_lines`.

    Lines are split on line feeds, numbered from 0 and compared by a 64-bit hash after trimming
    whitespace. Blank lines neither match nor break a block, and are removed only inside one. Shared
    blocks of at least `min_block_chars` characters are removed regardless of position or frequency.
    Shorter blocks are treated as coincidental and kept, except for multi-word lines found in at
    least `boilerplate_holders` documents. The first document containing a line always keeps it.

    Documents are ordered by id, nulls first, with ties broken by text hash. Duplicate rows are
    treated as one document and get the same output. A null text stays null, and a full duplicate
    becomes empty. An existing `removed_lines` column is replaced; other columns pass through.
    """
    signatures = store(
        _build_line_signatures(docs).withColumn("seeds", _seed_hashes(min_block_chars))
    )
    groups = _build_alignment_groups(
        _find_candidate_pairs(signatures), signatures.drop("seeds", "is_phrase")
    )
    schema = (
        f"doc {signatures.schema['doc'].dataType.simpleString()}, first int, last int"
    )
    removals = store(
        groups.mapInArrow(
            partial(_align_batches, min_block_chars=min_block_chars), schema
        )
        .select("doc", F.explode(F.sequence("first", "last")).alias("number"))
        .union(
            _find_short_boilerplate(signatures, min_block_chars, boilerplate_holders)
        )
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set("number")).alias("numbers"))
    )
    release(signatures)
    return with_lookup(docs, _document_key(), removals, _remove_lines)
