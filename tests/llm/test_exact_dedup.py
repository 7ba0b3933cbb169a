"""Test chunk-based exact deduplication against grouping by full text."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderflow.llm.exact_dedup import content_defined_chunks, exact_duplicates
from orderflow.llm.frames import sanitized_text
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
)
from tests.support.tables import collect_sorted_rows


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_groups_match_full_text_grouping_despite_hash_collisions(strained, hash_bits):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "É x",
        "É X",
        "K",
        "K",
        "a.b.",
        "b.a.",
        "A.B.",
    ]
    texts += [
        transform(make_prose(n % 20, 30))
        for n in range(30)
        for transform in (str, str.upper)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    result = exact_duplicates(
        make_documents_df(strained, texts), clauses_per_chunk=2, hash_bits=hash_bits
    )
    assert collect_sorted_rows(result) == sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1], sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_chunks_are_lossless_size_bounded_and_shift_resistant(spark):
    texts = [
        make_prose(1, 5000),
        "Something new in front. " + make_prose(1, 5000),
        "z" * 10**5,
        *EDGE_CASE_TEXTS,
    ]
    chunked = make_documents_df(spark, texts).withColumn(
        "chunks", content_defined_chunks(sanitized_text())
    )
    chunks = collect_by_id(chunked, "chunks")
    assert ["".join(doc_chunks) for doc_chunks in chunks] == [
        text or "" for text in texts
    ]
    assert chunked.filter(
        F.exists("chunks", lambda chunk: F.length(chunk) > 128 * 257)
    ).isEmpty()
    assert len(chunks[0]) > 10
    assert len(set(chunks[0]) - set(chunks[1])) <= 2


def test_counts_duplicate_rows_and_keeps_null_id_only_if_text_is_unique(spark):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    assert collect_sorted_rows(exact_duplicates(docs).drop("text_sha256")) == [
        (1, 1, 3, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
