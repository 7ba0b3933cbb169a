"""Test near-duplicate detection against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderflow.llm.near_dedup import drop_near_duplicates, near_duplicates
from orderflow.llm.signatures import InvertedIndex, MinHash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edited,
    make_documents_df,
    make_prose,
    words,
)
from tests.support.tables import collect_sorted_rows


def make_shingles(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_clusters(texts, size):
    shingle_sets, labels = [make_shingles(text, size) for text in texts], list(
        range(len(texts))
    )
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= 80 * (len(first) + len(second) - overlap):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def corpus():
    chain_words = words("ribbon", 400)
    unique_words = [f"w{n}" for n in range(104)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(edited(make_prose("crowd", 150), n, n % 8 / 200) for n in range(150)),
        *(edited(make_prose(n % 25, 200), n, 0.012) for n in range(70)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(make_prose("shared", 60) + " " + make_prose(n, 12) for n in range(30)),
        # Boundary cases: Jaccard similarity of exactly 0.8, and one shingle below the threshold.
        *(" ".join(unique_words[:end]) for end in (103, 83)),
        *(" ".join(unique_words[::-1][:end]) for end in (104, 83)),
    ]


@pytest.mark.parametrize(("size", "block_bytes"), [(4, 40_000), (5, 1 << 20)])
def test_components_match_brute_force(spark, size, block_bytes):
    result = near_duplicates(
        make_documents_df(spark, corpus()), MinHash(size), block_bytes
    )
    assert collect_sorted_rows(result) == brute_force_clusters(corpus(), size)


def test_salting_large_components_does_not_change_results(strained):
    result = near_duplicates(
        make_documents_df(strained, corpus()), MinHash(4), block_bytes=40_000
    )
    assert collect_sorted_rows(result) == brute_force_clusters(corpus(), 4)


def test_prefix_and_skip_merging_finds_all_rows_meeting_collision_threshold():
    signatures = np.random.default_rng(0).choice(4, (300, 64), p=[0.75, 0.1, 0.1, 0.05])
    index = InvertedIndex(signatures)
    eligible = np.arange(300) % 3 > 0
    for probe in range(0, 300, 15):
        collisions = (signatures == signatures[probe]).sum(axis=1)
        expected = np.flatnonzero(eligible & (collisions >= 40))
        assert sorted(index.matches(probe, eligible, 40)) == expected.tolist()


def test_minhash_collisions_follow_binomial_distribution():
    texts = [
        " ".join(f"{n}-{k}" for k in range(start, start + 90))
        for n in range(500)
        for start in (0, 10)
    ]
    sketches = MinHash(shingle_words=1).sketch(pa.array(texts))
    signatures = np.array(sketches.field("signature").to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=1)
    assert collisions.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert collisions.min() > MinHash().threshold > 64


def test_treats_duplicate_ids_as_one_document_and_keeps_null_ids(spark):
    rows = [
        (1, make_prose(1)),
        (2, make_prose(1)),
        (2, make_prose(1)),
        (2, make_prose(2)),
        (3, make_prose(2)),
    ]
    deduped = drop_near_duplicates(
        make_documents_df(spark, [*rows, (None, make_prose(1))])
    )
    assert collect_sorted_rows(deduped, "doc_id") == [(1,), (None,)]
