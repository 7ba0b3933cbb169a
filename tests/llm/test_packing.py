"""Tests for sequence packing against brute-force and per-item best-fit references."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderflow.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from orderflow.llm.bpe import DEFAULT_TOKENIZER, resolve_tokenizer_path
from orderflow.llm.packing import assemble_sequences, chunk_documents, pack
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, make_prose
from tests.support.tables import collect_sorted_rows

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def histogram(sizes):
    return np.bincount(np.array(sizes, int), minlength=CAPACITY + 1)


def expand_bins(plan):
    return [
        [*Counter(dict(bins.contents)).elements()]
        for bins in plan
        for _ in range(bins.count)
    ]


@cache
def fewest_bins(sizes):
    if not sizes:
        return 0
    other_indices = range(1, len(sizes))
    return 1 + min(
        fewest_bins(tuple(sizes[i] for i in other_indices if i not in chosen))
        for count in range(len(sizes))
        for chosen in combinations(other_indices, count)
        if sizes[0] + sum(sizes[i] for i in chosen) <= CAPACITY
    )


@settings(max_examples=400, deadline=None)
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(histogram(sizes))
    remaining = tuple(np.repeat(np.arange(CAPACITY + 1), remaining).tolist())
    assert all(sum(contents) <= CAPACITY for contents in expand_bins(fixed))
    assert sorted([*sum(expand_bins(fixed), []), *remaining]) == sorted(sizes)
    assert len(expand_bins(fixed)) + fewest_bins(remaining) == fewest_bins(
        tuple(sorted(sizes))
    )


@given(st.lists(st.integers(1, CAPACITY), max_size=200))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max([load for load in loads if load + size <= CAPACITY], default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(histogram(sizes))))
    ) == sorted(loads)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(histogram([29, 20, 10, 14, 9, 7, 7]))
    assert expand_bins(fixed) == [[29], [20, 10], [14, 9, 7], [7]]
    assert not remaining.any()


def test_bin_plan_stays_compact_for_trillions_of_items():
    counts = np.append(0, np.random.default_rng(0).integers(0, 10**10, 2048))
    plan = plan_bins(counts)
    packed_counts = np.zeros_like(counts)
    for contents, bin_count in plan:
        for size, items_per_bin in contents:
            packed_counts[size] += items_per_bin * bin_count
    assert (packed_counts == counts).all()
    assert len(plan) < 3 * len(counts)


def test_sequences_contain_every_token_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(make_prose(n, n) for n in range(60)),
    ]
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))
    expected = [
        (doc_id, start // 64, start, len(chunk), chunk.tobytes())
        for doc_id, text in enumerate(texts)
        for ids in [np.array([*tokenizer.encode(text or "").ids, 0], "<u4")]
        for start in range(0, len(ids), 64)
        for chunk in [ids[start : start + 64]]
    ]
    packed_df = pack(chunk_documents(make_documents_df(spark, texts), 64), 64)
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert len(sequences[sequence_id]) == 4 * offset
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) <= 4 * 64
    assert len(sequences) <= sum(row[3] for row in expected) // 64 + 2
    assert collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids") == [
        *sequences.items()
    ]


def test_packing_ties_and_duplicates_is_independent_of_partitioning(strained):
    rows = [
        (None, 0, 3),
        (None, 0, 3),
        (1, 0, 3),
        *((n, 0, 3 + n % 2) for n in range(500)),
    ]
    chunks_df = strained.createDataFrame(rows, "doc_id long, piece int, length long")
    packed_rows = collect_sorted_rows(pack(chunks_df, 10))
    assert len({row[3:] for row in packed_rows}) == len(rows)
    assert collect_sorted_rows(pack(chunks_df.repartition(5), 10)) == packed_rows


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )
