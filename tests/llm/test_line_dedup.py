"""Test patience diff, and check line deduplication against a brute-force scan of earlier documents."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderflow.llm.line_dedup import remove_common_blocks
from orderflow.llm.patience import align, common_blocks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_prose,
)
from tests.support.tables import collect_sorted_rows

A, B, C, D, E = (make_prose(n, 10) for n in range(5))
UNIQUE_ITEMS = st.lists(st.integers(0, 20), unique=True)


def brute_force_duplicate_lines(texts, min_chars=20):
    """Return each text's line numbers in blocks of at least `min_chars` shared with an earlier text."""
    docs = [
        [(n, line) for n, line in enumerate(text.split("\n")) if line] for text in texts
    ]
    removed = [set() for _ in docs]
    for doc_id, later in enumerate(docs):
        for earlier in docs[:doc_id]:
            for i, j in product(range(len(earlier)), range(len(later))):
                matched_chars = 0
                for (_, earlier_line), (line_number, line) in zip(
                    earlier[i:], later[j:]
                ):
                    if line != earlier_line:
                        break
                    matched_chars += len(line)
                    if matched_chars >= min_chars:
                        removed[doc_id].update(range(later[j][0], line_number + 1))
    return [*map(sorted, removed)]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_is_maximal_common_subsequence(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    for (i, j), (k, m) in pairwise([(-1, -1), *matches, (len(a), len(b))]):
        assert i < k and j < m
        assert not set(a[i + 1 : k]) & set(b[j + 1 : m])


@given(UNIQUE_ITEMS, UNIQUE_ITEMS)
def test_alignment_of_unique_items_is_longest_common_subsequence(a, b):
    lcs_length = defaultdict(int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            matched = lcs_length[i - 1, j - 1] + (x == y)
            lcs_length[i, j] = max(lcs_length[i - 1, j], lcs_length[i, j - 1], matched)
    assert len(align(a, b)) == lcs_length[len(a) - 1, len(b) - 1]


def test_alignment_prefers_unique_line_over_repeated_lines():
    assert align("Uxxx", "xxxU") == [(0, 3)]


def test_aligns_long_sequences_without_unique_items():
    a, b = (random.Random(seed).choices(range(5), k=50_000) for seed in (1, 2))
    assert len(align(a, b)) > 10_000


def test_removes_common_blocks_from_later_document(spark):
    expected_by_input = {
        f"{A}\nOk.\n{B}\n{C}\nBye.": f"{A}\nOk.\n{B}\n{C}\nBye.",
        f"{D}\n\n  {A}\r\n\nOk.\n{B}\n\n{E}\nBye.": f"{D}\n\n\n{E}\nBye.",
        f"{A}\nOk.\n{B}\n{C}\nBye. ": "",
        "Ok.\nSomething else entirely.": "Ok.\nSomething else entirely.",
        None: None,
    }
    deduped = remove_common_blocks(make_documents_df(spark, [*expected_by_input]))
    assert collect_by_id(deduped, "text") == [*expected_by_input.values()]
    assert collect_by_id(deduped, "removed_lines") == [
        [],
        [2, 3, 4, 5],
        [0, 1, 2, 3, 4],
        [],
        [],
    ]


def test_line_shared_by_all_documents_is_kept_only_in_first(strained):
    texts = [f"{make_prose(n + 10, 10)}\n{A}" for n in range(300)]
    deduped = remove_common_blocks(make_documents_df(strained, texts))
    assert collect_by_id(deduped, "removed_lines") == [[]] + [[1]] * 299


def test_removed_lines_match_pairwise_diff(spark):
    rng = random.Random(0)
    pool = [f"{n} {'x' * (n % 25)}." for n in range(150)]
    starts = [int(140 * rng.random() ** 3) for _ in range(80)]
    docs = [
        [line for line in pool[start:][: 3 + start % 11] if rng.random() < 0.8]
        for start in starts
    ]
    expected = []
    for doc_id, lines in enumerate(docs):
        blocks = [
            range(j, j + n)
            for earlier in docs[:doc_id]
            for _, j, n in common_blocks(earlier, lines)
        ]
        long_blocks = [
            block for block in blocks if sum(len(lines[n]) for n in block) >= 20
        ]
        expected.append(sorted(set().union(*long_blocks)))
    deduped = remove_common_blocks(make_documents_df(spark, [*map("\n".join, docs)]))
    assert collect_by_id(deduped, "removed_lines") == expected


@pytest.mark.parametrize("swapped", [3, 40])
def test_removes_swapped_passages_regardless_of_document_frequency(strained, swapped):
    texts = [f"{A}\n{B}\n{E}\n{C}\n{D}"]
    texts += [f"{C}\n{D}\n{make_prose(n + 10, 10)}\n{A}\n{B}" for n in range(swapped)]
    removed = collect_by_id(
        remove_common_blocks(make_documents_df(strained, texts)), "removed_lines"
    )
    assert (
        removed == brute_force_duplicate_lines(texts) == [[]] + [[0, 1, 3, 4]] * swapped
    )


def test_removes_block_absent_from_first_and_last_documents_sharing_its_lines(spark):
    block = f"{A}\n\n{B}\nOk."
    deduped = remove_common_blocks(
        make_documents_df(spark, [A, B, "Ok.", block, A, B, "Ok.", block])
    )
    assert collect_by_id(deduped, "text") == [A, B, "Ok.", "\nOk.", "", "", "Ok.", ""]


@pytest.mark.parametrize("min_chars", [1, 20, 45])
def test_matches_brute_force_on_shuffled_repeated_and_blank_lines(strained, min_chars):
    rng = random.Random(min_chars)
    pool = ["", "", *("x" * n for n in (1, 2, 4, 7, 9, 10, 13, 19, 20, 31))]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(120)]
    deduped = remove_common_blocks(make_documents_df(strained, texts), min_chars)
    assert collect_by_id(deduped, "removed_lines") == brute_force_duplicate_lines(
        texts, min_chars
    )


def test_removes_short_multiword_line_with_high_document_frequency(strained):
    texts = [
        f"Read more.\n{make_prose(n + 10, 10)}\nAnd.\n{n}\n Read more."
        for n in range(16)
    ]
    texts += [f"It is.\n{make_prose(n + 30, 10)}\nIt is." for n in range(15)]
    deduped = remove_common_blocks(make_documents_df(strained, texts))
    assert collect_by_id(deduped, "removed_lines") == [[]] + [[0, 4]] * 15 + [[]] * 15


def test_documents_without_common_blocks_are_unchanged(spark):
    assert (
        collect_by_id(
            remove_common_blocks(make_documents_df(spark, EDGE_CASE_TEXTS)), "text"
        )
        == EDGE_CASE_TEXTS
    )


def test_null_id_sorts_first_and_identical_rows_are_not_deduplicated(spark):
    docs = make_documents_df(
        spark, [(1, f"{A}\n{B}"), (1, f"{A}\n{B}"), (1, f"{C}\n{D}"), (None, A)]
    )
    assert collect_sorted_rows(remove_common_blocks(docs), "doc_id", "text") == [
        *sorted([(1, B), (1, B), (1, f"{C}\n{D}")]),
        (None, A),
    ]
