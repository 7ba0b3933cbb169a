"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderflow.llm import prefix_doubling
from orderflow.llm.anchors import Anchors
from orderflow.llm.frames import store
from orderflow.llm.prefix_doubling import find_repeated_runs, sort_pairs
from orderflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, edited, make_documents_df, make_prose
from tests.support.tables import collect_sorted_rows


def brute_force_substring_dedup(texts, window):
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[pos : pos + window] for pos in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(substring for doc_windows in windows for substring in doc_windows)
    for data, doc_windows in zip(encoded, windows):
        mask = bytearray(len(data))
        for pos, substring in enumerate(doc_windows):
            if counts[substring] > 1:
                mask[pos : pos + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, texts, window, shard_bytes):
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, shard_bytes
    )
    rows = collect_sorted_rows(result_df, "doc_id", "removed", "kept")
    actual = [
        ([*map(tuple, removed_spans)], kept_bytes)
        for _, removed_spans, kept_bytes in rows
    ]
    assert actual == [*brute_force_substring_dedup(texts, window)]


def make_shards_df(spark, texts_by_shard):
    rows = [
        (shard_id, [len(text) for text in texts], "\0".join([*texts, ""]).encode())
        for shard_id, texts in enumerate(texts_by_shard)
    ]
    return spark.createDataFrame(rows, "shard long, lengths array<long>, data binary")


def letters(seed, count):
    return "".join(random.Random(seed).choices(ascii_letters, k=count))


@pytest.mark.parametrize("shard_bytes", [700, 1 << 17])
def test_deduplicates_shared_passages_copies_and_periodic_texts(spark, shard_bytes):
    passage = "".join(random.Random(0).choices("abcdefgh", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_prose("copied")] * 3,
        make_prose("copied")[:330],
        *(edited(make_prose(n % 4, 300), n, 0.02) for n in range(16)),
        *(
            f"{make_prose(n + 50, 20)} {make_prose('shared', 50)} {make_prose(n + 90, n)}"
            for n in range(30)
        ),
        *(f"{n}{passage[:200]}{n} {n}{passage[201:]}{n}" for n in range(2)),
        *(f"{delimiter}{passage[::-1][:199]}{delimiter}" for delimiter in "éè"),
        *(passage[100:200], passage[200:300], passage[100:300]),
    ]
    assert_matches_brute_force(spark, texts, 200, shard_bytes)


@pytest.mark.parametrize("window", [1, 7, 13])
def test_deduplicates_short_windows_over_small_alphabet(strained, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\x00é", k=n)) for n in range(90)]
    assert_matches_brute_force(strained, [*texts, "q"], window, 500)


@pytest.mark.parametrize("fan_out", [4, 512])
def test_prefix_doubling_matches_brute_force_at_low_and_high_fan_out(spark, fan_out):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", [9, 1], k=300)) for _ in range(12)]
    rows = [(n, [len(text)], f"{text}\0".encode()) for n, text in enumerate(texts)]
    shards_df = spark.createDataFrame(
        rows, "shard long, lengths array<long>, data binary"
    )
    runs = collect_sorted_rows(
        find_repeated_runs(shards_df, 45, positions_per_bucket=100, fan_out=fan_out)
    )
    expected = [
        (n, spans)
        for n, (spans, _) in enumerate(brute_force_substring_dedup(texts, 45))
        if spans
    ]
    assert [(n, [*zip(starts, ends)]) for n, starts, ends in runs] == expected != []


@pytest.mark.parametrize("fan_out", [4, 512])
def test_only_cross_shard_prefixes_advance_to_next_pass(spark, monkeypatch, fan_out):
    candidates_by_pass = []

    def store_spy(df):
        stored_df = store(df)
        if "data" in stored_df.columns:
            candidates_by_pass.append(collect_sorted_rows(stored_df.drop("data")))
        return stored_df

    monkeypatch.setattr(prefix_doubling, "store", store_spy)
    shared = letters("shared", 30)
    texts = [
        f"{shared}0{letters(0, 69)}",
        f"{shared}1{letters(1, 69)}",
        letters(2, 100),
    ]
    shards_df = make_shards_df(spark, [[texts[0]] * 2, [texts[1]], [texts[2]] * 2])
    runs = collect_sorted_rows(
        find_repeated_runs(shards_df, 24, positions_per_bucket=100, fan_out=fan_out)
    )
    assert runs == [
        (0, [0, 101], [100, 201]),
        (1, [0], [30]),
        (2, [0, 101], [100, 201]),
    ]
    assert candidates_by_pass == [
        [(0, [0, 101], [n, 101 + n]), (1, [0], [n])] for n in (19, 7)
    ]


def test_repeats_within_and_across_shards_merge_into_one_run(spark):
    text = letters(0, 100)
    shards_df = make_shards_df(
        spark, [[text, text[30:70]], [text[:40], text[70:]], ["short"], []]
    )
    assert collect_sorted_rows(find_repeated_runs(shards_df, 24)) == [
        (0, [0, 101], [100, 141]),
        (1, [0, 41], [40, 71]),
    ]


@pytest.mark.parametrize("shard_bytes", [30, 1 << 17])
def test_handles_null_and_duplicate_ids_and_texts(spark, shard_bytes):
    text = letters(0, 60)
    rows = [
        (None, text),
        (1, text[:30]),
        (1, text[:30]),
        (1, text[40:]),
        (2, None),
        (None, ""),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    actual = collect_sorted_rows(
        remove_repeated_passages(docs_df, 14, shard_bytes), "doc_id", "kept"
    )
    expected = zip(rows, brute_force_substring_dedup([text for _, text in rows], 14))
    assert Counter(actual) == Counter(
        (doc_id, kept_bytes) for (doc_id, _), (_, kept_bytes) in expected
    )


def test_pairs_are_ranked_by_value_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        prefix_doubling, "_scatter", lambda pairs: pairs.sum(1) << np.uint64(60)
    )
    pairs = np.random.default_rng(0).integers(0, 5, (200, 2), np.uint64)
    ranks, distinct_pairs = sort_pairs(pairs)
    assert (distinct_pairs[ranks] == pairs).all()
    assert len(distinct_pairs) == len(np.unique(pairs, axis=0))


@given(st.text("ab ", min_size=40, max_size=120), st.text("abc"), st.integers(1, 40))
def test_anchor_prefilter_retains_every_repeated_window(repeated, separator, window):
    text = f"{repeated}{separator}{repeated}".encode()
    anchors = Anchors.of(text, window)
    fingerprints, counts = np.unique(anchors.witnesses(), return_counts=True)
    runs = [*anchors.suspect_runs(fingerprints[counts > 1])]
    assert runs[0][0] == 0 and runs[0][1] >= len(repeated)
    assert runs[-1][0] <= len(text) - len(repeated) and runs[-1][1] == len(text)
