"""Test BPE encoding and decoding against the `tokenizers` library and a naive merge loop."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderflow.llm.bpe import (
    DEFAULT_TOKENIZER,
    Vocabulary,
    decode,
    encode,
    round_trip,
    resolve_tokenizer_path,
)
from orderflow.llm.merge_tree import MergeTable
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's THEY'LL 'd ''s 12345 a-b_c",
    "one<|endoftext|>two <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|≯",
    "unbrokenstringofletters" * 200,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("both_ways", [round_trip, lambda docs: decode(encode(docs))])
def test_ids_and_decoded_texts_match_reference_tokenizer(spark, library, both_ways):
    result = both_ways(make_documents_df(spark, TEXTS))
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in TEXTS]
    assert [*map(unpacked, collect_by_id(result, "ids"))] == ids
    assert collect_by_id(result, "decoded") == library.decode_batch(
        ids, skip_special_tokens=False
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text("aZé'sß1 .\ń<|>"), min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer_on_arbitrary_text(
    library, vocabulary, texts
):
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [*map(unpacked, encoded)] == [library.encode(text).ids for text in texts]


def test_encoding_matches_reference_tokenizer_on_latin_characters(library, vocabulary):
    texts = [f"A{chr(code)}b {chr(code)}{chr(code)}" for code in range(0x250)]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [*map(unpacked, encoded)] == [library.encode(text).ids for text in texts]


@given(st.lists(st.integers(0, 1), min_size=1, max_size=31))
def test_batched_and_single_merges_pick_leftmost_lowest_rank_pair(word):
    rules = [
        ((0, 0), 2),
        ((1, 0), 3),
        ((2, 2), 4),
        ((2, 1), 5),
        ((3, 3), 6),
        ((4, 0), 7),
    ]
    pad_id = 8
    pairs = [pair for pair, _ in rules]
    merges = MergeTable(
        np.array([a * (pad_id + 1) + b for a, b in pairs]), np.arange(2, pad_id), pad_id
    )
    batched, single = np.array([[word + [pad_id] * (32 - len(word))]] * 2)
    merges.merge_side_by_side(batched)
    merges.merge_alone(single[0])

    while candidates := [
        (pairs.index(p), n) for n, p in enumerate(zip(word, word[1:])) if p in pairs
    ]:
        rank, pos = min(candidates)
        word[pos : pos + 2] = [rules[rank][1]]
    assert (
        batched[batched != pad_id].tolist() == single[single != pad_id].tolist() == word
    )


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark):
    rows = [(0, None), (1, np.array([0, 10**6, 1], "<u4").tobytes())]
    decoded = decode(spark.createDataFrame(rows, "doc_id long, ids binary"))
    assert collect_by_id(decoded, "decoded") == ["", '! "']


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load("byte_bpe_50k.json")
