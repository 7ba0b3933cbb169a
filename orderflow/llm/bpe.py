"""Byte-pair encoding and decoding with the vocabulary of a `tokenizers` file.

The vocabulary is broadcast, so texts are never shuffled. Within a slice of texts, each distinct
word is split and merged once (see `merge_tree`). Token IDs are packed into a binary column as
little-endian uint32, which is what training loaders read and is much cheaper than an array column.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from orderflow.llm.frames import (
    BroadcastValue,
    map_text_slices,
    iter_text_slices,
    make_struct_array,
    with_struct_fields,
)
from orderflow.llm.merge_tree import MergeTable
from orderflow.llm.words import Words, lengths_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

# Larger slices have fewer distinct words to encode per byte of input.
_SLICE_BYTES = 6 << 20
_SHORT_WORD_SLOTS = 64
_SLOTS_PER_BATCH = 1 << 16

# Printable Latin-1 is already in NFC, with the same casing and classes in all Unicode versions.
_PLAIN_WORD = "^[!-~¡-ÿ]+$"
_WORD_END = "\n"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve `name` against the `TOKENIZER_DIR` environment variable unless it is absolute."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character, remapping space and non-printable bytes to U+0100 onwards."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(unused_code_points))
        for b in range(256)
    ]


def _regroup(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary or string values, along with their offsets."""
    joined = b"".join(values.cast(pa.binary()).to_numpy(zero_copy_only=False))
    return np.frombuffer(joined, np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with lowercasing, whitespace removal and end-of-word markers."""

    tokens: pa.Array
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[str, int]
    pattern: str
    normalizer: normalizers.Normalizer
    splitter: pre_tokenizers.PreTokenizer

    @classmethod
    def load(cls, name: str = DEFAULT_TOKENIZER) -> "Vocabulary":
        """Load a `tokenizers` file, raising ValueError if its tokenizer type is unsupported."""
        raw_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
        spec = json.loads(raw_json)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        normalizer_steps = (spec["normalizer"] or {}).get("normalizers")
        if not suffix or normalizer_steps != _NORMALIZERS or spec["decoder"]:
            raise ValueError(
                f"{name} is not a lower-casing BPE vocabulary with word ends"
            )

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        pair_keys = [
            ids[left] * (len(ids) + 1) + ids[right] for left, right in model["merges"]
        ]
        merged_ids = [ids[left + right] for left, right in model["merges"]]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        return cls(
            tokens=pa.array(sorted(ids, key=ids.get)),
            byte_ids=np.array([ids[char] for char in _byte_alphabet()]),
            last_byte_ids=np.array([ids[char + suffix] for char in _byte_alphabet()]),
            merges=MergeTable(np.array(pair_keys), np.array(merged_ids), gap=len(ids)),
            special_ids=special_ids,
            pattern=pattern,
            normalizer=Tokenizer.from_str(raw_json).normalizer,
            splitter=pre_tokenizers.Split(Regex(pattern), "removed", invert=True),
        )

    def _split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize words into pieces, terminating each word with `_WORD_END`.

        Return the pieces and each input word's index in the output word order.
        """
        special_pattern = "|".join(map(regex.escape, self.special_ids)) or _WORD_END
        is_plain = pc.and_not(
            pc.match_substring_regex(words, _PLAIN_WORD),
            pc.match_substring_regex(words, special_pattern),
        )
        plain_text = _WORD_END.join(
            [*words.filter(is_plain).to_numpy(zero_copy_only=False), ""]
        )
        pieces = regex.findall(f"{_WORD_END}|{self.pattern}", plain_text.lower())
        special_splitter = regex.compile(f"({special_pattern})")
        for word in words.filter(pc.invert(is_plain)).to_pylist():
            for part in special_splitter.split(word):
                if part in self.special_ids:
                    pieces.append(part)
                else:
                    normalized = self.normalizer.normalize_str(part)
                    pieces.extend(
                        piece for piece, _ in self.splitter.pre_tokenize_str(normalized)
                    )
            pieces.append(_WORD_END)
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.array(pieces, pa.string()), np.argsort(order)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token IDs for each piece."""
        data, offsets = _flatten_bytes(pieces)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        pad_id = self.merges.gap
        symbols = self.byte_ids[data]
        symbols[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        for piece, token_id in {_WORD_END: pad_id, **self.special_ids}.items():
            if (index := pieces.index(piece).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = [token_id] + [pad_id] * (
                    lengths[index] - 1
                )

        padded_sizes = 1 << np.frexp(lengths)[1]
        for size in np.unique(padded_sizes).tolist():
            bucket = np.flatnonzero(padded_sizes == size)
            batch_size = max(_SLOTS_PER_BATCH // size, 1)
            for batch in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = concat_ranges(starts[batch], lengths[batch])
                valid_mask = np.arange(size) < lengths[batch, None]
                rows = np.full(valid_mask.shape, pad_id)
                rows[valid_mask] = symbols[positions]
                if size <= _SHORT_WORD_SLOTS:
                    self.merges.merge_side_by_side(rows)
                else:
                    for row in rows:
                        self.merges.merge_alone(row)
                symbols[positions] = rows[valid_mask]
        is_token = symbols != pad_id
        ids = symbols[is_token].astype(np.uint32)
        return pa.ListArray.from_arrays(lengths_to_offsets(is_token)[offsets], ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        words = Words.of(texts)
        pieces, word_indices = self._split(words.vocabulary)
        word_ends = np.flatnonzero(
            pc.equal(pieces, _WORD_END).to_numpy(zero_copy_only=False)
        )
        pieces = pieces.dictionary_encode()
        ids_by_piece = self._merge(pieces.dictionary).take(pieces.indices)
        ids_by_word = _regroup(ids_by_piece, np.append(0, word_ends + 1)).take(
            word_indices
        )
        ids_by_text = _regroup(ids_by_word.take(words.codes), words.offsets)
        offsets = pa.py_buffer(ids_by_text.offsets.to_numpy() * np.int32(ID_BYTES))
        data = pa.py_buffer(ids_by_text.values.to_numpy().astype("<u4", copy=False))
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, data])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed IDs into space-separated tokens, skipping unknown IDs."""
        decoded = [pa.array([], pa.string())]
        for batch in iter_text_slices(packed_ids):
            data, offsets = _flatten_bytes(batch)
            ids = data.view("<u4")
            offsets = offsets // ID_BYTES
            if not (is_known := ids < len(self.tokens)).all():
                ids = ids[is_known]
                offsets = lengths_to_offsets(is_known)[offsets]
            tokens = pa.ListArray.from_arrays(offsets, self.tokens.take(ids))
            decoded.append(pc.binary_join(tokens, " "))
        return pa.concat_arrays(decoded)


def encode(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Add an `ids` column of packed token IDs that match the `tokenizers` library's output.

    No special tokens are added, and there is no truncation or padding. Special tokens already in
    the text map to their IDs. Null or blank text produces no IDs. Each row is encoded independently,
    including duplicates. An existing `ids` column is replaced and other columns are preserved.
    """
    vocabulary = BroadcastValue(docs, Vocabulary.load(tokenizer))
    ids = map_text_slices(
        lambda texts: vocabulary.value.encode(texts), "binary", _SLICE_BYTES
    )
    return with_struct_fields(docs, F.struct(ids.alias("ids")))


def decode(df: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Decode `ids` into a `decoded` column of space-separated tokens with end-of-word markers.

    Special tokens are preserved, and null `ids` decode to an empty string.
    """
    vocabulary = BroadcastValue(df, Vocabulary.load(tokenizer))

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(packed_ids.fill_null(b""))

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))


def round_trip(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Compute `decode(encode(docs))` using one Python worker per task instead of two."""
    vocabulary = BroadcastValue(docs, Vocabulary.load(tokenizer))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encode(texts)
        return make_struct_array(ids=ids, decoded=vocabulary.value.decode(ids))

    return with_struct_fields(
        docs,
        map_text_slices(encode_and_decode, "ids binary, decoded string", _SLICE_BYTES),
    )
