"""Word tokenization and sliding windows (n-grams) for a batch of texts, stored as flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX_MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * GOLDEN_GAMMA
    return values ^ (values >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one code per distinct value."""
    return pd.factorize(values)[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(encoded, categorize=False)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text i contains `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def windows(self, size: int, keep_short: bool = False) -> "Windows":
        """Return all sliding windows of `size` words.

        With `keep_short`, a shorter text with at least one word also produces a single window.
        """
        counts = np.maximum(self.lengths - size + 1, keep_short & (self.lengths > 0))
        text_ids = np.repeat(np.arange(len(counts)), counts)
        return Windows(
            self,
            size,
            concat_ranges(self.offsets[:-1], counts),
            text_ids,
            lengths_to_offsets(counts),
        )

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words in any `size`-word window that repeats within its text."""
        windows = self.windows(size)
        window_ids = windows.identities(per_text=True)
        starts = windows.starts[np.bincount(window_ids)[window_ids] > 1]
        is_covered = np.zeros(len(self.codes), bool)
        for offset in range(size):
            is_covered[starts + offset] = True
        return is_covered


@dataclass(frozen=True)
class Windows:
    """Word n-grams with positions (`starts`) and text indices (`owners`), grouped by `offsets`."""

    words: Words
    size: int
    starts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of word values per window position, zero-padded past each text's end."""
        pad_width = self.size - 1
        padded = np.insert(values, np.repeat(self.words.offsets[1:], pad_width), 0)
        starts = self.starts + pad_width * self.owners
        for offset in range(self.size):
            yield padded[offset:][starts]

    def hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        """Combine per-word hashes into a 64-bit hash for each window."""
        combined = np.zeros(len(self.starts), np.uint64)
        for values in self._columns(word_hashes):
            combined = combined * GOLDEN_GAMMA + values
        return mix64(combined)

    def identities(self, per_text: bool = False) -> np.ndarray:
        """Assign zero-based IDs such that windows share an ID if and only if they are equal.

        With `per_text`, equal windows from different texts get different IDs.
        """
        combined = self.owners if per_text else np.zeros_like(self.owners)
        radix = len(self.words.vocabulary) + 1
        for codes in self._columns(self.words.codes + 1):
            if (int(combined.max(initial=0)) + 1) * radix >= 2**63:
                combined = factorize(combined)
            combined = combined * radix + codes
        return factorize(combined)

    def sets(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the distinct window values for each text, in ascending order."""
        return [
            distinct(text_values)
            for text_values in np.split(values, self.offsets[1:-1])
        ]
