"""MinHash signatures and an inverted-index similarity join within a tile of documents."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderflow.llm.frames import make_struct_array
from orderflow.llm.words import (
    Windows,
    Words,
    factorize,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LISTS_PER_SKIP = 16


class InvertedIndex:
    """Index from each signature (coordinate, value) pair to a sorted posting list of rows."""

    def __init__(self, signatures: np.ndarray):
        self.count, num_perm = signatures.shape
        value_ids = factorize(signatures.ravel()).reshape(signatures.shape)
        self.lists_of = factorize((value_ids * num_perm + np.arange(num_perm)).ravel())
        self.lengths = np.bincount(self.lists_of)
        self.starts = lengths_to_offsets(self.lengths)
        self.lists_of = self.lists_of.reshape(signatures.shape)
        self.entries = np.sort(
            self.lists_of * self.count + np.arange(self.count)[:, None], None
        )
        self.rows = self.entries % self.count

    def matches(self, probe: int, eligible: np.ndarray, threshold: int) -> np.ndarray:
        """Return eligible rows with at least `threshold` collisions with `probe`, best match first.

        Uses prefix filtering: a match must appear outside the `threshold - 1` longest posting
        lists, so only the shorter lists are merged to generate candidates. The long lists are then
        binary-searched for those candidates, pruning any that can no longer reach the threshold.
        """
        list_ids = self.lists_of[probe]
        list_ids = list_ids[np.argsort(self.lengths[list_ids])]
        prefix, suffix = np.split(list_ids, [len(list_ids) - threshold + 1])
        prefix_rows = self.rows[
            concat_ranges(self.starts[prefix], self.lengths[prefix])
        ]
        collisions = np.bincount(prefix_rows, minlength=self.count) * eligible
        candidates = np.flatnonzero(collisions)
        while suffix.size and candidates.size:
            search_keys = suffix[:_LISTS_PER_SKIP, None] * self.count + candidates
            found_keys = self.entries.take(
                np.searchsorted(self.entries, search_keys), mode="clip"
            )
            collisions[candidates] += (found_keys == search_keys).sum(axis=0)
            suffix = suffix[_LISTS_PER_SKIP:]
            candidates = candidates[collisions[candidates] + len(suffix) >= threshold]
        return candidates[np.argsort(-collisions[candidates], kind="stable")]


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate matcher that links texts with a Jaccard similarity of at least `percent`%.

    Similarity is computed over sets of `shingle_words`-word shingles. Only pairs whose signatures
    collide in at least `threshold` of their `coordinates` are compared. The false negative
    probability is at most `miss_chance` at exactly `percent`, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.threshold < 1:
            raise ValueError(f"no pairs can be found with {self}")

    @cached_property
    def threshold(self) -> int:
        """The highest collision threshold with a false negative rate of at most `miss_chance`."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)

    def _shingles(self, texts: pa.Array) -> tuple[Windows, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        windows = words.windows(self.shingle_words, keep_short=True)
        return windows, windows.hashes(hash_strings(words.vocabulary)[words.codes])

    def _signatures(self, windows: Windows, hashes: np.ndarray) -> np.ndarray:
        """Compute one signature per text. Each odd multiplier defines a hash permutation."""
        has_words = np.diff(windows.offsets) > 0
        starts = windows.offsets[:-1][has_words]
        permuted = np.empty_like(hashes)
        multipliers = mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, m, permuted), starts)
            for m in multipliers
        ]
        signatures = np.zeros((len(has_words), self.coordinates), np.uint64)
        signatures[has_words] = np.transpose(min_hashes)
        return signatures

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's `n_shingles`, 128-bit shingle set `digest` and `signature`."""
        windows, hashes = self._shingles(texts)
        shingle_sets = windows.sets(hashes)
        signatures = self._signatures(windows, hashes)
        offsets = np.arange(len(texts) + 1) * self.coordinates
        return make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            digest=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            signature=pa.ListArray.from_arrays(
                offsets, signatures.view(np.int64).ravel()
            ),
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges (`a`, `b`) between `component` labels connected by similar rows in a tile.

        Each row flagged `probes` is joined to the preceding `indexed` rows, and candidates are
        verified by exact Jaccard similarity. Rows already in the same component are skipped, so
        n near-duplicates need about n comparisons.
        """
        tile = tile.sort_by([("probes", "ascending"), ("component", "ascending")])
        windows, hashes = self._shingles(tile["text"].combine_chunks())
        index = InvertedIndex(self._signatures(windows, hashes))
        shingle_sets = windows.sets(windows.identities())
        in_probe = np.zeros(len(hashes), bool)
        initial_labels = tile["component"].to_numpy()
        is_indexed = tile["indexed"].to_numpy()
        labels = initial_labels.copy()
        row_ids = np.arange(len(tile))
        for probe in row_ids[tile["probes"].to_numpy()]:
            eligible = is_indexed & (row_ids < probe) & (labels != labels[probe])
            if not eligible.any():
                continue
            in_probe[shingle_sets[probe]] = True
            for candidate in index.matches(probe, eligible, self.threshold).tolist():
                if labels[candidate] != labels[probe]:
                    intersection_size = np.count_nonzero(
                        in_probe[shingle_sets[candidate]]
                    )
                    union_size = (
                        len(shingle_sets[probe])
                        + len(shingle_sets[candidate])
                        - intersection_size
                    )
                    if (
                        intersection_size
                        and 100 * intersection_size >= self.percent * union_size
                    ):
                        min_label, max_label = sorted(
                            (labels[probe], labels[candidate])
                        )
                        labels[labels == max_label] = min_label
            in_probe[shingle_sets[probe]] = False
        return pa.table(
            {
                "a": initial_labels[labels != initial_labels],
                "b": labels[labels != initial_labels],
            }
        )
