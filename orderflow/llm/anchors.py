"""Sparse anchor fingerprints that rule out most text windows as duplicates without comparing them.

A window's anchors are the positions in its prefix where the hash of the next few bytes is minimal
(Schleimer et al., "Winnowing", 2003). An anchor's fingerprint covers only bytes inside that window,
so identical windows have identical fingerprints, and a window with a unique anchor is unique.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from orderflow.llm.words import GOLDEN_GAMMA, mix64

_WORD = 8


def pack_byte_windows(text: bytes, width: int = _WORD) -> np.ndarray:
    """Pack each sliding window of `width` bytes (at most eight) into an integer."""
    count = max(len(text) - width + 1, 0)
    words = np.ndarray(count, "<u8", text + bytes(_WORD), strides=(1,))
    return words if width == _WORD else words & np.uint64(256**width - 1)


def merge_windows(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into spans and return their start and end offsets.

    `starts` must be sorted in ascending order.
    """
    breaks = np.flatnonzero(np.diff(starts) > length)
    first = np.append(starts[:1], starts[breaks + 1])
    last = np.append(starts[breaks], starts[-1:])
    return first, last + length


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Anchors:
    """Anchors for all `window`-byte windows of a text that is at least `window` bytes long."""

    window: int
    choices: int
    order: np.ndarray
    least: np.ndarray
    places: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(cls, text: bytes, window: int) -> "Anchors":
        """Select anchors and fingerprint about 5/8 of a window starting at each one.

        Only positions where the fingerprinted bytes fit inside the window are candidates.
        """
        width = min(window, _WORD)
        words = pack_byte_windows(text, width)
        num_parts = max(window * 5 // 8 // _WORD, 1)
        num_candidates = window - num_parts * width + 1
        hashes = words[
            : len(text) - window + num_candidates
        ] * GOLDEN_GAMMA >> np.uint64(32)
        hashes = hashes.astype(np.uint32)
        minima = _sliding_minimum(hashes, num_candidates)
        # A position is an anchor if its hash equals the largest minimum of the windows covering it.
        padding = np.zeros(num_candidates - 1, np.uint32)
        max_of_minima = ~_sliding_minimum(
            ~np.concatenate([padding, minima, padding]), num_candidates
        )
        positions = np.flatnonzero(hashes == max_of_minima)
        parts = words[positions[:, None] + width * np.arange(num_parts)]
        fingerprints = mix64(
            parts + GOLDEN_GAMMA * np.arange(num_parts, dtype=np.uint64)
        ).sum(axis=1)
        return cls(
            window,
            num_candidates,
            hashes,
            minima,
            positions,
            fingerprints.view(np.int64),
        )

    def witnesses(self) -> np.ndarray:
        """Return up to two occurrences of each fingerprint, enough to detect duplicates."""
        ordered = np.sort(self.fingerprints)
        return np.append(ordered[:2], ordered[2:][ordered[2:] != ordered[:-2]])

    def suspect_runs(
        self, duplicate_fingerprints: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (start, end, min fingerprint) for each span of windows with a duplicate anchor."""
        is_duplicate = np.isin(self.fingerprints, duplicate_fingerprints)
        positions = self.places[is_duplicate]
        fingerprints = self.fingerprints[is_duplicate]
        hashes = np.full(len(self.order), 1 << 32)
        hashes[positions] = self.order[positions]
        candidate_starts = np.flatnonzero(
            _sliding_minimum(hashes, self.choices) == self.least
        )
        starts, ends = merge_windows(candidate_starts, self.window)
        min_fingerprints = np.minimum.reduceat(
            fingerprints, np.searchsorted(positions, starts)
        )
        return zip(starts.tolist(), ends.tolist(), min_fingerprints.tolist())
