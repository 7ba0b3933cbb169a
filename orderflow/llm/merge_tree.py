"""Byte-pair merges driven by a segment tree over the ranks of adjacent pairs.

Leaf i stores `rank * size + i` for the pair starting at slot i, and each internal node stores the
minimum of its children. The root therefore gives the lowest rank, with ties going to the leftmost
slot. Each merge updates three leaves in logarithmic time, until no mergeable pair remains.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd


def _build_trees(ranks: np.ndarray) -> np.ndarray:
    """Build one tree per row of leaf ranks. Node 1 is the root; node n has children 2n, 2n + 1."""
    num_trees, size = ranks.shape
    trees = np.zeros((num_trees, 2 * size), np.int64)
    trees[:, size:] = ranks * size + np.arange(size)
    while size := size // 2:
        children = trees[:, 2 * size : 4 * size]
        trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules by rank: each pair, encoded as `left * (gap + 1) + right`, and its merged id.

    `gap` is a padding id that no token uses. Each word is merged in place, in a row padded with at
    least one `gap` to a power-of-two length. Slots emptied by a merge are also set to `gap`.
    """

    pairs: np.ndarray
    results: np.ndarray
    gap: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or `len(self.pairs)` if it has no merge rule."""
        ranks = self._index.get_indexer(left * (self.gap + 1) + right)
        return np.where(ranks < 0, len(self.pairs), ranks)

    def merge_side_by_side(self, rows: np.ndarray) -> None:
        """Merge a batch of short words in place, applying one merge per unfinished word per step."""
        num_words, size = rows.shape
        symbols = rows.reshape(-1)
        nodes = _build_trees(
            self._ranks(symbols, np.roll(symbols, -1)).reshape(num_words, size)
        ).reshape(-1)
        next_slot = np.arange(1, symbols.size + 1)
        prev_slot = np.arange(-1, symbols.size - 1)
        offsets = np.arange(num_words) * 2 * size
        while (offsets := offsets[nodes[offsets + 1] < len(self.pairs) * size]).size:
            rank, slot = np.divmod(nodes[offsets + 1], size)
            left = offsets // 2 + slot
            right = next_slot[left]
            symbols[left], symbols[right] = self.results[rank], self.gap
            next_slot[left] = next_slot[right]
            prev_slot[next_slot[left]] = left

            changed = np.concatenate(
                [np.where(slot > 0, prev_slot[left], left), left, right]
            )
            slot = changed & (size - 1)
            tree_offset = np.tile(offsets, 3)
            node = size + slot
            rank = self._ranks(symbols[changed], symbols[next_slot[changed]])
            nodes[tree_offset + node] = rank * size + slot
            for _ in range(size.bit_length() - 1):
                child = tree_offset + node
                node >>= 1
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child ^ 1])

    def merge_alone(self, row: np.ndarray) -> None:
        """Merge one long word in place with a scalar loop; NumPy is slow over so many steps."""
        size = len(row)
        no_merge_rank = len(self.pairs)
        radix = self.gap + 1
        nodes = _build_trees(self._ranks(row, np.roll(row, -1))[None])[0].tolist()
        symbols = row.tolist()
        next_slot = list(range(1, size + 1))
        prev_slot = list(range(-1, size - 1))
        while nodes[1] < no_merge_rank * size:
            rank, left = divmod(nodes[1], size)
            right = next_slot[left]
            symbols[left], symbols[right] = int(self.results[rank]), self.gap
            next_slot[left] = next_slot[right]
            prev_slot[next_slot[left]] = left

            for slot in (max(prev_slot[left], 0), left, right):
                pair = symbols[slot] * radix + symbols[next_slot[slot]]
                node = size + slot
                min_value = self._rank_by_pair.get(pair, no_merge_rank) * size + slot
                while node and nodes[node] != min_value:
                    nodes[node] = min_value
                    min_value = min(min_value, nodes[node ^ 1])
                    node = node >> 1
        row[:] = symbols
