"""Bin packing on a histogram of sizes: dominance reduction, then best-fit decreasing.

Items of equal size are interchangeable, so both steps work on counts and process identical bins
together. Their cost depends on the capacity, not on the number of items. The reduction follows
Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins, each holding `contents` as (size, quantity) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def find_dominant_sizes(free_space: int, counts: np.ndarray) -> list[int] | None:
    """Return a dominant set of up to two item sizes for `free_space`, or None if none is proven.

    A set dominates another if the other can be partitioned into subsets that each fit in place of
    one of its items. By an exchange argument, some optimal packing then uses the dominant set.
    """
    sizes = np.flatnonzero(counts[: free_space + 1])
    items = np.repeat(sizes, np.minimum(counts[sizes], 3))
    if not items.size:
        return []
    largest = int(items[-1])
    if largest == free_space or items.size == 1 or items[:2].sum() > free_space:
        return [largest]
    if items.size > 2 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each with the largest item of equal or smaller size that fits.
    pair_index = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(items.size)
        )
        - 1
    )
    first = items[pair_index >= 0]
    second = items[pair_index[pair_index >= 0]]
    if largest >= (first + second).max():
        return [largest]
    if first[-1] == largest and second[-1] == second.max():
        return [largest, int(second[-1])]
    return None


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins known to be part of an optimal packing, and the remaining item counts.

    `counts[s]` is the number of items of size s, and the last index is the capacity. Removing items
    only eliminates alternatives, so a dominant set can be reused until its items run out.
    """
    capacity, counts, fixed_groups = len(counts) - 1, counts.copy(), []
    previous_group_count = None
    while previous_group_count != len(fixed_groups):
        previous_group_count = len(fixed_groups)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                counts[size] -= 1
                dominant_sizes = find_dominant_sizes(capacity - size, counts)
                counts[size] += 1
                if dominant_sizes is None:
                    break
                contents = tuple(Counter([size, *dominant_sizes]).items())
                num_bins = min(
                    int(counts[item_size]) // quantity
                    for item_size, quantity in contents
                )
                for item_size, quantity in contents:
                    counts[item_size] -= quantity * num_bins
                fixed_groups.append(BinGroup(contents, num_bins))
    return fixed_groups, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    capacity = len(counts) - 1
    by_free_space: list[tuple[int, BinGroup]] = [
        (capacity, BinGroup((), int(counts.sum())))
    ]
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            free_space, group = by_free_space.pop(bisect_left(by_free_space, (size,)))
            # The selected bin remains the best fit, so keep filling it with items of this size.
            items_per_bin = min(free_space // size, remaining)
            num_bins = min(group.count, remaining // items_per_bin)
            insort(
                by_free_space,
                (
                    free_space - items_per_bin * size,
                    BinGroup((*group.contents, (size, items_per_bin)), num_bins),
                ),
            )
            if num_bins < group.count:
                insort(
                    by_free_space,
                    (free_space, BinGroup(group.contents, group.count - num_bins)),
                )
            remaining -= items_per_bin * num_bins
    return [group for _, group in by_free_space if group.contents]


def plan_bins(counts: np.ndarray) -> list[BinGroup]:
    """Return bin groups that contain exactly the items in the size histogram."""
    fixed_groups, remaining_counts = reduce_by_dominance(counts)
    return fixed_groups + best_fit_decreasing(remaining_counts)
