"""Patience diff: align two sequences using the items that are unique in both as anchors."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Given `(i, j)` matches sorted by `i`, return the longest subsequence with increasing `j`."""
    pile_tops, chains = [], [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def index_positions(items: Sequence[Hashable]) -> dict[Hashable, list[int]]:
    """Map each item to the positions where it occurs."""
    positions = defaultdict(list)
    for position, item in enumerate(items):
        positions[item].append(position)
    return positions


def _find_anchors(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return ordered matches of items unique on both sides, falling back to n-th occurrences."""
    index_a = index_positions(a)
    index_b = index_positions(b)
    common = sorted(
        match for item in index_a for match in zip(index_a[item], index_b[item])
    )
    unique = [
        (i, j) for i, j in common if len(index_a[a[i]]) == len(index_b[b[j]]) == 1
    ]
    return _longest_increasing_subsequence(unique or common)


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs `(i, j)` where `a[i] == b[j]`, increasing in both `i` and `j`."""
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if (
            i < i_end
            and j < j_end
            and (relative_anchors := _find_anchors(a[i:i_end], b[j:j_end]))
        ):
            anchors = [(i + x, j + y) for x, y in relative_anchors]
            matches += anchors
            bounds = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(bounds, bounds[1:])]
    return sorted(matches)


def common_blocks(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the alignment as maximal contiguous `(a_start, b_start, length)` blocks."""
    blocks = []
    for i, j in align(a, b):
        a_start, b_start, length = blocks[-1] if blocks else (-1, -1, 0)
        if (a_start + length, b_start + length) == (i, j):
            blocks[-1] = (a_start, b_start, length + 1)
        else:
            blocks.append((i, j, 1))
    return blocks
