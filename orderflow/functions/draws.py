"""Deterministic pseudorandom columns.

Each value is a hash of a seed, a tag and the row key (the counter-based scheme of Salmon et al.,
"Parallel Random Numbers: As Easy as 1, 2, 3", 2011). Unlike `rand()`, it is independent of
partitioning, so values are consistent across task retries and across tables that share the key.
"""

import hashlib
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

Seed = int | str

_RESOLUTION = 10**12


def derive_seed(seed: Seed, tag: str) -> int:
    """Derive a deterministic signed 64-bit seed from `seed` and `tag`."""
    digest = hashlib.sha256(f"{seed}|{tag}".encode()).digest()
    return int.from_bytes(digest[:8], "big", signed=True)


class Draws:
    """Random columns for rows identified by `key`. Different tags give independent values."""

    def __init__(self, seed: Seed, *key: str):
        self.seed = seed
        self.key = list(key)

    def within(self, *key: str) -> "Draws":
        """Return a generator for child rows, identified by the parent key plus `key`."""
        return Draws(self.seed, *self.key, *key)

    def bits(self, tag: str) -> Column:
        """Return a uniform 64-bit integer."""
        return F.xxhash64(F.lit(derive_seed(self.seed, tag)), *self.key)

    def below(self, tag: str, bound: int | Column) -> Column:
        """Return a uniform integer from 0 to `bound - 1`."""
        return F.pmod(self.bits(tag), F.lit(bound))

    def between(self, tag: str, low: int, high: int) -> Column:
        """Return a uniform integer from `low` to `high`, inclusive."""
        if low > high:
            raise ValueError(f"empty range {low} to {high}")
        return self.below(tag, high - low + 1) + low

    def chance(self, tag: str, percent: float) -> Column:
        """Return a boolean that is true with probability `percent / 100`."""
        if not 0 <= percent <= 100:
            raise ValueError(f"percent must be from 0 to 100, not {percent}")
        return self.below(tag, _RESOLUTION) < round(percent * _RESOLUTION / 100)

    def choice(
        self, tag: str, values: Sequence, weights: Sequence[float] | None = None
    ) -> Column:
        """Sample one of `values`, uniformly or in proportion to `weights`."""
        if not values:
            raise ValueError("nothing to choose from")
        if weights is None:
            index = self.below(tag, len(values)).cast("int")
        else:
            if len(weights) != len(values) or min(weights) < 0 or sum(weights) <= 0:
                raise ValueError(
                    "give one weight per value, none negative and not all zero"
                )
            sample = self.below(tag, _RESOLUTION)
            thresholds = [
                round(cum_weight * _RESOLUTION / sum(weights))
                for cum_weight in accumulate(weights)
            ]
            index = sum(
                ((sample >= threshold).cast("int") for threshold in thresholds[:-1]),
                F.lit(0),
            )
        return F.array(*map(F.lit, values))[index]
