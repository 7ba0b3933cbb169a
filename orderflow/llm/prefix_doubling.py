"""Distributed prefix doubling (Manber and Myers, 1993), with discarding (Dementiev et al., 2008).

Two positions have the same rank if and only if their next `length` bytes are equal. Each pass pairs
every rank with the one at an offset of up to `length`, shuffles the pairs into buckets, sorts each
bucket and returns new ranks covering `length + offset` bytes. A position whose pair occurs in no
other shard gets rank 0 and is excluded from later shuffles: its substring can only repeat within
its own shard, which is checked by local prefix doubling.

Positions are stored in shards, one packed array per row, and pairs are shuffled as packed messages.
Buckets are hash ranges: ranks only need to distinguish prefixes, and hashing keeps the buckets
balanced. Each sender emits at most `fan_out` messages, so the message count scales with data size
rather than shards times buckets. Additional buckets are reached through relays, which merge and
forward messages. Every sender deduplicates its pairs, so frequent strings are combined at each hop
and do not cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.anchors import pack_byte_windows, merge_windows
from orderflow.llm.frames import store
from orderflow.llm.words import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER,
    distinct,
    lengths_to_offsets,
    concat_ranges,
)
from orderflow.session import release

POSITIONS_PER_BUCKET = 1 << 19
FAN_OUT = 512
SHARDS_PER_TASK = 8

# Prefixes up to this length use their packed bytes as the initial rank.
_SEED_BYTES = 7

_MESSAGE_SCHEMA = "sender long, bucket long, data binary"

# A shard's runs of active (not yet discarded) positions, and the ranks of those positions.
_RANKED_SHARD_SCHEMA = "shard long, starts array<int>, ends array<int>, data binary"


def _pack(*fields: tuple[np.ndarray, int]) -> np.ndarray:
    """Pack `(values, width)` fields into one record per row, truncating values to `width` bytes."""
    records = np.empty(len(fields[0][0]), [("", f"V{width}") for _, width in fields])
    for name, (values, width) in zip(records.dtype.names, fields):
        words = np.ascontiguousarray(values, "<u8")
        records[name] = np.ndarray(len(words), f"V{width}", words, strides=(8,))
    return records


def _unpack(data: bytes, width: int, stride: int, offset: int = 0) -> np.ndarray:
    """Read the `width`-byte integer at `offset` in each `stride`-byte record."""
    words = np.ndarray(len(data) // stride, "<u8", data + bytes(8), offset, (stride,))
    return words & np.uint64(256**width - 1)


def _batch_records(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive records into binary values of `counts[i]` records each."""
    offsets = pa.py_buffer(
        (lengths_to_offsets(counts) * records.itemsize).astype(np.int32)
    )
    data = pa.py_buffer(records.view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, data])


def _scatter(pairs: np.ndarray) -> np.ndarray:
    """Return each pair's multiplicative hash. Only the high bits are well distributed and used."""
    return pairs[:, 0] * GOLDEN_GAMMA + pairs[:, 1] * MIX_MULTIPLIER


def sort_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rank pairs by hash, then value. Return each pair's dense rank and the distinct pairs.

    The pair's index is stored in the low bits of its hash, since sorting values is several times
    faster than an argsort. Only pairs with hash collisions are re-sorted by value.
    """
    index_mask = np.uint64((1 << len(pairs).bit_length()) - 1)
    hashes = _scatter(pairs)
    hashes &= ~index_mask
    hashes |= np.arange(len(pairs), dtype=np.uint64)
    hashes.sort()
    order = (hashes & index_mask).view(np.int64)
    hashes &= ~index_mask

    def apply_order() -> tuple[np.ndarray, np.ndarray]:
        rows = pairs.take(order, axis=0)
        differs = rows[1:] != rows[:-1]
        return rows, differs[:, 0] | differs[:, 1]

    rows, changed = apply_order()
    if (collisions := distinct(hashes[1:][changed & (hashes[1:] == hashes[:-1])])).size:
        starts, ends = (
            np.searchsorted(hashes, collisions, side) for side in ("left", "right")
        )
        tied = concat_ranges(starts, ends - starts)
        order[tied] = order[tied][np.lexsort((*rows[tied].T, hashes[tied]))]
        rows, changed = apply_order()
    ranks = np.zeros(len(order), np.int32)
    ranks[order[1:]] = np.cumsum(changed, dtype=np.int32)
    return ranks, rows.compress(np.append(True, changed), axis=0)


def _initial_ranks(shard: pa.StructScalar, length: int) -> np.ndarray:
    """Use each position's next `length` bytes as its rank, or 0 if they overrun its segment."""
    data = shard["data"].as_py()
    lengths = shard["lengths"].values.to_numpy()
    in_bounds = concat_ranges(
        lengths_to_offsets(lengths + 1)[:-1], np.maximum(lengths - length + 1, 0)
    )
    ranks = np.zeros(len(data), np.uint64)
    # Add 1 to reserve rank 0. Valid UTF-8 never contains byte 255, so this cannot overflow.
    ranks[in_bounds] = pack_byte_windows(data, length)[in_bounds] + np.uint64(1)
    return ranks


def _active_rank_pairs(ranks: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions `i` with nonzero ranks at both `i` and `i + offset`, and the rank pairs."""
    right = ranks[offset:]
    left = ranks[: len(right)]
    active = np.flatnonzero((left > 0) & (right > 0))
    return active, np.stack([left[active], right[active]], axis=1)


def _find_shard_repeats(shard: pa.StructScalar, lengths: list[int]) -> np.ndarray:
    """Run local prefix doubling over `lengths` and flag positions whose longest prefix repeats."""
    ranks = _initial_ranks(shard, lengths[0])
    for length, next_length in pairwise(lengths):
        active, pairs = _active_rank_pairs(ranks, next_length - length)
        ranks.fill(0)
        if active.size:
            pair_ranks, _ = sort_pairs(pairs)
            ranks[active] = np.where(
                np.bincount(pair_ranks)[pair_ranks] > 1, pair_ranks + 1, 0
            )
    return ranks > 0


@dataclass(frozen=True)
class _DoublingPass:
    """One pass that extends the ranked prefixes from `length` to `length + offset` bytes.

    Input ranks are `old_width` bytes wide and output ranks are `new_width` bytes wide.
    """

    length: int
    offset: int
    is_first: bool
    old_width: int
    new_width: int
    fan_out: int
    buckets: int

    def _pairs(self, shard: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's active positions and their rank pairs."""
        if self.is_first:
            return _active_rank_pairs(_initial_ranks(shard, self.length), self.offset)
        starts, ends = (shard[name].values.to_numpy() for name in ("starts", "ends"))
        ranks = np.zeros(ends[-1], np.uint64)
        width = self.old_width
        ranks[concat_ranges(starts, ends - starts)] = _unpack(
            shard["data"].as_py(), width, width
        )
        return _active_rank_pairs(ranks, self.offset)

    def _send(
        self, sender: int, buckets: int, pairs: np.ndarray, shard_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Pack sorted, distinct pairs into one message per bucket. `shard_counts` are at most 2."""
        high_bits = (_scatter(pairs) >> np.uint64(33)).astype(np.int64)
        bucket, counts = np.unique(high_bits * buckets >> 31, return_counts=True)
        records = _pack(
            (pairs[:, 0], self.old_width),
            (pairs[:, 1], self.old_width),
            (shard_counts, 1),
        )
        data = _batch_records(records, counts)
        return pa.record_batch(
            {"sender": [sender] * len(data), "bucket": bucket, "data": data}
        )

    def _open(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(requests["data"].to_pylist())
        width = self.old_width
        stride = 2 * width + 1
        shard_counts = np.frombuffer(data, np.uint8)[2 * width :: stride]
        return (
            np.stack(
                [_unpack(data, width, stride, offset) for offset in (0, width)], axis=1
            ),
            shard_counts,
        )

    def _answer(self, requests: pa.Table, ranks: np.ndarray) -> pa.Table:
        """Build responses by replacing each pair in the requests with its new rank."""
        counts = pc.binary_length(requests["data"]).to_numpy() // (
            2 * self.old_width + 1
        )
        data = _batch_records(_pack((ranks, self.new_width)), counts)
        return requests.select(["sender", "bucket"]).append_column("data", data)

    def _answered(self, responses: pa.Table) -> np.ndarray:
        """Unpack the new ranks of one sender's distinct pairs, in sorted pair order."""
        data = b"".join(responses.sort_by("bucket")["data"].to_pylist())
        return _unpack(data, self.new_width, self.new_width)

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rank request messages for each shard."""
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            active, pairs = self._pairs(shard)
            if active.size:
                _, pairs = sort_pairs(pairs)
                yield self._send(
                    shard["shard"].as_py(), self.fan_out, pairs, np.ones(len(pairs))
                )

    def forward(self, requests: pa.Table, buckets: int) -> pa.Table:
        """Merge one relay's requests and repartition them into finer buckets."""
        pairs, shard_counts = self._open(requests)
        ranks, pairs = sort_pairs(pairs)
        shard_counts = np.minimum(np.bincount(ranks, shard_counts), 2)
        return pa.table(
            self._send(requests["relay"][0].as_py(), buckets, pairs, shard_counts)
        )

    def rank(self, requests: pa.Table) -> pa.Table:
        """Sort one bucket and respond to its requests with new ranks."""
        pairs, shard_counts = self._open(requests)
        ranks, _ = sort_pairs(pairs)
        global_ranks = (
            1 + requests["bucket"][0].as_py() + self.buckets * ranks.astype(np.int64)
        )
        if int(global_ranks.max()) >= 256**self.new_width:
            raise OverflowError(
                "a bucket holds several times its share of the distinct pairs"
            )
        return self._answer(
            requests,
            np.where(np.bincount(ranks, shard_counts)[ranks] > 1, global_ranks, 0),
        )

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Route a relay's responses back to the senders of the requests it forwarded."""
        ranks, _ = sort_pairs(self._open(requests)[0])
        return self._answer(requests, self._answered(responses)[ranks])

    def update(self, shards: pa.Table, responses: pa.Table) -> pa.Table:
        """Return one shard with new ranks for its active positions, or no rows if none remain."""
        if not (new_ranks := self._answered(responses)).any():
            return pa.table({})
        (shard,) = shards.to_struct_array()
        active, pairs = self._pairs(shard)
        ranks = new_ranks.take(sort_pairs(pairs)[0])
        still_active = np.flatnonzero(ranks)
        starts, ends = merge_windows(active[still_active].astype(np.int32), 1)
        data = _batch_records(
            _pack((ranks[still_active], self.new_width)), np.array([still_active.size])
        )
        row = {
            "shard": shards["shard"],
            "starts": [starts],
            "ends": [ends],
            "data": data,
        }
        return pa.table(row)


def _rank_messages(step: _DoublingPass, requests: DataFrame, buckets: int) -> DataFrame:
    """Rank requests partitioned into `buckets`, routing via relays if more buckets are needed."""
    if buckets == step.buckets:
        return requests.groupBy("bucket").applyInArrow(
            lambda group: step.rank(group), _MESSAGE_SCHEMA
        )
    relays = step.buckets // buckets
    next_buckets = buckets * step.fan_out
    relay = F.col("bucket") * relays + F.pmod(F.xxhash64("sender"), F.lit(relays))
    by_relay = requests.withColumn("relay", relay).groupBy("relay")
    forwarded = by_relay.applyInArrow(
        lambda group: step.forward(group, next_buckets), _MESSAGE_SCHEMA
    )
    cogrouped = by_relay.cogroup(
        _rank_messages(step, forwarded, next_buckets).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda group, responses: step.hand_back(group, responses), _MESSAGE_SCHEMA
    )


def _run_doubling_pass(step: _DoublingPass, shards: DataFrame) -> DataFrame:
    responses = _rank_messages(
        step,
        shards.mapInArrow(lambda batches: step.ask(batches), _MESSAGE_SCHEMA),
        step.fan_out,
    )
    cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda shard, updates: step.update(shard, updates), _RANKED_SHARD_SCHEMA
    )


def find_repeated_runs(
    shards: DataFrame,
    window: int,
    positions_per_bucket: int = POSITIONS_PER_BUCKET,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the `starts` and `ends` of the runs covered by repeated windows in each `shard`.

    A shard's `data` holds UTF-8 segments of the given `lengths`, each followed by one separator
    byte. A window is `window` bytes within a single segment. Shards with no repeats are omitted.
    """
    lengths = [window, (window + 1) // 2]
    while lengths[-1] > _SEED_BYTES:
        lengths.append((lengths[-1] + 1) // 2)
    n_positions = shards.agg(F.sum(F.octet_length("data"))).first()[0] or 1
    min_buckets = ceil(n_positions / positions_per_bucket)
    hops = max(ceil(log(min_buckets, fan_out)), 1)
    fan_out = ceil(min_buckets ** (1 / hops))
    # Make ranks wide enough for a bucket four times the average size.
    width = (4 * fan_out**hops * positions_per_bucket).bit_length() // 8 + 1

    ranked = texts = shards.select("shard", "lengths", "data")
    for length, next_length in pairwise(reversed(lengths)):
        is_first = length == lengths[-1]
        old_width = length if is_first else width
        step = _DoublingPass(
            length,
            next_length - length,
            is_first,
            old_width,
            width,
            fan_out,
            fan_out**hops,
        )
        previous = ranked
        ranked = store(_run_doubling_pass(step, ranked))
        release(previous)
        if ranked.isEmpty():
            break

    def merge_repeats(text: pa.Table, cross_shard: pa.Table) -> pa.Table:
        (shard,) = text.to_struct_array()
        is_repeat = _find_shard_repeats(shard, lengths[::-1])
        starts, ends = (
            pc.list_flatten(cross_shard[name]).to_numpy() for name in ("starts", "ends")
        )
        is_repeat[concat_ranges(starts, ends - starts)] = True
        if not is_repeat.any():
            return pa.table({})
        starts, ends = merge_windows(np.flatnonzero(is_repeat), window)
        return pa.table({"shard": text["shard"], "starts": [starts], "ends": [ends]})

    # Repartition explicitly: Spark sizes tasks by compressed bytes, a poor proxy for shard cost.
    texts = texts.repartition(ceil(min_buckets / SHARDS_PER_TASK), "shard")
    cogrouped = texts.groupBy("shard").cogroup(ranked.drop("data").groupBy("shard"))
    runs = store(
        cogrouped.applyInArrow(
            merge_repeats, "shard long, starts array<long>, ends array<long>"
        )
    )
    release(ranked)
    return runs
