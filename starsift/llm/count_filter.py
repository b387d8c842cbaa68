"""A log-frequency Bloom filter (Talbot and Osborne, 2007), and a table of exact counts.

A key with count ``c`` is inserted at each level from 1 to ``1 + floor(log2(c))``. A lookup probes
successive levels until one misses, so a key's level is never underestimated, and is overestimated
only on a false positive.

Keys are signed 64-bit integers, and both structures are sharded by key range. Any number of shards
can be built or probed in one vectorised call.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm import words as W

# An entry sets this many bits of one 64-bit word, so a probe is one memory access.
BITS_PER_KEY = 5

# An int64 key plus its int64 count.
TABLE_ENTRY_BYTES = 16

_MAX_LEVELS = 64


class Shards(NamedTuple):
    """A subset of ``total`` shards: sorted ids (``numbers``) and ``cells`` offsets (``bounds``)."""

    total: int
    numbers: np.ndarray
    bounds: np.ndarray
    cells: np.ndarray

    @classmethod
    def from_rows(cls, total: int, shard_ids: pa.Array, contents: pa.Array) -> Shards:
        """Deserialize shards from their stored ids and binary ``contents``."""
        data, offsets = W.flatten_bytes(contents)
        return cls(
            total, shard_ids.to_numpy(), offsets // 8, np.frombuffer(data, "<i8")
        )

    def contents(self) -> pa.Array:
        """Serialize each shard's cells as a binary value."""
        return W.to_binary(self.cells.astype("<i8"), 8 * self.bounds)

    @classmethod
    def from_array(cls, array: np.ndarray) -> Shards:
        """Deserialize the output of ``to_array`` without copying."""
        total, n_shards = array[:2].tolist()
        return cls(total, *np.split(array[2:], [n_shards, 2 * n_shards + 1]))

    def to_array(self) -> np.ndarray:
        """Serialize all fields into a single integer array."""
        return np.concatenate([[self.total, len(self.numbers)], *self[1:]])


def build_filter(
    keys: np.ndarray, counts: np.ndarray, total: int, bits_per_entry: int
) -> Shards:
    """Build a filter from sorted, distinct keys, which must include every key in their shards."""
    levels = np.frexp(counts.astype(np.float64))[1]
    shard_ids = shards_of(keys, total)
    shard_starts = W.run_starts(shard_ids)
    entry_counts = np.add.reduceat(levels, shard_starts, dtype=np.int64)
    offsets = W.counts_to_offsets(entry_counts * bits_per_entry // 64 + 1)
    shards = Shards(
        total, shard_ids[shard_starts], offsets, np.zeros(offsets[-1], np.int64)
    )
    shard_indices = np.searchsorted(shards.numbers, shard_ids)
    active = np.arange(len(keys))
    for level in range(1, levels.max(initial=0) + 1):
        active = active[levels[active] >= level]
        np.bitwise_or.at(
            shards.cells,
            *_locate_bits(shards, shard_indices[active], keys[active], level),
        )
    return shards


def probe_levels(shards: Shards, keys: np.ndarray) -> np.ndarray:
    """Return each key's level in the filter, or 0 for keys that belong to other shards."""
    levels = np.zeros(len(keys), np.int64)
    shard_indices, active = _search_sorted(
        shards.numbers, shards_of(keys, shards.total)
    )
    for level in range(1, _MAX_LEVELS + 1):
        word_indices, mask = _locate_bits(
            shards, shard_indices[active], keys[active], level
        )
        active = active[shards.cells[word_indices] & mask == mask]
        if not len(active):
            break
        levels[active] = level
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVELS) - 1) / 2)[levels]


def build_table(keys: np.ndarray, counts: np.ndarray, template: Shards) -> Shards:
    """Interleave sorted, distinct keys with their counts, using the same shards as ``template``."""
    shard_starts = np.searchsorted(shards_of(keys, template.total), template.numbers)
    return template._replace(
        bounds=2 * np.append(shard_starts, len(keys)), cells=np.c_[keys, counts].ravel()
    )


def exact_counts(table: Shards, keys: np.ndarray) -> np.ndarray:
    """Look up each key's count in ``table``, returning 0 for missing keys."""
    sort_order = np.argsort(keys)
    counts = np.zeros(len(keys), np.int64)
    positions, matches = _search_sorted(table.cells[::2], keys[sort_order])
    counts[sort_order[matches]] = table.cells[2 * positions[matches] + 1]
    return counts


def shards_of(keys: np.ndarray, total: int) -> np.ndarray:
    """Return each key's shard id, which is monotonically non-decreasing in the key."""
    return ((keys >> 32) + 2**31) * total >> 32


def _locate_bits(
    shards: Shards, shard_indices: np.ndarray, keys: np.ndarray, level: int
) -> tuple:
    """Return each key's word index and bit mask at ``level``, given its index into ``shards``."""
    hashes = W.mix64(
        keys.view(np.uint64) + np.uint64(level * int(W.GOLDEN_RATIO_64) % 2**64)
    )
    mask = np.zeros(len(keys), np.uint64)
    for bit in range(BITS_PER_KEY):
        mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
    word_offsets = (hashes >> 32) * np.diff(shards.bounds).view(np.uint64)[
        shard_indices
    ] >> 32
    return shards.bounds[shard_indices] + word_offsets.view(np.int64), mask.view(
        np.int64
    )


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion point in ``sorted_values`` and the indices of queries found."""
    positions = np.searchsorted(sorted_values, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    return (
        positions,
        in_bounds[sorted_values[positions[in_bounds]] == queries[in_bounds]],
    )
