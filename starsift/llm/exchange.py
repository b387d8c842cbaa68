"""A multi-stage shuffle for large numbers of integer pairs, packed into binary messages.

Shuffling the pairs as Spark rows costs ten times as much as processing them. Packing one message
per sender and target degrades to one pair per message as the number of targets grows. To keep
messages large, each sender partitions its pairs into at most ``FAN_OUT`` groups of targets, and
each later stage subdivides those groups: one stage supports 256 targets, two support 65,536, and
three support 16 million.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starsift.llm import words as W
from starsift.llm.workers import BATCH_BYTES, Batches, map_batches

FAN_OUT = 256

MESSAGE_SCHEMA = "target bigint, keys binary, values binary"
_PACKED_COLUMNS = ("keys", "values")

# Approximate number of pairs that a forwarding task packs per batch.
_PAIRS_PER_BATCH = 2**20

Pairs = tuple[np.ndarray, np.ndarray]


class Exchange(NamedTuple):
    """A routing plan for shuffling key-value pairs to numbered targets.

    Attributes:
        target_of: Partitioner that maps keys to target ids.
        spans: Number of targets per group at each shuffle stage.
    """

    target_of: Callable[[np.ndarray], np.ndarray]
    spans: Sequence[int]

    @classmethod
    def to(
        cls, targets: int, partitioner: Callable[[np.ndarray], np.ndarray]
    ) -> Exchange:
        """Build the exchange with the fewest stages for target ids 0 to ``targets - 1``."""
        n_stages = next(
            n_stages for n_stages in count(1) if FAN_OUT**n_stages >= targets
        )
        fan_out = min(FAN_OUT, math.ceil(targets ** (1 / n_stages)))
        return cls(
            partitioner, [fan_out**exponent for exponent in reversed(range(n_stages))]
        )

    def pack(self, pairs: Iterable[Pairs], stage: int = 0) -> Iterator[Sequence]:
        """Pack 64-bit keys and their values into the columns of ``MESSAGE_SCHEMA``."""
        for keys, values in _batch_pairs(pairs):
            groups = self.target_of(keys) // self.spans[stage]
            # Downcast, because NumPy sorts small integer types in linear time.
            sort_keys = (groups - groups.min()).astype(
                np.min_scalar_type(np.ptp(groups))
            )
            order = np.argsort(sort_keys, kind="stable")
            group_starts = W.run_starts(sort_keys[order])
            byte_offsets = 8 * np.append(group_starts, len(order))
            packed = [
                W.to_binary(column[order], byte_offsets) for column in (keys, values)
            ]
            messages = pa.record_batch(
                [groups[order[group_starts]], *packed], ["target", *_PACKED_COLUMNS]
            )
            yield from (
                chunk.columns
                for chunk in W.chunks([messages], BATCH_BYTES // 2, "keys")
            )

    def deliver(
        self, messages: DataFrame, target_rows: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle messages to their final ``target``, sorted after its row in ``target_rows``."""
        for stage in range(1, len(self.spans)):
            grouped = messages.repartition("target").sortWithinPartitions("target")
            messages = map_batches(
                grouped, partial(self._pass_on, stage), MESSAGE_SCHEMA
            )
        if target_rows is not None:
            messages = messages.unionByName(target_rows, allowMissingColumns=True)
        return messages.repartition("target").sortWithinPartitions(
            "target", isnotnull("keys")
        )

    def _pass_on(self, stage: int, batches: Batches) -> Iterator[Sequence]:
        return self.pack(map(unpack, batches), stage)


def unpack(messages: pa.RecordBatch) -> Pairs:
    """Unpack a batch of messages into flat arrays of keys and values."""
    return tuple(
        np.frombuffer(W.flatten_bytes(messages[name])[0], "<i8")
        for name in _PACKED_COLUMNS
    )


def _batch_pairs(pairs: Iterable[Pairs]) -> Iterator[Pairs]:
    buffer, n_pairs = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        n_pairs += len(chunk[0])
        if n_pairs >= _PAIRS_PER_BATCH:
            yield (
                chunk if len(buffer) == 1 else tuple(map(np.concatenate, zip(*buffer)))
            )
            buffer, n_pairs = [], 0
    if n_pairs:
        yield tuple(map(np.concatenate, zip(*buffer)))
