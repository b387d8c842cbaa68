"""Look up all n-grams of a corpus in a sharded table of any size.

A table within the broadcast limit is broadcast to the workers, so the corpus is not shuffled. For a
larger table, the probes are shuffled to the shards instead. Both strategies give the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from starsift.llm import frames
from starsift.llm import words as W
from starsift.llm.count_filter import Shards, shards_of
from starsift.llm.exchange import MESSAGE_SCHEMA, Exchange, Pairs, unpack
from starsift.llm.ngrams import Ngrams, factorize, hash_tokens
from starsift.llm.workers import (
    Batches,
    broadcast_integers,
    map_batches,
    mmap_broadcast_integers,
)
from starsift.operators.lookup import get_broadcast_limit
from starsift.operators.ranking import number_rows
from starsift.sources.scratch import materialize

# Texts are processed in chunks of this size. Each n-gram is looked up once per chunk.
PIECE_BYTES = 2 * W.CHUNK_BYTES

# Probes and responses are several times the size of the corpus, so shuffle in this many passes.
WAVES = 4

# A broadcast table is streamed through the driver in this many parts.
_NUM_PARTS = 32


class Lookup(NamedTuple):
    """Defines how to query a table and score texts from the results.

    Attributes:
        order: The maximum n-gram length to look up.
        probe: Returns the value stored in the given shards for each key, or 0 if it is missing.
        rate: Computes the ``schema`` columns for a batch of texts from each n-gram slot's value.
    """

    order: int
    probe: Callable[[Shards, np.ndarray], np.ndarray]
    rate: Callable[[Ngrams, np.ndarray], Sequence]
    schema: str


@dataclass(frozen=True)
class ShardedTable:
    """A materialized table of ``total`` shards, with ``shard`` and ``content`` if non-empty."""

    shards: DataFrame
    total: int
    size: int

    def rate_texts(self, texts_df: DataFrame, lookup: Lookup) -> DataFrame:
        """Return each ``key`` with the columns that ``lookup`` computes from its ``text``.

        The result is materialized, and all broadcasts are released.
        """
        spark = texts_df.sparkSession
        if self.size <= get_broadcast_limit(spark):
            return self._in_place(texts_df, lookup)
        split_dfs = (
            texts_df.filter(pmod(F.hash("key"), WAVES) == i) for i in range(WAVES)
        )
        scored_dfs = [
            frames.materialize_with_cleanup(spark, partial(self._routed, df, lookup))
            for df in split_dfs
        ]
        return reduce(DataFrame.union, scored_dfs)

    def _in_place(self, texts_df: DataFrame, lookup: Lookup) -> DataFrame:
        spark = texts_df.sparkSession
        part_id = expr(f"shard * {_NUM_PARTS} DIV {self.total}")
        partitioned_df = self.shards.withColumn("part", part_id).repartition(
            _NUM_PARTS, "part"
        )
        merge = partial(_merge_parts, self.total)
        parts_df = map_batches(
            partitioned_df.sortWithinPartitions("shard"),
            merge,
            "part bigint, array binary",
        )
        broadcasts = {
            n: broadcast_integers(spark, data) for n, data in parts_df.toLocalIterator()
        }
        score = partial(_score_with_broadcast, broadcasts, self.total, lookup)
        try:
            return materialize(
                map_batches(texts_df, score, f"{frames.KEY_SCHEMA}, {lookup.schema}")
            )
        finally:
            for broadcast in broadcasts.values():
                broadcast.destroy()

    def _routed(self, texts_df: DataFrame, lookup: Lookup) -> DataFrame:
        """Factorize each chunk's tokens, shuffle its keys to their shards and score the responses.

        A probe's return address encodes its chunk id and its slot in that chunk. Raw text is never
        materialized or shuffled.
        """
        schema = f"rows array<struct<{frames.KEY_SCHEMA}, n_tokens bigint>>, codes binary, tokens binary"
        chunks_df = number_rows(
            map_batches(texts_df, _factorize_tokens, schema), "target"
        )
        total = self.total
        request_exchange = Exchange.to(total, partial(shards_of, total=total))
        response_exchange = Exchange.to(
            chunks_df.count() + 1, lambda addresses: addresses >> 32
        )

        requests_df = map_batches(
            chunks_df,
            lambda batches: request_exchange.pack(_emit_probes(lookup, batches)),
            MESSAGE_SCHEMA,
        )
        responses_df = map_batches(
            request_exchange.deliver(
                requests_df, self.shards.withColumnRenamed("shard", "target")
            ),
            lambda batches: response_exchange.pack(
                _lookup_probes(lookup, total, batches)
            ),
            MESSAGE_SCHEMA,
        )
        chunk_responses_df = response_exchange.deliver(
            responses_df, chunks_df.drop("tokens")
        )
        score = partial(_score_pieces, lookup)
        return map_batches(
            chunk_responses_df, score, f"{frames.KEY_SCHEMA}, {lookup.schema}"
        )


def _merge_parts(total: int, batches: Batches) -> Iterator[Sequence]:
    for rows in W.iter_groups(batches, "part"):
        merged = Shards.from_rows(total, rows["shard"], rows["content"])
        yield rows["part"][:1], [merged.to_array().tobytes()]


def _score_with_broadcast(
    sent: Mapping[int, Broadcast], total: int, lookup: Lookup, batches: Batches
) -> Iterator[Sequence]:
    parts = {
        part_id: Shards.from_array(mmap_broadcast_integers(part))
        for part_id, part in sent.items()
    }
    for chunk in W.chunks(batches, PIECE_BYTES):
        tokens, n_tokens = hash_tokens(chunk["text"])
        unique_tokens, codes = factorize(tokens)
        ngrams = Ngrams(codes, n_tokens, lookup.order)
        keys = ngrams.keys(unique_tokens)
        part_ids = (shards_of(keys, total) * _NUM_PARTS // total).astype(np.uint8)
        sort_order = np.argsort(part_ids, kind="stable")
        values = np.zeros_like(keys)
        offsets = W.counts_to_offsets(np.bincount(part_ids, minlength=_NUM_PARTS))
        for part_id, shards in parts.items():
            slots = sort_order[offsets[part_id] : offsets[part_id + 1]]
            values[slots] = lookup.probe(shards, keys[slots])
        yield chunk["key"], *lookup.rate(ngrams, values)


def _factorize_tokens(batches: Batches) -> Iterator[Sequence]:
    for chunk in W.chunks(batches, PIECE_BYTES):
        tokens, n_tokens = hash_tokens(chunk["text"])
        unique_tokens, codes = factorize(tokens)
        rows = W.to_lists(np.array([len(chunk)]), key=chunk["key"], n_tokens=n_tokens)
        yield rows, [codes.tobytes()], [unique_tokens.tobytes()]


def _emit_probes(lookup: Lookup, batches: Batches) -> Iterator[Pairs]:
    for chunk in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        keys = _build_ngrams(chunk, lookup).keys(
            np.frombuffer(chunk["tokens"][0].as_py(), np.int64)
        )
        yield keys, (chunk["target"][0].as_py() << 32) + np.arange(len(keys))


def _lookup_probes(lookup: Lookup, total: int, batches: Batches) -> Iterator[Pairs]:
    """Yield the return address and value of each hit. A shard's probes may span batches."""
    loaded_shards: list[Shards] = []
    for batch in batches:
        if len(shard_rows := batch.filter(batch["content"].is_valid())):
            loaded_shards.append(
                Shards.from_rows(total, shard_rows["target"], shard_rows["content"])
            )
        keys, addresses = unpack(batch)
        values = sum(
            (lookup.probe(shards, keys) for shards in loaded_shards),
            np.zeros_like(keys),
        )
        yield addresses[values != 0], values[values != 0]
        del loaded_shards[:-1]


def _score_pieces(lookup: Lookup, batches: Batches) -> Iterator[Sequence]:
    for chunk in W.iter_groups(batches, "target"):
        ngrams, (addresses, matched_values) = _build_ngrams(chunk, lookup), unpack(
            chunk
        )
        values = np.zeros(len(ngrams), np.int64)
        values[addresses & 0xFFFFFFFF] = matched_values
        yield chunk["rows"][0].values.field("key"), *lookup.rate(ngrams, values)


def _build_ngrams(chunk: pa.RecordBatch, lookup: Lookup) -> Ngrams:
    codes = np.frombuffer(chunk["codes"][0].as_py(), np.int32)
    return Ngrams(
        codes, chunk["rows"][0].values.field("n_tokens").to_numpy(), lookup.order
    )
