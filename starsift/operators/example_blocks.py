"""Dictionary-encoded training examples, materialized once in blocks that are never reshuffled.

Each block has its own vocabulary. A pass sends each block only the weights of those words and gets
back one partial gradient per word. Shuffle size therefore depends on the block vocabularies rather
than the number of examples. MLlib's ALS routes its factors in the same way.

NumPy aggregates within each block, so terms are never exploded into rows. The functions that run on
the executors do not depend on this package, so it need not be installed there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from starsift.operators.lookup import broadcast_if_small, look_up, estimate_table_bytes
from starsift.operators.ranking import with_row_ids
from starsift.session import temporary_settings
from starsift.sources.scratch import materialize_bucketed

Batches = Iterator[pa.RecordBatch]

# An element-wise function of margins and targets.
MarginFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Each block is one row. It is flushed after the Arrow batch that brings it to this many terms.
BLOCK_TERMS = 2**21

# Number of examples processed per chunk, small enough to keep the working arrays in the CPU cache.
_STRETCH = 256

# Blocks are hash-bucketed, so several per bucket reduce skew. Also the maximum blocks per file.
_BLOCKS_PER_BUCKET = 4

# Spark's default limit on the number of buckets in a table.
_MAX_BUCKETS = 100_000


class ExampleBlocks(NamedTuple):
    """Materialized blocks of training examples.

    Attributes:
        blocks: Each ``block``'s examples as packed arrays: ``targets``, feature values
            (``shares``), term counts (``sizes``) and block-local term indices (``places``).
        routes: The local index (``place``) of each ``word_id`` in each ``block`` that uses it.
        buckets: The bucket count of ``blocks`` (by ``block``) and ``routes`` (by ``word_id``).
        words: Each ``word``'s ``word_id``, occurrence count (``uses``) and sum of squared feature
            values (``mass``).
        size: The estimated broadcast size of ``words`` in bytes.
        mean: The mean target.
    """

    blocks: DataFrame
    routes: DataFrame
    buckets: int
    words: DataFrame
    size: int
    mean: float

    @classmethod
    def of(cls, examples: DataFrame) -> ExampleBlocks:
        """Build blocks from examples with a ``target``, ``terms`` and a feature value ``share``.

        The last term must be the same in every example. It is the intercept, with feature value 1.
        """
        spark = examples.sparkSession
        with temporary_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": _BLOCKS_PER_BUCKET}
        ):
            packed = with_row_ids(_pack_blocks(examples, BLOCK_TERMS), "block")
        count, mean = packed.selectExpr(
            "count(*)", "sum(target_sum) / sum(example_count)"
        ).first()
        parallelism = spark.sparkContext.defaultParallelism
        num_buckets = min(max(parallelism, count // _BLOCKS_PER_BUCKET), _MAX_BUCKETS)

        block_words = packed.select(
            "block", posexplode("words").alias("place", "entry")
        )
        block_words = block_words.select("block", "place", "entry.*")
        agg_exprs = (F.sum(name).alias(name) for name in ("uses", "mass"))
        words = with_row_ids(block_words.groupBy("word").agg(*agg_exprs), "word_id")
        size_bytes = estimate_table_bytes(words)
        routes = look_up(
            block_words, words.select("word", "word_id"), ["word"], size=size_bytes
        )
        routes = routes.select("word_id", "block", "place")
        routes = materialize_bucketed(routes, ["word_id"], num_buckets)

        blocks = packed.select("block", "targets", "shares", "sizes", "places")
        blocks = materialize_bucketed(
            blocks, ["block"], num_buckets, _BLOCKS_PER_BUCKET
        )
        return cls(blocks, routes, num_buckets, words, size_bytes, mean)

    def losses(
        self, weights: DataFrame, loss: MarginFunction, slope: MarginFunction
    ) -> DataFrame:
        """Compute the gradient (``slope``) of the total loss for each ``word_id``.

        The total ``loss`` is reported on the intercept's row.

        Args:
            weights: The ``weight`` of every ``word_id``.
            loss: The per-example loss function.
            slope: The derivative of ``loss`` with respect to the margin.
        """

        def evaluate_block(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
            index, word_id, weight = (
                field.to_numpy() for field in block["sent"].values.flatten()
            )
            targets = np.frombuffer(block["targets"].as_buffer(), np.float64)
            values = np.frombuffer(block["shares"].as_buffer(), np.float64)
            sizes = np.frombuffer(block["sizes"].as_buffer(), np.int32)
            term_ids = np.frombuffer(
                block["places"].as_buffer(), np.min_scalar_type(len(index))
            )
            coefs = np.empty(len(index))
            intercept_idx = term_ids[-1]
            coefs[index] = weight

            offsets = np.r_[0, np.cumsum(sizes)]
            gradient = np.zeros(len(coefs))
            margins, slopes = np.empty((2, len(sizes)))
            for i in range(0, len(sizes), _STRETCH):
                rows = slice(i, i + _STRETCH)
                bounds = offsets[i : i + _STRETCH + 1]
                terms = term_ids[bounds[0] : bounds[-1]].astype(np.intp)
                sums = np.add.reduceat(coefs[terms], bounds[:-1] - bounds[0])
                margins[rows] = coefs[intercept_idx] + values[rows] * (
                    sums - coefs[intercept_idx]
                )
                slopes[rows] = slope(margins[rows], targets[rows])
                np.add.at(
                    gradient, terms, np.repeat(slopes[rows] * values[rows], sizes[rows])
                )
            gradient[intercept_idx] = slopes.sum()
            loss_col = np.where(
                index == intercept_idx, loss(margins, targets).sum(), 0.0
            )
            return pa.record_batch(
                {"word_id": word_id, "slope": gradient[index], "loss": loss_col}
            )

        def evaluate_partition(batches: Batches) -> Batches:
            for batch in batches:
                for row in zip(*batch.columns):
                    yield evaluate_block(dict(zip(batch.column_names, row)))

        weights = broadcast_if_small(weights.select("word_id", "weight"), self.size)
        routed = self.routes.join(weights, "word_id").repartition(self.buckets, "block")
        weight_list = expr("collect_list(struct(place, word_id, weight)) AS sent")
        block_weights = routed.groupBy("block").agg(weight_list).hint("shuffle_hash")
        joined = self.blocks.join(block_weights, "block")
        partial = joined.mapInArrow(
            evaluate_partition, "word_id bigint, slope double, loss double"
        )
        agg_exprs = (expr(f"sum({name}) AS {name}") for name in ("slope", "loss"))
        return partial.groupBy("word_id").agg(*agg_exprs)


def _pack_blocks(examples: DataFrame, terms_per_block: int) -> DataFrame:
    """Pack examples into one row per block without a shuffle, listing ``words`` by local index."""

    def pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        targets, values, terms = pa.concat_batches(batches).columns
        targets, values, sizes = (
            x.to_numpy() for x in (targets, values, terms.value_lengths())
        )
        encoded = terms.flatten().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        counts = np.bincount(term_ids)
        sum_sq = np.bincount(term_ids, np.repeat(values**2, sizes))
        sum_sq[term_ids[-1]] = len(sizes)
        words = pa.StructArray.from_arrays(
            [encoded.dictionary, counts, sum_sq], ["word", "uses", "mass"]
        )
        arrays = {
            "targets": targets,
            "shares": values,
            "sizes": sizes,
            "places": term_ids,
        }
        return pa.record_batch(
            {
                **{name: [array.tobytes()] for name, array in arrays.items()},
                "words": pa.ListArray.from_arrays([0, len(words)], words),
                "target_sum": [targets.sum()],
                "example_count": [len(sizes)],
            }
        )

    def pack_partition(batches: Batches) -> Batches:
        buffer, num_terms = [], 0
        for batch in batches:
            buffer.append(batch)
            num_terms += len(batch["terms"].flatten())
            if num_terms >= terms_per_block:
                yield pack_block(buffer)
                buffer, num_terms = [], 0
        if num_terms:
            yield pack_block(buffer)

    return examples.select("target", "share", "terms").mapInArrow(
        pack_partition,
        "targets binary, shares binary, sizes binary, places binary, "
        "words array<struct<word string, uses bigint, mass double>>, "
        "target_sum double, example_count bigint",
    )
