"""Bloom filter for pruning rows before a shuffle join with a table too large to broadcast."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starsift.operators.lookup import get_broadcast_limit
from starsift.sources.scratch import materialize

# Size of the bitmap returned by Spark's bitmap_construct_agg.
_BLOCK_BYTES = 4096
_BLOCK_BITS = 8 * _BLOCK_BYTES

# The bitmap is this many times smaller than the equivalent hash table: about 32 bits per key.
_SIZE_REDUCTION_FACTOR = 28

# Minimum memory budget for the bitmap, even if the broadcast limit is lower.
_MIN_BUDGET_BYTES = 2**20

# The 64-bit words are big-endian, so XOR with 56 reverses the byte order of the bit index.
_IS_BIT_SET = (
    f"getbit(_words[int(_bit % {_BLOCK_BITS} DIV 64)], int(_bit % 64) ^ 56) = 1"
)


class KeyFilter(NamedTuple):
    """A Bloom filter with one hash function, stored as a table of bitmap blocks."""

    blocks: DataFrame
    bit: Column

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return self._joined(df, "inner").filter(_IS_BIT_SET).select(df.columns)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``passing`` excludes, without a shuffle."""
        return (
            self._joined(df, "left")
            .filter(f"({_IS_BIT_SET}) IS NOT TRUE")
            .select(df.columns)
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = expr(f"_bit DIV {_BLOCK_BITS} = _block")
        return df.withColumn("_bit", self.bit).join(
            broadcast(self.blocks), join_condition, how
        )


def build_key_filter(keys: DataFrame, size_bytes: int) -> KeyFilter:
    """Build a Bloom filter over all columns of ``keys``, whose broadcast size is ``size_bytes``.

    The bitmap is capped at the broadcast limit or ``_MIN_BUDGET_BYTES``, whichever is larger.
    Reaching the cap only raises the false positive rate.
    """
    budget_bytes = max(get_broadcast_limit(keys.sparkSession), _MIN_BUDGET_BYTES)
    num_blocks = max(
        1, min(size_bytes // _SIZE_REDUCTION_FACTOR, budget_bytes) // _BLOCK_BYTES
    )
    key_hash = xxhash64(*(col(name).try_cast(dtype) for name, dtype in keys.dtypes))
    bit = pmod(key_hash, lit(num_blocks * _BLOCK_BITS))
    bitmaps = keys.select(bit.alias("bit")).groupBy(
        expr(f"bit DIV {_BLOCK_BITS} AS _block")
    )
    bitmaps = bitmaps.agg(
        bitmap_construct_agg(col("bit") % _BLOCK_BITS).alias("bitmap")
    )
    # Convert to an array: a join reads array elements in place but copies a binary for every row.
    word_expr = "bigint(conv(hex(substring(bitmap, at, 8)), 16, -10))"
    words_expr = (
        f"transform(sequence(1, {_BLOCK_BYTES}, 8), at -> {word_expr}) AS _words"
    )
    return KeyFilter(materialize(bitmaps.selectExpr("_block", words_expr)), bit)
