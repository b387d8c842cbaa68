"""Per-review aggregation of word weights, for a vocabulary of any size."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, length, lit

from starsift.functions import sql
from starsift.operators.lookup import (
    get_broadcast_limit,
    join_within_groups,
    look_up,
    estimate_row_bytes,
)
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WordWeights:
    """Lookup table of numeric weights per word.

    Attributes:
        table: One row per ``by`` group and ``word``, with the weight columns and ``uses``, the
            word's expected lookup frequency.
        defaults: Maps each weight column to its default for words missing from the table.
        size: Estimated broadcast size of the whole table, in bytes.
        by: Grouping columns that identify a weight set.
    """

    table: DataFrame
    defaults: Mapping[str, float]
    size: int
    by: tuple[str, ...] = ()

    def sum_over(self, terms: DataFrame) -> DataFrame:
        """Sum word weights and count the rows of ``terms``, grouped by every column except ``word``.

        A review's words are adjacent within one partition, so with a broadcast join they are
        aggregated map-side into one row before the shuffle.
        """
        keys = [name for name in terms.columns if name != "word"]
        if self.size > get_broadcast_limit(self.table.sparkSession):
            _log.info(
                "weights of %d bytes: broadcasting only the common words", self.size
            )
            return self._sum_in_two_steps(terms, keys)
        return self._join_broadcast(terms, self.table).groupBy(*keys).agg(*self._sums())

    def _sum_in_two_steps(self, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum weights using a broadcast join for common words and a shuffle join for rare words.

        A plain shuffle join would shuffle every word occurrence in the corpus.
        """
        common_weights = self.table.filter(self._is_common).withColumn(
            "_settled", lit(True)
        )
        partial_sums = materialize(
            self._join_broadcast(terms, common_weights)
            .withColumn("word", expr("IF(_settled, NULL, word)"))
            .groupBy(*keys, "word")
            .agg(*self._sums())
        )
        unmatched_terms = partial_sums.filter("word IS NOT NULL").select(
            *keys, "word", "terms"
        )
        rare_weights = self.table.filter(~self._is_common).drop("uses")
        rare_sums = look_up(
            unmatched_terms, rare_weights, ["word"], self.by, size=self.size
        ).withColumns(
            {
                name: expr(f"terms * {weight}")
                for name, weight in self._weights().items()
            }
        )
        return sum_by_keys(
            partial_sums.filter("word IS NULL").drop("word"),
            rare_sums.drop("word"),
            keys=keys,
        )

    @cached_property
    def _is_common(self) -> Column:
        """Predicate for the most frequent words that fit in half the broadcast limit.

        The cutoff comes from a log2 histogram of ``uses`` with at most 64 buckets.
        """
        bit_length = length(F.bin("uses"))
        histogram = (
            self.table.groupBy(bit_length)
            .agg(F.sum(estimate_row_bytes(self.table)))
            .collect()
        )
        remaining_bytes = get_broadcast_limit(self.table.sparkSession) // 2
        for bucket, bucket_bytes in sorted(histogram, reverse=True):
            remaining_bytes -= bucket_bytes
            if remaining_bytes < 0:
                return bit_length > bucket
        return lit(True)

    def _join_broadcast(self, terms: DataFrame, weights: DataFrame) -> DataFrame:
        return join_within_groups(
            terms, broadcast(weights.drop("uses")), ["word"], self.by
        )

    def _weights(self) -> dict[str, str]:
        return {
            name: f"coalesce({name}, {sql.numeric_literal(default)})"
            for name, default in self.defaults.items()
        }

    def _sums(self) -> list[Column]:
        sum_exprs = (
            f"sum({weight}) AS {name}" for name, weight in self._weights().items()
        )
        return [expr(agg_expr) for agg_expr in ("count(*) AS terms", *sum_exprs)]
