"""DataFrame helpers shared by the corpus operators: materialization and document keys."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from starsift.operators.key_filter import build_key_filter
from starsift.operators.lookup import (
    broadcast_if_small,
    get_broadcast_limit,
    look_up,
    estimate_row_bytes,
)
from starsift.session import temporary_settings
from starsift.sources.scratch import scratch_path, scratch_scope

KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"

# Without this, Spark keeps a finished query's shuffle files until driver garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class MaterializedFrame(NamedTuple):
    """A DataFrame in shared scratch storage, with its row count and estimated broadcast size."""

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the rows are within the broadcast limit."""
        return self.size <= get_broadcast_limit(self.rows.sparkSession)

    def screen(self, rows: DataFrame, key: str) -> DataFrame:
        """Pre-filter large ``rows`` to drop most unmatched ones if the join needs a shuffle."""
        return (
            rows
            if self.is_small
            else build_key_filter(self.rows.select(key), self.size).passing(rows)
        )

    def small_or_shuffled(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they are within the broadcast limit."""
        return broadcast_if_small(self.rows, self.size)

    def joined_to(self, rows: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Join ``rows`` to this frame by broadcast if possible, else by shuffle, salting hot keys."""
        return look_up(rows, self.rows, [key], how=how, size=self.size)

    def joined_in_place(
        self, rows: DataFrame, key: str, how: str = "left"
    ) -> DataFrame:
        """Perform a ``left`` or ``anti`` join that shuffles only the ``rows`` that may match.

        Above the broadcast limit, ``rows`` is scanned more than once, which for text is cheaper
        than a full shuffle.
        """
        if self.is_small:
            return self.joined_to(rows, key, how)
        key_filter = build_key_filter(self.rows.select(key), self.size)
        # Cast the join key up front; an implicit cast in the join would cause another shuffle
        # afterwards.
        cast_key = col(key).cast(self.rows.schema[key].dataType)
        candidates = key_filter.passing(rows).withColumn(key, cast_key)
        # Use a left join with a match flag, as Spark would push a real anti join below the filter.
        flagged = self._replace(rows=self.rows.withColumn("_found", lit(True)))
        joined = flagged.joined_to(candidates, key)
        joined = (
            joined.filter("_found IS NULL").select(rows.columns)
            if how == "anti"
            else joined
        )
        return joined.drop("_found").unionByName(
            key_filter.ruled_out(rows), allowMissingColumns=True
        )


def store(df: DataFrame, nested_bytes: Column | int = 32) -> MaterializedFrame:
    """Write ``df`` to scratch storage, collecting its row count and size in the same pass.

    Args:
        nested_bytes: Estimated bytes per row in array, struct and binary columns.
    """
    spark, metrics = df.sparkSession, Observation()
    size = F.sum(estimate_row_bytes(df) + nested_bytes)
    path = scratch_path(spark, "rows")
    df.observe(metrics, F.count("*").alias("count"), size.alias("size")).write.parquet(
        path
    )
    rows = spark.read.schema(df.schema).parquet(path)
    return MaterializedFrame(rows, metrics.get["count"], metrics.get["size"] or 0)


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete its intermediate scratch and shuffle files."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result = steps()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def row_key() -> Column:
    """Build a composite key that distinguishes documents even if ids are null or duplicated.

    Rows with the same id and text share a key.
    """
    return expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash) AS key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only each document's ``key`` and ``text``, to avoid column name collisions."""
    return docs.select(row_key(), "text")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with all its original columns nested in a ``row`` struct."""
    return docs.select(row_key(), struct("*").alias("row"))
