"""Validity periods for review versions (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, least, shiftright

from starsift.sources.scratch import materialize

# Revisions are bucketed by dropping this many low bits, then ordered within and across buckets.
# This caps both windows at 65,536 rows per partition, however often a review was edited.
STRETCH_BITS = 16


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build validity periods from deduplicated versions, dropping any that never took effect.

    The effective version at a given time is the highest ``revision`` whose ``valid_from`` has been
    reached. ``valid_to`` is the earliest ``valid_from`` of any higher revision, and
    ``previous_score`` is the ``predicted_score`` of the previous effective version.

    Versions that never took effect cannot affect other periods, even when more versions arrive,
    so the result can be combined with new versions and passed in again for incremental updates.
    """
    keys = ["review_id", "stretch"]
    bucketed = versions.withColumn("stretch", shiftright("revision", STRETCH_BITS))
    bucket_starts = bucketed.groupBy(*keys).agg(F.min("valid_from").alias("valid_from"))
    bucket_ends = bucket_starts.select(
        *keys, _earliest_superseding_time(["review_id"], "stretch").alias("valid_to")
    )
    candidates = bucketed.join(bucket_ends, keys)
    candidates = candidates.withColumn(
        "valid_to", least("valid_to", _earliest_superseding_time(keys, "revision"))
    )
    periods = materialize(
        candidates.filter("valid_to IS NULL OR valid_from < valid_to").drop("stretch")
    )

    previous_scores = periods.filter("valid_to IS NOT NULL").selectExpr(
        "review_id", "valid_to AS valid_from", "predicted_score AS previous_score"
    )
    return periods.join(previous_scores, ["review_id", "valid_from"], "left")


def _earliest_superseding_time(keys: list[str], rank: str) -> Column:
    """Return the earliest ``valid_from`` among rows with the same keys and a higher ``rank``."""
    window = Window.partitionBy(*keys).orderBy(desc(rank))
    return F.min("valid_from").over(window.rowsBetween(Window.unboundedPreceding, -1))
