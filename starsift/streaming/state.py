"""Stateful streaming operators for deduplication and latest-revision tracking.

Duplicate or superseded rows can arrive arbitrarily late, so there is no watermark. Both operators
use Spark's keyed state, so a micro-batch reads only its own keys regardless of the history size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    spark_partition_id,
    struct,
)

# Deduplicate within this many salt buckets first, so no task receives every copy of a hot key.
_NUM_STATE_BUCKETS = 64


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` across all micro-batches, keeping the first row seen."""
    salted_df = stream_df.withColumn("_lane", spark_partition_id() % _NUM_STATE_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(keys))
    )


def build_revision_changelog(versions_df: DataFrame) -> DataFrame:
    """Emit a version with ``sign`` 1 when it becomes a review's latest, and -1 when superseded.

    Uses a built-in aggregation and is intended for ``update`` output mode. The state stores each
    review's rows with their batch timestamps, so rows should be small and reduced to one per review
    and delivery, as ``get_latest_revisions`` does. Duplicate or superseded rows produce no output.
    """
    value_cols = [
        name for name in versions_df.columns if name not in ("review_id", "revision")
    ]
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    batch_time = current_timestamp()
    entry = struct(
        struct("revision", *value_cols).alias("version"), batch_time.alias("came")
    )
    history = versions_df.select("review_id", entry.alias("entry")).groupBy("review_id")
    history = history.agg(collect_list("entry").alias("entries")).withColumn(
        "now", batch_time
    )

    prior_entries = F.filter("entries", lambda x: x.came != col("now"))
    previous = array_max(prior_entries).version
    current = array_max("entries").version
    signed_versions = array(
        current.withField("sign", lit(1)), previous.withField("sign", lit(-1))
    )
    changed_df = history.filter(~current.revision.eqNullSafe(previous.revision))
    return changed_df.select("review_id", inline(array_compact(signed_versions)))
