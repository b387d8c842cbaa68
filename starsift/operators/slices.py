"""Aggregate datasets that would exceed executor disk space in a single shuffle.

``spark.starsift.shuffleBytes`` limits how much data is shuffled at a time. Larger inputs are
hash-partitioned by key into slices that are aggregated separately, at the cost of one scan each.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starsift.session import temporary_settings
from starsift.sources.scratch import materialize

SHUFFLE_SETTING = "spark.starsift.shuffleBytes"

# Upper bound on the size of a numeric value in a compressed shuffle.
_NUMBER_BYTES = 8


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when their action ends instead of at garbage collection."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    return temporary_settings(spark, cleanup_conf)


def group_in_slices(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run and materialize ``aggregate`` per slice. It must group numeric rows by ``key``."""
    max_bytes = df.sparkSession.conf.get(SHUFFLE_SETTING, None)
    if max_bytes is None:
        return materialize(aggregate(df))
    with eager_shuffle_cleanup(df.sparkSession):
        num_slices = max(
            1, math.ceil(df.count() * len(df.columns) * _NUMBER_BYTES / int(max_bytes))
        )
        # Avoid Spark's own shuffle hash, which would leave most partitions of a slice empty.
        slice_id = pmod(xxhash64(key), lit(num_slices))
        results = [
            materialize(aggregate(df.filter(slice_id == index)))
            for index in range(num_slices)
        ]
    return reduce(DataFrame.union, results)
