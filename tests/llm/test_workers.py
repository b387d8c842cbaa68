"""Tests for Python worker batch sizes and caching across tasks."""

import os
import uuid

from pyspark.sql.functions import rpad

from starsift.llm.workers import (
    BATCH_BYTES,
    BATCH_SETTING,
    get_or_create_cached,
    map_batches,
)


def collect_batch_sizes(spark, num_rows, text_length):
    texts_df = spark.range(num_rows, numPartitions=1).select(
        rpad("id", text_length, "x").alias("text")
    )

    def measure_batches(batches):
        for batch in batches:
            yield ([sum(map(len, batch["text"].to_pylist()))],)

    return [
        row.size
        for row in map_batches(texts_df, measure_batches, "size bigint").collect()
    ]


def test_batch_size_is_bounded_but_oversized_rows_are_not_split(spark):
    sizes = collect_batch_sizes(spark, 1000, 10_000)
    assert sum(sizes) == 10_000_000 and max(sizes) < 1.1 * BATCH_BYTES
    assert collect_batch_sizes(spark, 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_session_batch_size_overrides_default(spark, configure):
    configure({BATCH_SETTING: 2**25})
    assert collect_batch_sizes(spark, 1000, 10_000) == [10_000_000]


def test_worker_cache_is_scoped_to_one_map_batches_call(spark):
    def emit_cached_value(batches):
        for _ in batches:
            yield [os.getpid()], [get_or_create_cached(uuid.uuid4).hex]

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks, numPartitions=num_tasks)
    first_run, second_run = (
        set(map_batches(df, emit_cached_value, "worker bigint, value string").collect())
        for _ in range(2)
    )
    assert len(first_run) == len({row.worker for row in first_run})
    assert not {row.value for row in first_run} & {row.value for row in second_run}
