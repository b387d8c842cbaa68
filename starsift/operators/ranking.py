"""Distributed row numbering, running totals and top-N selection.

An unpartitioned window runs in a single task. To avoid that, each partition is processed
independently, and only one subtotal per partition is collected to compute its starting offset.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from starsift.sources.scratch import materialize

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def with_row_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique, non-consecutive row IDs and materialize the result to keep them stable."""
    return materialize(df.withColumn(output_col, monotonically_increasing_id()))


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add stable, consecutive row numbers from 1. Rows are only shuffled if ``order_by`` is set."""
    indexed = with_row_ids(df.orderBy(*order_by) if order_by else df, "_place")
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place") % 2**_POSITION_BITS
    offsets = _partition_offsets(indexed, partition_id, {"rows": lit(1)})
    return indexed.withColumn(output_col, offsets["rows"] + position + 1).drop("_place")


def with_running_totals(
    df: DataFrame, order_by: Column, counts: Sequence[str]
) -> DataFrame:
    """Add a running total ``<count>_so_far`` for each count column, including tied rows."""
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("_range", spark_partition_id())
    )
    offsets = _partition_offsets(
        partitioned, col("_range"), {name: col(name) for name in counts}
    )
    window = Window.partitionBy("_range").orderBy(order_by)
    totals = {
        f"{name}_so_far": offsets[name] + F.sum(name).over(window) for name in counts
    }
    return partitioned.withColumns(totals).drop("_range")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the ``rank`` column.

    Spark applies the limit in each task before the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), so groups can be of any size.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank) <= n)


def _partition_offsets(
    df: DataFrame, partition_id: Column, counts: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression per count for its sum over all preceding partitions."""
    sums = (F.sum(count).alias(name) for name, count in counts.items())
    subtotals = {row[0]: row for row in df.groupBy(partition_id).agg(*sums).collect()}
    partitions = range(max(subtotals, default=0))
    offsets = {}
    for name in counts:
        sizes = (
            subtotals[index][name] if index in subtotals else 0 for index in partitions
        )
        offsets_json = json.dumps(list(accumulate(sizes, initial=0)))
        offsets[name] = get(from_json(lit(offsets_json), "array<bigint>"), partition_id)
    return offsets
