"""Size-aware joins between a corpus and a lookup table that is usually small but can grow.

A table's size is always estimated before it is broadcast. ``spark.starsift.broadcastBytes`` limits
the memory that a broadcast table may use on each executor.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)

from starsift.functions import sql
from starsift.sources.scratch import materialize

_log = logging.getLogger(__name__)

BROADCAST_SETTING = "spark.starsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# Per-row overhead of a broadcast hash table in bytes, excluding column values.
_ROW_OVERHEAD = 88

# Maximum size of the build side that one task holds in a shuffle hash join.
PARTITION_BYTES = 128 * 2**20

# Hot keys are detected per hash slot. With this many slots, salting replicates at most about an
# eighth of the table.
_SLOTS_PER_TASK = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(table: DataFrame, further_columns: int = 0) -> Column:
    """Estimate a row's broadcast size in bytes. Strings count twice: as key and as value."""
    fixed_bytes = _ROW_OVERHEAD + 8 * (len(table.columns) + further_columns)
    string_size_exprs = (
        f" + 2L * coalesce(octet_length({sql.identifier(name)}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    return expr(f"{fixed_bytes}L" + "".join(string_size_exprs))


def estimate_table_bytes(table: DataFrame, further_columns: int = 0) -> int:
    """Estimate a table's broadcast size in bytes. This scans the table, so materialize it first."""
    return table.agg(F.sum(estimate_row_bytes(table, further_columns))).first()[0] or 0


def estimate_bytes_per_table(*tables: DataFrame) -> list[int]:
    """Compute ``estimate_table_bytes`` for several tables in a single job."""
    size_dfs = (
        table.select(lit(i), estimate_row_bytes(table))
        for i, table in enumerate(tables)
    )
    row_sizes = reduce(DataFrame.union, size_dfs).toDF("table", "size")
    table_sizes = dict(row_sizes.groupBy("table").sum("size").collect())
    return [table_sizes.get(i, 0) for i in range(len(tables))]


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table's ``size``, estimated unless given, is within the limit.

    This is sufficient when join keys are unique on both sides; otherwise use ``look_up``.
    """
    size = estimate_table_bytes(table) if size is None else size
    return (
        broadcast(table) if size <= get_broadcast_limit(table.sparkSession) else table
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    how: str = "left",
    size: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join rows with arbitrarily skewed keys to a lookup table with one row per key.

    The table is broadcast if it is within the limit. Otherwise both sides are repartitioned for a
    shuffle hash join, and any key that would fill a partition by itself is salted: its rows are
    spread across several partitions, and its lookup row is replicated to each of them.

    Args:
        on: Join key columns present on both sides.
        by: Additional null-safe join keys, where null matches null as it does when grouping.
        how: ``left``, ``inner`` or ``semi``.
        size: The size of ``table`` in bytes, or an upper bound. Estimated if not given.
        keys: One or more key columns from a cheaper source that contains all their values. Use
            this when ``rows`` is expensive to compute twice.
    """
    size = estimate_table_bytes(table) if size is None else size
    broadcast_limit = get_broadcast_limit(table.sparkSession)
    if size <= broadcast_limit:
        return join_within_groups(rows, broadcast(table), on, by, how)

    num_tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(*by, *on) if keys is None else keys
    keys_size, num_salts = _analyze_key_skew(keys, num_tasks)
    if keys_size <= broadcast_limit and not by:
        # For small inputs such as a micro-batch, prune the large table with a broadcast semi join.
        table = materialize(table.join(broadcast(keys), keys.columns, "semi"))
        if (size := estimate_table_bytes(table)) <= broadcast_limit:
            return join_within_groups(rows, broadcast(table), on, by, how)

    if num_salts is not None:
        rows = rows.withColumn("_lane", spark_partition_id() % num_salts)
        table = table.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
        on = [*on, "_lane"]
    if by:
        # Nulls compare equal inside a struct, and unlike <=> this preserves the partitioning.
        rows, table = (df.withColumn("_group", struct(*by)) for df in (rows, table))
        table, on = table.drop(*by), [*on, "_group"]
    num_partitions = max(num_tasks, math.ceil(size / PARTITION_BYTES))
    _log.info(
        "shuffling a table of %d bytes into %d partitions by %s",
        size,
        num_partitions,
        on,
    )
    table = table.repartition(num_partitions, *on).hint("shuffle_hash")
    return (
        rows.repartition(num_partitions, *on)
        .join(table, list(on), how)
        .drop("_lane", "_group")
    )


def join_within_groups(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str] = (),
    by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join with standard equality on the ``on`` keys and null-safe equality on the ``by`` keys."""
    if not by:
        return rows.join(table, list(on), how)
    aliases = {key: f"_other_{key}" for key in (*by, *on)}
    cond = " AND ".join(
        f"{sql.identifier(key)} {'<=>' if key in by else '='} {sql.identifier(alias)}"
        for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), expr(cond), how).drop(
        *aliases.values()
    )


def _analyze_key_skew(keys: DataFrame, num_tasks: int) -> tuple[int, Column | None]:
    """Return the total key size in bytes and the salt count per key, or None if no key is hot.

    Load is aggregated by hash slot rather than by key, so shuffle size depends on the number of
    tasks and not on the data. The few keys that share a slot with a hot key are salted too.
    """
    key_hash = F.hash(*(col(name).try_cast(dtype) for name, dtype in keys.dtypes))
    slot = pmod(key_hash, _SLOTS_PER_TASK * num_tasks)
    per_slot = keys.coalesce(num_tasks).groupBy(slot.alias("slot"))
    slot_loads = per_slot.agg(F.sum(estimate_row_bytes(keys)).alias("load"))
    # A hot slot holds at least one task's share of the load, so at most num_tasks slots are hot.
    top_slots_expr = (
        f"slice(sort_array(collect_list(struct(load, slot)), false), 1, {num_tasks})"
    )
    total, top_slots = slot_loads.selectExpr(
        "coalesce(sum(load), 0)", top_slots_expr
    ).first()
    # Salted keys can hash to the same partition, so use four salts per task's share of the load.
    hot_slots = {
        i: math.ceil(4 * load * num_tasks / total)
        for load, i in top_slots
        if load * num_tasks >= total
    }
    if not hot_slots:
        return total, None
    salt_counts = json.dumps(
        [hot_slots.get(i, 1) for i in range(_SLOTS_PER_TASK * num_tasks)]
    )
    return total, from_json(lit(salt_counts), "array<int>")[slot]
