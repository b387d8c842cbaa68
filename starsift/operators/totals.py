"""Additive aggregates (sums and counts) that can be updated incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_keys(*tables: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Union the tables and sum all non-key columns by ``keys``. ``None`` inputs are skipped."""
    unioned = reduce(
        DataFrame.unionByName, (table for table in tables if table is not None)
    )
    sums = (F.sum(name).alias(name) for name in unioned.columns if name not in keys)
    return unioned.groupBy(*keys).agg(*sums)
