"""Review tables that are updated incrementally by reading and rewriting only affected partitions.

The partition column is derived from ``review_id``: consecutive ids are grouped into fixed-width
ranges, and the range index is taken modulo the partition count. Batches of recent reviews therefore
touch few partitions, and the partition count stays bounded even if ids span all 64 bits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starsift.sources.store import ReplacePartitions, TableStore, Write

RANGE_COLUMN = "id_range"

# Ids per range and number of partitions. Both are fixed by a store's first load.
WIDTH_SETTING = "spark.starsift.idRangeWidth"
DEFAULT_WIDTH = 2**24
COUNT_SETTING = "spark.starsift.idRanges"
DEFAULT_COUNT = 256


class IdRanges(NamedTuple):
    """A selection of id range partitions that applies to every review table in a store."""

    store: TableStore
    layout: Sequence[int]
    numbers: Sequence[int]

    @classmethod
    def touched_by(cls, batch_df: DataFrame, store: TableStore) -> IdRanges:
        """Return the partitions that the ``review_id`` values in ``batch_df`` map to."""
        defaults = (WIDTH_SETTING, DEFAULT_WIDTH), (COUNT_SETTING, DEFAULT_COUNT)
        conf_layout = [
            int(store.spark.conf.get(key, str(default))) for key, default in defaults
        ]
        layout = store.notes.get("id_ranges", conf_layout)
        partitions = batch_df.select(_number(*layout)).distinct().collect()
        return cls(
            store, layout, sorted(partition_id for (partition_id,) in partitions)
        )

    def read(self, table: str) -> DataFrame:
        """Read the selected partitions of a table. Partition pruning skips all other files."""
        df = self.store.read(table)
        if self.store.paths(table):
            df = df.filter(col(RANGE_COLUMN).isin(*self.numbers))
        return df.drop(RANGE_COLUMN)

    def commit(
        self, tables: Mapping[str, DataFrame], *extra_writes: Write, **notes: Any
    ) -> None:
        """Overwrite the selected partitions of each table, atomically with ``extra_writes``."""
        writes = list(extra_writes)
        for name, df in tables.items():
            partitioned_df = df.withColumn(RANGE_COLUMN, _number(*self.layout))
            writes.append(
                ReplacePartitions(name, partitioned_df, RANGE_COLUMN, self.numbers)
            )
        self.store.commit(*writes, notes={**notes, "id_ranges": self.layout})


def _number(range_width: int, num_partitions: int) -> Column:
    return expr(f"int(pmod(review_id DIV {range_width}, {num_partitions}))")
