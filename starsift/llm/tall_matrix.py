"""A tall matrix with any number of rows, stored as tiles and multiplied with ``BlockMatrix``.

By default, MLlib's ``BlockMatrix.multiply`` processes the entire inner dimension in one task and
collects every block index on the driver. This module splits the inner dimension across tasks and
processes very tall matrices in panels, each with a bounded number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from starsift.sources.scratch import scratch_path

T = TypeVar("T")

TILE_ROWS = 1024
TILE_COLUMNS = 256

# Approximate number of values per operand in a multiplication task, and per output file.
VALUES_PER_TASK = 2**20

# Number of tile rows per panel, and number of panels multiplied concurrently.
PANEL_BLOCKS = 2**13
PANELS_PER_BATCH = 16

_TILES_SCHEMA = (
    StructType()
    .add("panel", "integer")
    .add("down", "long")
    .add("across", "long")
    .add("tile", MatrixUDT())
)


@dataclass(frozen=True)
class TallMatrix:
    """A matrix in shared storage, as tiles of ``width`` columns, zero-padded on the right."""

    spark: SparkSession
    path: str
    rows: int
    columns: int
    width: int

    @classmethod
    def of(cls, indexed_df: DataFrame, rows: int, columns: int) -> TallMatrix:
        """Build a matrix from rows of ``index`` (0 to ``rows - 1``) and ``values`` (doubles)."""
        n_col_blocks = math.ceil(columns / TILE_COLUMNS)
        width = math.ceil(columns / n_col_blocks)
        padded = concat(
            "values", array_repeat(lit(0.0), n_col_blocks * width - columns)
        )
        slices = array(
            *(F.slice(padded, 1 + i * width, width) for i in range(n_col_blocks))
        )
        block = expr(f"index DIV {TILE_ROWS} AS block")
        slices_df = indexed_df.select(
            "index", block, posexplode(slices).alias("across", "piece")
        )
        sorted_slices = sort_array(collect_list(struct("index", "piece")))["piece"]
        tiles_df = slices_df.groupBy("block", "across").agg(
            sorted_slices.alias("pieces")
        )
        # Matches MatrixUDT's storage format for a row-major dense matrix.
        tile = struct(
            lit(1).cast("byte").alias("type"),
            size("pieces").alias("numRows"),
            lit(width).alias("numCols"),
            *(
                lit(None).cast("array<int>").alias(name)
                for name in ("colPtrs", "rowIndices")
            ),
            flatten("pieces").alias("values"),
            lit(True).alias("isTransposed"),
        )
        tiles_df = tiles_df.select(
            expr(f"block DIV {PANEL_BLOCKS} AS panel"),
            expr(f"block % {PANEL_BLOCKS} AS down"),
            col("across").cast("long"),
            tile.alias("tile"),
        )
        spark = indexed_df.sparkSession
        matrix = cls(spark, scratch_path(spark, "tiles"), rows, columns, width)
        matrix._write(tiles_df, matrix.path, "panel")
        return matrix

    def scatter(self) -> np.ndarray:
        """Compute the Gram matrix ``A.T @ A`` as a local array."""

        def compute_panel_gram(
            tiles_df: DataFrame, panel_id: int, rows: int
        ) -> np.ndarray:
            panel = _to_block_matrix(
                tiles_df, TILE_ROWS, self.width, rows, self._full_width
            )
            return (
                _multiply(panel.transpose(), panel, self._tasks(rows))
                .toLocalMatrix()
                .toArray()
            )

        return sum(self._for_panels(compute_panel_gram))[: self.columns, : self.columns]

    def times(self, factor: np.ndarray) -> TallMatrix:
        """Right-multiply this matrix by the local matrix ``factor``.

        The inner dimension is too small to split. To parallelise, tile rows are assigned
        round-robin to separate, otherwise empty column ranges, and ``factor`` is replicated for
        each range. This does not change the product.
        """
        n_col_blocks = self._full_width // self.width
        columns = factor.shape[1]
        path = scratch_path(self.spark, "tiles")
        product = TallMatrix(self.spark, path, self.rows, columns, columns)
        slices = np.split(
            np.pad(factor, ((0, self._full_width - self.columns), (0, 0))), n_col_blocks
        )
        blocks = [
            (0, i, 0, DenseMatrix(*s.shape, s.ravel("F"))) for i, s in enumerate(slices)
        ]
        blocks = self.spark.createDataFrame(blocks, _TILES_SCHEMA)

        def multiply_panel(tiles_df: DataFrame, panel_id: int, rows: int) -> None:
            n_splits = self._tasks(rows)
            inner_dim = n_splits * self._full_width
            shifted_df = tiles_df.withColumn(
                "across", expr(f"across + {n_col_blocks} * (down % {n_splits})")
            )
            replicated_df = blocks.withColumn(
                "lane", expr(f"explode(sequence(0, {n_splits - 1}))")
            )
            replicated_df = replicated_df.withColumn(
                "down", expr(f"down + {n_col_blocks} * lane")
            )
            left = _to_block_matrix(shifted_df, TILE_ROWS, self.width, rows, inner_dim)
            right = _to_block_matrix(
                replicated_df, self.width, columns, inner_dim, columns
            )
            product._write(
                _to_tiles(_multiply(left, right, n_splits)), f"{path}/panel={panel_id}"
            )

        list(self._for_panels(multiply_panel))
        return product

    def indexed_rows(self) -> DataFrame:
        """Return ``index`` and ``values`` for each row of a ``times`` result (one tile wide)."""
        tiles_df = self._tiles().select(
            expr(f"(panel * {PANEL_BLOCKS}L + down) * {TILE_ROWS} AS first"),
            unwrap_udt("tile").alias("tile"),
        )
        tile = col("tile")
        col_indices = sequence(lit(0), lit(self.columns - 1))

        def extract_row(i: Column) -> Column:
            return transform(col_indices, lambda j: tile.values[i + j * tile.numRows])

        rows = transform(sequence(lit(0), tile.numRows - 1), extract_row)
        exploded_df = tiles_df.select(
            "first", posexplode(rows).alias("number", "values")
        )
        return exploded_df.selectExpr("first + number AS index", "values")

    @property
    def _full_width(self) -> int:
        return math.ceil(self.columns / self.width) * self.width

    def _tasks(self, rows: int) -> int:
        target_tasks = math.ceil(rows * self._full_width / VALUES_PER_TASK)
        return min(target_tasks, math.ceil(rows / TILE_ROWS))

    def _tiles(self, folder: str = "") -> DataFrame:
        return self.spark.read.schema(_TILES_SCHEMA).parquet(f"{self.path}/{folder}")

    def _write(self, tiles_df: DataFrame, path: str, *partition_by: str) -> None:
        max_records = math.ceil(VALUES_PER_TASK / (TILE_ROWS * self.width))
        tiles_df.write.option("maxRecordsPerFile", max_records).partitionBy(
            *partition_by
        ).parquet(path)

    def _for_panels(self, func: Callable[[DataFrame, int, int], T]) -> Iterator[T]:
        """Run ``func(tiles_df, panel_id, rows)`` on panels concurrently and yield the results."""
        rows_per_panel = PANEL_BLOCKS * TILE_ROWS

        def process_panel(panel_id: int) -> T:
            rows = min(rows_per_panel, self.rows - panel_id * rows_per_panel)
            return func(self._tiles(f"panel={panel_id}"), panel_id, rows)

        with ThreadPoolExecutor(PANELS_PER_BATCH) as pool:
            process_in_job_group = inheritable_thread_target(self.spark)(process_panel)
            yield from pool.map(
                process_in_job_group, range(math.ceil(self.rows / rows_per_panel))
            )


def _to_block_matrix(tiles_df: DataFrame, *shape: int) -> BlockMatrix:
    """Build a ``BlockMatrix``, avoiding the Python round trip of ``BlockMatrix(rdd, *shape)``."""
    blocks_df = tiles_df.select(struct("down", "across"), "tile")
    return BlockMatrix(callMLlibFunc("createBlockMatrix", blocks_df, *shape), *shape)


def _to_tiles(matrix: BlockMatrix) -> DataFrame:
    blocks_df = callMLlibFunc("getMatrixBlocks", _get_java_matrix(matrix))
    return blocks_df.selectExpr(
        "bigint(_1._1) AS down", "bigint(_1._2) AS across", "_2 AS tile"
    )


def _multiply(left: BlockMatrix, right: BlockMatrix, inner_splits: int) -> BlockMatrix:
    """Call ``BlockMatrix.multiply`` with ``numMidDimSplits``, which PySpark does not expose."""
    product = _get_java_matrix(left).multiply(_get_java_matrix(right), inner_splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _get_java_matrix(matrix: BlockMatrix) -> object:
    return matrix._java_matrix_wrapper._java_model
