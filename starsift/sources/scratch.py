"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``.

A result that is used twice, or whose row ids must not change, is written there and read back.
Unlike a cache, it survives the loss of any executor and tells the optimizer its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.filesystem import Location, ManagedLocation

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ManagedLocation | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedLocation:
    """Return a new folder, deleted when the enclosing ``scratch_scope`` or the application ends."""
    parent = _scope.get() or _get_run_folder(spark, _get_shared_folder(spark))
    return parent.new_folder(prefix)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new ``scratch_folder``."""
    return scratch_folder(spark, prefix).path


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path that lasts until the application ends, even inside a ``scratch_scope``."""
    return _get_run_folder(spark, _get_shared_folder(spark)).new_folder(prefix).path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to scratch storage and read it back, truncating its lineage."""
    spark = frame.sparkSession
    path = scratch_path(spark, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(
    frame: DataFrame,
    keys: Sequence[str],
    num_buckets: int,
    max_records_per_file: int = 0,
) -> DataFrame:
    """Materialize ``frame`` bucketed by ``keys``, so joins on those keys do not reshuffle it.

    Set ``max_records_per_file`` for very large rows, as the reader loads thousands of rows at once.
    """
    spark = frame.sparkSession
    table_name = f"starsift_{uuid.uuid4().hex}"
    writer = (
        frame.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    # Bucketing needs a catalog table. The DataFrame's bucket spec and the files survive the drop.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so it does not accumulate in long runs."""
    folder = _get_run_folder(spark, _get_shared_folder(spark)).new_folder("scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_run_folder(spark: SparkSession, shared_folder: str) -> ManagedLocation:
    folder = Location(spark, shared_folder).new_folder("starsift")
    folder.remove_at_exit()
    return folder
