"""Publish a set of tables for readers that know only a root folder and the table names.

Tables are plain Parquet folders at ``<folder>/current/<name>``, with one standby folder next to
``current``. A new version of all tables is written to the standby, and the two folders are then
swapped by renaming. Readers therefore never see a mix of versions, and at most two versions exist
no matter how often a job runs.

Files from earlier runs are never deleted. A table's part files are numbered, and those in the
standby folder are overwritten in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.filesystem import Location
from starsift.sources.scratch import scratch_folder, scratch_scope

CURRENT, STANDBY = "current", "_standby"

# Temporary name of the current folder during a swap.
_BACKUP_DIR = "_leaving"

# Marker file that a folder must contain before any table is written to it.
_PUBLISHED_MARKER = "_published"

_PART_FILE_PATTERN = re.compile(r"part-(\d{6,})\.parquet")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a published table. The result is valid only until the next publish reuses its paths."""
    return spark.read.parquet(f"{folder}/{CURRENT}/{name}")


class Publisher:
    """The single writer for a folder of published tables.

    Completes any swap that was interrupted in an earlier run. Raises ``FileExistsError`` rather
    than modify a folder or file that was not created by a publisher.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = Location(spark, folder)
        # Track the DataFrames this instance wrote to each folder to avoid rewriting them.
        self._in_current: Mapping[str, DataFrame] = {}
        self._in_standby: Mapping[str, DataFrame] = {}
        for version_dir in (
            self._root / name for name in (CURRENT, STANDBY, _BACKUP_DIR)
        ):
            if (
                _list_visible_names(version_dir)
                and not (version_dir / _PUBLISHED_MARKER).exists()
            ):
                raise FileExistsError(
                    f"{version_dir.path} does not hold published tables"
                )
        if (self._root / _BACKUP_DIR).exists():
            self._complete_swap()

    def get(self, name: str) -> DataFrame | None:
        """Read a table with ``read_published``, or return ``None`` if it does not exist yet."""
        exists = (self._root / CURRENT / name).exists()
        return read_published(self.spark, self._root.path, name) if exists else None

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace all tables at once. An interruption leaves either the old or the new version.

        Every previously published table must be included, or stale tables would appear next to
        newer ones. No tables are visible between the two renames; if the job stops there, they
        remain unavailable until the next run.
        """
        current = self._root / CURRENT
        standby = self._root / STANDBY
        if (
            missing := {*_list_visible_names(current), *_list_visible_names(standby)}
            - tables.keys()
        ):
            raise ValueError(
                f"{sorted(missing)} in {self._root.path} must be replaced too"
            )
        if not (standby / _PUBLISHED_MARKER).exists():
            standby.new_file(_PUBLISHED_MARKER, "")
        standby_tables, self._in_standby = self._in_standby, {}
        with scratch_scope(self.spark), ThreadPoolExecutor() as pool:
            stage_table = inheritable_thread_target(self.spark)(_write_staging_files)
            futures = [
                pool.submit(
                    stage_table, df, scratch_folder(self.spark, "draft"), standby / name
                )
                for name, df in tables.items()
                if standby_tables.get(name) is not df
            ]
            _copy_in_tasks(
                self.spark, [pair for future in futures for pair in future.result()]
            )

        if current.exists():
            current.move_to(self._root / _BACKUP_DIR)
        self._complete_swap()
        self._in_current, self._in_standby = dict(tables), self._in_current

    def _complete_swap(self) -> None:
        current, standby, backup = (
            self._root / name for name in (CURRENT, STANDBY, _BACKUP_DIR)
        )
        if not current.exists():
            standby.move_to(current)
        if backup.exists():
            backup.move_to(standby)


def _write_staging_files(
    rows: DataFrame, draft: Location, target: Location
) -> list[dict[str, str]]:
    """Stage ``rows`` in ``draft`` and return the URI pairs for copying the files to ``target``."""
    existing_files = _list_visible_names(target)
    if unexpected := [
        name for name in existing_files if not _PART_FILE_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{target.path}/{unexpected[0]} is not part of a published table"
        )

    def write_parts(df: DataFrame, folder: Location) -> list[str]:
        df.write.parquet(folder.path)
        return [f"{folder.arrow_uri()}/{name}" for name in _list_visible_names(folder)]

    sources = {
        f"part-{i:06d}.parquet": uri
        for i, uri in enumerate(write_parts(rows, draft / "rows"))
    }
    if stale_files := set(existing_files) - sources.keys():
        # If the table now has fewer files, overwrite the extra ones with an empty Parquet file.
        sources |= dict.fromkeys(
            stale_files, *write_parts(rows.limit(0), draft / "none")
        )
    target.make_folder()
    target_uri = target.arrow_uri()
    return [
        {"source": uri, "target": f"{target_uri}/{name}"}
        for name, uri in sources.items()
    ]


def _copy_in_tasks(spark: SparkSession, pairs: list[dict[str, str]]) -> None:
    """Copy files on the executors. Copies are idempotent, so task retries are safe."""

    # Nested so that it is pickled by value and workers need only PyArrow.
    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                copy_files(pair["source"], pair["target"])
            yield batch

    if pairs:
        pairs_df = spark.createDataFrame(pa.Table.from_pylist(pairs))
        repartitioned_df = pairs_df.repartition(
            min(len(pairs), spark.sparkContext.defaultParallelism)
        )
        repartitioned_df.mapInArrow(copy_partition, pairs_df.schema).write.format(
            "noop"
        ).mode("append").save()


def _list_visible_names(folder: Location) -> list[str]:
    """List a folder's entries, excluding the hidden ones that Parquet readers ignore."""
    return [name for name in folder.names() if not name.startswith(("_", "."))]
