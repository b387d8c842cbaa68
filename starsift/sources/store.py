"""A job's output store: named Parquet tables with atomic multi-table commits.

Nothing is overwritten in place. Each write goes to a new folder ``<table>/part-<id>`` and becomes
visible once a manifest in ``_commits`` lists it. A job that fails midway therefore leaves the
previous tables intact, and the commit metadata (``notes``) tells the next run where to resume.
"""

from __future__ import annotations

import json
import logging
import time
from collections import deque
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources.filesystem import Location, ManagedLocation
from starsift.sources.scratch import scratch_path
from starsift.sources.tables import create_literal_df

_log = logging.getLogger(__name__)

# Tiered compaction factor: this many appends are compacted into one folder, and so on at each tier.
PACK_EVERY = 16

# Spark discovers a partitioned table's per-write folders as partitions of this extra column.
_WRITE_COLUMN = "write"


class MissingTableError(LookupError):
    """Raised when a requested table was never committed or its files are missing."""


class Replace(NamedTuple):
    """Overwrite ``table`` with ``rows``. ``source`` optionally identifies their input data."""

    table: str
    rows: DataFrame
    source: str | None = None


class Append(NamedTuple):
    """Append ``rows`` to ``table`` by column name, creating the table if needed."""

    table: str
    rows: DataFrame


class Truncate(NamedTuple):
    """Replace ``table`` with an empty table that has the given ``schema``."""

    table: str
    schema: str


class ReplacePartitions(NamedTuple):
    """Overwrite the partitions whose integer ``column`` is in ``values`` with ``rows``."""

    table: str
    rows: DataFrame
    column: str
    values: Collection[int]


Write = Replace | Append | Truncate | ReplacePartitions


class _TableMetadata(NamedTuple):
    schema: str
    parts: Sequence[str] = ()
    writes: int = 0
    source: str | None = None
    partitioned: bool = False

    @classmethod
    def of(cls, entry: Mapping[str, Any]) -> _TableMetadata:
        return cls(
            **{name: value for name, value in entry.items() if name in cls._fields}
        )


class TableStore:
    """The tables under one folder, as of the last commit this instance loaded on opening or made.

    Only one writer per folder is supported at a time. Files that this instance wrote and later
    replaced are deleted after ``retention_seconds``, giving active readers time to finish. Files
    from earlier runs are never deleted; ``unused_paths`` lists the unreferenced ones.
    """

    def __init__(self, spark: SparkSession, path: str, retention_seconds: float = 3600):
        self.spark = spark
        self.root = Location(spark, path)
        self._retention_seconds = retention_seconds
        self._written: dict[str, ManagedLocation] = {}
        self._retired: deque[tuple[float, ManagedLocation]] = deque()
        self._commits = self.root / "_commits"
        commits = [name for name in self._commits.names() if name.endswith(".json")]
        manifest = (
            json.loads((self._commits / commits[-1]).read_text()) if commits else {}
        )
        self._version = manifest.get("version", 0)
        self._tables = {
            name: _TableMetadata.of(entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.notes: Mapping[str, Any] = manifest.get("notes", {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "tables"))

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def paths(self, table: str) -> list[str]:
        """Return a table's current Parquet folder or partition paths, readable by any engine."""
        if table not in self:
            raise MissingTableError(f"there is no table {table!r} in {self.root.path}")
        return [f"{self.root.path}/{part}" for part in self._tables[table].parts]

    def require(self, *tables: str) -> None:
        """Raise ``MissingTableError`` unless each table is committed and its folders exist."""
        for table in tables:
            if not all(
                Location(self.spark, path).exists() for path in self.paths(table)
            ):
                raise MissingTableError(
                    f"table {table!r} in {self.root.path} has lost its files"
                )

    def made_from(self, source: str, *tables: str) -> bool:
        """Return whether all given tables exist and were last written from ``source``."""
        try:
            self.require(*tables)
        except MissingTableError:
            return False
        return all(self._tables[table].source == source for table in tables)

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table; later commits do not change the result."""
        paths = self.paths(table)
        metadata = self._tables[table]
        if not paths:
            return create_literal_df(self.spark, [], metadata.schema)
        options = {"basePath": (self.root / table).path} if metadata.partitioned else {}
        df = self.spark.read.schema(metadata.schema).options(**options).parquet(*paths)
        return df.drop(_WRITE_COLUMN) if metadata.partitioned else df

    def get(self, table: str) -> DataFrame | None:
        """Read a table, or return ``None`` if nothing has been written to it yet."""
        return self.read(table) if table in self and self.paths(table) else None

    def register_views(self, prefix: str = "") -> None:
        """Register each table as the temporary view ``<prefix><table>``."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(prefix + table)

    def create(self, schemas: Mapping[str, str | StructType]) -> None:
        """Create empty tables, replacing any with the same names."""
        self._publish(
            {
                table: _TableMetadata(_to_ddl(schema))
                for table, schema in schemas.items()
            },
            {},
        )

    def ensure(self, schemas: Mapping[str, str | StructType]) -> None:
        """Create any of the given tables that do not exist yet."""
        if missing := {
            table: schema for table, schema in schemas.items() if table not in self
        }:
            self.create(missing)

    def commit(self, *writes: Write, notes: Mapping[str, Any] | None = None) -> None:
        """Write tables in parallel, then commit them atomically together with ``notes``."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("a commit can write each table only once")
        inherit_job_group = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                w.table: pool.submit(inherit_job_group(self._write), w) for w in writes
            }
        self._publish(
            {table: future.result() for table, future in futures.items()}, notes or {}
        )

    def unused_paths(self) -> list[str]:
        """List folders of replaced or uncommitted writes. Delete them only while no job runs."""
        in_use = self._folders_in_use()
        return [
            path
            for table in self._tables
            for name in (self.root / table).names()
            if (path := f"{self.root.path}/{table}/{name}") not in in_use
        ]

    def _folders_in_use(self) -> set[str]:
        parts = (
            part.split("/")
            for metadata in self._tables.values()
            for part in metadata.parts
        )
        return {"/".join([self.root.path, *segments[:2]]) for segments in parts}

    def _write(self, write: Write) -> _TableMetadata:
        if isinstance(write, Truncate):
            return _TableMetadata(write.schema)
        existing = self._tables.get(write.table)
        if existing and existing.parts and not isinstance(write, Replace):
            if existing.partitioned != isinstance(write, ReplacePartitions):
                raise ValueError(
                    f"{write.table} cannot hold both partitions and appended rows"
                )
        if isinstance(write, ReplacePartitions):
            return self._write_partitions(write)
        if isinstance(write, Replace):
            metadata = _TableMetadata(_to_ddl(write.rows.schema), source=write.source)
            df = write.rows
        else:
            metadata, df = self._prepare_append(write)
        folder = (self.root / write.table).new_folder("part")
        df.write.parquet(folder.path)
        self._written[folder.path] = folder
        part = folder.path.removeprefix(f"{self.root.path}/")
        return metadata._replace(
            parts=[*metadata.parts, part], writes=metadata.writes + 1
        )

    def _write_partitions(self, write: ReplacePartitions) -> _TableMetadata:
        folder = (self.root / write.table).new_folder(f"{_WRITE_COLUMN}=part")
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        df = write.rows.hint("rebalance", write.column)
        df.write.parquet(folder.path, partitionBy=write.column)
        self._written[folder.path] = folder

        replaced = {f"{write.column}={value}" for value in write.values}
        written = {
            name for name in folder.names() if name.startswith(f"{write.column}=")
        }
        if unexpected := sorted(written - replaced):
            raise ValueError(
                f"rows for {write.table} lie in {unexpected}, not being replaced"
            )
        old_parts = self._tables[write.table].parts if write.table in self else ()
        retained_parts = [
            part for part in old_parts if part.rpartition("/")[2] not in replaced
        ]
        new_parts = [
            f"{folder.path}/{name}".removeprefix(f"{self.root.path}/")
            for name in written
        ]
        return _TableMetadata(
            _to_ddl(df.schema), sorted([*retained_parts, *new_parts]), partitioned=True
        )

    def _prepare_append(self, write: Append) -> tuple[_TableMetadata, DataFrame]:
        """Return metadata for the retained parts and the rows to write, including any compacted."""
        metadata = self._tables.get(write.table) or _TableMetadata(
            _to_ddl(write.rows.schema)
        )
        schema = StructType.fromDDL(metadata.schema)
        if set(write.rows.columns) != set(schema.names):
            raise ValueError(
                f"cannot append {write.rows.columns} to {write.table}{schema.names}"
            )
        df = write.rows.to(schema)
        num_retained = len(metadata.parts)
        write_count = metadata.writes + 1
        while write_count % PACK_EVERY == 0:
            num_retained = num_retained - (PACK_EVERY - 1)
            write_count = write_count // PACK_EVERY
        if num_retained < len(metadata.parts):
            paths_to_compact = self.paths(write.table)[num_retained:]
            df = df.union(self.spark.read.schema(schema).parquet(*paths_to_compact))
        return metadata._replace(parts=metadata.parts[:num_retained], source=None), df

    def _publish(
        self, updates: Mapping[str, _TableMetadata], notes: Mapping[str, Any]
    ) -> None:
        version = self._version + 1
        tables = {**self._tables, **updates}
        notes = {**self.notes, **notes}
        entries = {name: metadata._asdict() for name, metadata in tables.items()}
        manifest_json = json.dumps(
            {"version": version, "tables": entries, "notes": notes}
        )
        commit_file = self._commits.new_file(f"{version:012d}.json", manifest_json)
        self._version, self._tables, self.notes = version, tables, notes
        _log.info("commit %d of %s wrote %s", version, self.root.path, list(updates))

        in_use = self._folders_in_use()
        now = time.monotonic()
        self._retired.extend(
            (now, self._written.pop(path)) for path in set(self._written) - in_use
        )
        self._written[commit_file.path] = commit_file
        while self._retired and now - self._retired[0][0] >= self._retention_seconds:
            self._retired.popleft()[1].remove()


def _to_ddl(schema: str | StructType) -> str:
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()
