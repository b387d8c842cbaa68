"""Shared test helpers for comparing rows and for reading and writing data folders."""

from __future__ import annotations

import contextlib
import itertools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from starsift.sources.filesystem import Location
from starsift.sources.schemas import SCHEMAS
from starsift.sources.store import TableStore

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

REVIEWS_SCHEMA = "review_id bigint, label int, text string"


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, padding short rows with nulls."""
    fields = [column.split() for column in schema.split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = REVIEWS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Iterable[Sequence], schema: str = REVIEWS_SCHEMA
) -> str:
    """Write one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS.get(schema, schema)), path)
    return str(path)


def write_data_folder(folder: Path, tables: dict[str, Iterable[Sequence]]) -> str:
    """Write every input table to a data folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, ()), name)
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a data folder and return the rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(result: DataFrame, folder: str, query: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert_same_rows(result, rows)
    return len(rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def plan_of(result: DataFrame) -> str:
    """Return the physical plan. After an action on ``result``, this is the final executed plan."""
    return result._jdf.queryExecution().simpleString().split("== Initial Plan ==")[0]


def shuffled_columns(result: DataFrame) -> set[str]:
    """Return the names of the input columns of every exchange in the plan."""
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(result._jdf.queryExecution(), "formatted")
    return set(re.findall(r"(\w+)#", " ".join(re.findall(r"Exchange\nInput.*", plan))))


def count_input_rows(spark: SparkSession, job_group: str) -> int:
    """Count the rows read from files by all jobs in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


@contextlib.contextmanager
def watching_plans(inspect: Callable, describe: Callable = plan_of) -> Iterator[None]:
    """Call ``inspect`` with the plan of every Parquet write or collect, in any thread."""
    original_write = DataFrameWriter.parquet
    original_collect = ClassicFrame.collect

    def patched_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect(describe(writer._df))
        original_write(writer, *args, **kwargs)

    def patched_collect(df: DataFrame) -> list:
        inspect(describe(df))
        return original_collect(df)

    with (
        mock.patch.object(DataFrameWriter, "parquet", patched_write),
        mock.patch.object(ClassicFrame, "collect", patched_collect),
    ):
        yield


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextlib.contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a job crash during the ``number``-th commit.

    The crash happens once the data files are written, or just after the commit if ``after`` is set.
    """
    original_commit = TableStore.commit
    call_counter = itertools.count(1)

    def failing_commit(store: TableStore, *writes, **kwargs) -> None:
        if next(call_counter) != number:
            return original_commit(store, *writes, **kwargs)
        if after:
            original_commit(store, *writes, **kwargs)
        else:
            with mock.patch.object(Location, "new_file", side_effect=Stopped):
                original_commit(store, *writes, **kwargs)
        raise Stopped

    with mock.patch.object(TableStore, "commit", failing_commit):
        yield


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
