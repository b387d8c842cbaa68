"""Load the benchmark's order tables and report data quality issues that would distort results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starsift.operators.lookup import look_up
from starsift.operators.tpch import TABLES
from starsift.sources.publish import Publisher, read_published
from starsift.sources.schemas import SCHEMAS
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.tables import create_literal_df, require_columns, table_path

DATE_COLUMNS = ("o_orderdate", "l_shipdate")

# Maps each foreign key column to the table and column it references.
FOREIGN_KEYS = {
    "l_orderkey": ("orders", "o_orderkey"),
    "o_orderkey": ("lineitem", "l_orderkey"),
    "l_suppkey": ("supplier", "s_suppkey"),
    "o_custkey": ("customer", "c_custkey"),
    "c_nationkey": ("nation", "n_nationkey"),
    "s_nationkey": ("nation", "n_nationkey"),
}

_CHECK_COLUMNS = ("table_name", "column_name", "finding")
_DUPLICATE_CHECK = ("lineitem", "*", "repeated")
_REPORT_SCHEMA = "table_name string, column_name string, finding string, table_rows bigint, failing_rows bigint"


def run_load_audit(spark: SparkSession, data_folder: str, output: str) -> DataFrame:
    """Publish all six tables, unfiltered, to ``output`` and return the audit report.

    Timestamps are cast to dates. The report has one row per check: ``missing`` (null, NaN or
    infinite) for every column, ``unmatched`` for every foreign key, and ``repeated`` for duplicate
    line items. It is also stored as ``audit``, with the failing rows as JSON in ``findings``. All
    tables are published to the data folder ``<output>/current``, which a rerun fully replaces.
    """
    tables = {
        name: spark.read.parquet(table_path(data_folder, name)) for name in TABLES
    }
    for name, df in tables.items():
        required_columns = StructType.fromDDL(SCHEMAS[name]).names
        require_columns(df, required_columns, table_path(data_folder, name))

    with scratch_scope(spark):
        failure_dfs = [
            *(_find_failing_rows(tables, name) for name in TABLES),
            _find_duplicates(tables["lineitem"]),
        ]
        findings = materialize(reduce(DataFrame.unionByName, failure_dfs))
        output_tables = {name: _cast_date_columns(df) for name, df in tables.items()}
        output_tables |= {
            "findings": findings,
            "audit": _build_report(tables, findings),
        }
        Publisher(spark, output).publish(
            {f"{name}.parquet": df for name, df in output_tables.items()}
        )
    return read_published(spark, output, "audit.parquet")


def _row_checks(df: DataFrame) -> Iterator[tuple[str, str, Column]]:
    """Yield the column name, finding type and failure condition for each row-level check."""
    for name, dtype in df.dtypes:
        value = col(name)
        # Spark orders NaN above infinity, so this comparison catches both.
        is_non_finite = (
            F.abs(value) >= float("inf") if dtype in ("float", "double") else lit(False)
        )
        yield name, "missing", value.isNull() | is_non_finite
        if name in FOREIGN_KEYS:
            yield name, "unmatched", col(f"_unmatched_{name}")


def _find_failing_rows(tables: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Find row-level failures, shuffling only distinct keys and joining the few orphans back."""
    df = flagged_df = tables[table_name]
    for name in (name for name in df.columns if name in FOREIGN_KEYS):
        ref_table, ref_column = FOREIGN_KEYS[name]
        ref_keys = tables[ref_table].select(col(ref_column).alias(name)).distinct()
        unmatched_keys = materialize(
            df.select(name).dropna().distinct().join(ref_keys, name, "anti")
        )
        unmatched_keys = unmatched_keys.withColumn(f"_unmatched_{name}", lit(True))
        flagged_df = look_up(flagged_df, unmatched_keys, [name], keys=df.select(name))
    failed_checks = [
        when(condition, _check_to_struct(table_name, *check))
        for *check, condition in _row_checks(df)
    ]
    return flagged_df.filter(coalesce(*failed_checks).isNotNull()).select(
        inline(array_compact(array(*failed_checks))),
        _row_to_json(df),
        lit(1).alias("failing_rows"),
    )


def _find_duplicates(line_items: DataFrame) -> DataFrame:
    """Find duplicate line items. Only rows that share a hash are shuffled in full to compare."""
    hashed_df = line_items.withColumn("_hash", xxhash64(*line_items.columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidate_counts = (
        look_up(hashed_df, duplicate_hashes, ["_hash"], how="semi")
        .groupBy(*line_items.columns)
        .count()
    )
    duplicate_count = (col("count") - 1).alias("failing_rows")
    duplicates = candidate_counts.filter("count > 1").withColumn(
        "_check", _check_to_struct(*_DUPLICATE_CHECK)
    )
    return duplicates.select("_check.*", _row_to_json(line_items), duplicate_count)


def _build_report(tables: Mapping[str, DataFrame], findings: DataFrame) -> DataFrame:
    failure_counts = {
        row[:3]: row[3]
        for row in findings.groupBy(*_CHECK_COLUMNS).sum("failing_rows").collect()
    }
    row_counts = {name: df.count() for name, df in tables.items()}
    checks = [
        (name, *check) for name, df in tables.items() for *check, _ in _row_checks(df)
    ]
    report = [
        dict(
            zip(_CHECK_COLUMNS, check),
            table_rows=row_counts[check[0]],
            failing_rows=failure_counts.get(check, 0),
        )
        for check in (*checks, _DUPLICATE_CHECK)
    ]
    return create_literal_df(findings.sparkSession, report, _REPORT_SCHEMA)


def _check_to_struct(*check: str) -> Column:
    return struct(
        *(lit(value).alias(name) for name, value in zip(_CHECK_COLUMNS, check))
    )


def _row_to_json(df: DataFrame) -> Column:
    return to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("row")


def _cast_date_columns(df: DataFrame) -> DataFrame:
    date_columns = (name for name in df.columns if name in DATE_COLUMNS)
    return df.withColumns({name: col(name).cast("date") for name in date_columns})
