"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit

from starsift.sources.schemas import REVIEW_FILE_COLUMNS, SCHEMAS


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    """Raise ``MissingColumnError`` if ``df``, read from ``source``, lacks a required column."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{source} lacks {missing}; its columns are {df.columns}"
        )


def read_reviews(
    spark: SparkSession, path: str, required: Sequence[str] = ("label", "text")
) -> DataFrame:
    """Read ``review_id``, ``label`` and ``text``, where present, from Parquet files at ``path``.

    A declared schema silently fills missing columns with nulls, so the inferred schema is
    validated against ``required`` first. Labels may be 32-bit or 64-bit integers. If there is no
    ``review_id`` column, ``source_file`` and ``source_row`` are added to identify each row.
    """
    raw_df = spark.read.parquet(path)
    require_columns(raw_df, required, path)
    columns = raw_df.columns
    schema = ", ".join(
        f"{c} {dtype}" for c, dtype in REVIEW_FILE_COLUMNS.items() if c in columns
    )
    reviews_df = spark.read.schema(schema).parquet(path)
    if "review_id" not in columns:
        reviews_df = reviews_df.selectExpr(
            "*",
            "_metadata.file_path AS source_file",
            "_metadata.row_index AS source_row",
        )
    if "label" in columns:
        reviews_df = reviews_df.withColumn("label", col("label").try_cast("int"))
    return repartition_small_scan(reviews_df)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read review revisions from ``path`` using the declared ``review_feed`` schema."""
    return spark.read.schema(SCHEMAS["review_feed"]).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions; otherwise return it as is.

    Tokenizing costs far more than reading, so the shuffle pays off even for a few megabytes.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(
        parallelism, *(name for name in df.columns if name == "review_id")
    )


def stream_files(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``."""
    return stream_parquet(spark, path, SCHEMAS[table], max_batch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``.

    Each micro-batch reads at least one file and, by default, at most about 1 GiB per core, so that
    a large backlog is committed incrementally.
    """
    max_bytes = max_batch_bytes or 2**30 * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    # By default Spark would skip a file that is moved in with a timestamp over a week old.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    # It also accepts a glob that matches nothing, so validate the path with a batch read first.
    read_table(spark, data_dir, name)
    return stream_files(
        spark, table_path(data_dir, f"{{{name}}}"), name, max_batch_bytes
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten.

    Uses only file paths, sizes and modification times; no file is opened.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` in the JVM, without starting a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))
