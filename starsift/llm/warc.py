"""Write WARC archives, make them seekable, and read records through their indexes.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. ``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member,
and stores the member offsets in a sidecar index. The sidecars can then be queried as a table, and
any task can fetch any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, ifnull, lit, sha1, unhex

from starsift.llm import files
from starsift.llm import warc_records as records
from starsift.llm.frames import store
from starsift.llm.words import CHUNK_BYTES, chunks
from starsift.llm.workers import Batches, map_batches
from starsift.sources.filesystem import Location
from starsift.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, url string"
)

_CORRUPTION_ERRORS = (
    records.CorruptRecordError,
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder and return each ``path``.

    Each partition is written as one archive with a single gzip stream. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record,
    and its duplicates become revisit records that refer to it.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace
    and control characters in URLs are escaped. Null ids sort lowest; rows tied for the largest id
    all become responses. Other columns are ignored, and empty input produces no archives.
    """
    folder = files.new_folder(pages_df.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = ifnull("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("sha1")
    )
    digest_groups = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    digest_groups = digest_groups.agg(
        F.max("page_id").alias("response"), count("*").alias("n")
    )
    joined_df = store(digest_groups.filter("n > 1").drop("n"), 48).joined_to(
        hashed_df, "sha1"
    )

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        page_records = (
            records.build_page_record(*page, warc_date)
            for page in _iter_rows(chunks(batches, column="payload"))
        )
        if first := next(page_records, None):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with files.create(path) as file:
                file.writelines(
                    records.gzip_member(chain([first], page_records), compression_level)
                )
            yield [[path]]

    output_df = joined_df.selectExpr(
        *hashed_df.columns, "nullif(response, page_id) AS refers_to"
    )
    return materialize(map_batches(output_df, write_partition, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``*.warc.gz`` in a folder without opening any files."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    return reader.format("binaryFile").load(folder).select("path")


def normalise_archives(
    archives_df: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each archive ``path`` into a new folder with one gzip member per record and an index.

    Record bytes are preserved, and each task buffers one compressed record at a time. Returns each
    ``source`` with its new ``archive``, ``n_records`` and ``damage`` (the corruption error that
    stopped the read, or null). Null and duplicate paths are skipped.
    """
    folder = files.new_folder(archives_df.sparkSession, folder)

    def normalise_partition(batches: Batches) -> Iterator[Sequence]:
        for (source,) in _iter_rows(batches):
            yield [
                [value]
                for value in (
                    source,
                    *_normalise_file(source, folder, compression_level),
                )
            ]

    paths_df = files.repartition_by_file(
        archives_df.select("path").dropna().distinct(), "path"
    )
    schema = "source string, archive string, n_records bigint, damage string"
    return materialize(map_batches(paths_df, normalise_partition, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecar indexes, resolving ``archive`` to a full path."""
    index_df = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    prefix = lit(f"{Location(spark, folder).uri()}/")
    return index_df.withColumn("archive", concat(prefix, "archive"))


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch records for any subset of ``read_index`` rows, with ``warc_records.Record`` fields."""

    def read_partition(batches: Batches) -> Iterator[Sequence]:
        buffer, buffered_bytes = [], 0
        for archive, entries in groupby(_iter_rows(batches), itemgetter(0)):
            with io.BufferedReader(files.open_file(archive), CHUNK_BYTES) as file:
                for _, offset, length in entries:
                    file.seek(offset)
                    buffer.append(records.read_member(file.read(length)))
                    buffered_bytes += length + len(buffer[-1].payload or b"")
                    if buffered_bytes >= 4 * CHUNK_BYTES:
                        yield list(zip(*buffer))
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_batches(
        index_df.select("archive", "offset", "length"),
        read_partition,
        records.RECORD_SCHEMA,
    )


def _normalise_file(
    source: str, folder: str, compression_level: int
) -> tuple[str, int, str | None]:
    # Prefix a hash of the path, since sources in different folders may share a filename.
    filename = (
        f"{hashlib.sha1(source.encode()).hexdigest()[:16]}-{posixpath.basename(source)}"
    )
    n_records, offset, error_message = 0, 0, None
    with (
        files.create(f"{folder}/{filename}{INDEX_SUFFIX}") as index_file,
        files.create(f"{folder}/{filename}") as archive_file,
        files.open_file(source) as source_file,
    ):
        try:
            for headers, record_chunks in records.split_records(gzip.open(source_file)):
                member = b"".join(records.gzip_member(record_chunks, compression_level))
                entry = {
                    "archive": filename,
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except _CORRUPTION_ERRORS as error:
            error_message = str(error)
    return filename, n_records, error_message


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())
