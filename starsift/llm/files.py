"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from starsift.sources.filesystem import Location


def new_folder(spark: SparkSession, path: str) -> str:
    """Create a job's output folder and return its full URI. If it exists, it must be empty."""
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty; files are never written over")
    folder.make_folder()
    return folder.uri()


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    fs, path = _resolve(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        yield file
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


def repartition_by_file(listing: DataFrame, file_col: str) -> DataFrame:
    """Repartition a file listing to about one file per partition.

    The rows are tiny, so Spark would otherwise underestimate how much work each one represents.
    """
    return listing.repartitionByRange(max(1, listing.count()), file_col)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme and unescaped paths, while Arrow expects s3 and percent-encoding.
    uri = re.sub("^s3a:", "s3:", uri)
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))
