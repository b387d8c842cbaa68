"""File operations not covered by Spark's readers and writers, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Location:
    """A path to a file or directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI. Hadoop uses ``s3a`` for S3 and does not escape paths."""
        return quote(re.sub("^s3a:", "s3:", self.uri()), safe=":/@")

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._hadoop_path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds, based on the file system's clock."""
        return self._fs.getFileStatus(self._hadoop_path).getModificationTime()

    def read_text(self) -> str:
        """Read a small file into memory as text."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by someone else")

    def new_folder(self, prefix: str) -> ManagedLocation:
        """Return a unique subdirectory path without creating it."""
        return ManagedLocation(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    def new_file(self, name: str, content: str | bytes) -> ManagedLocation:
        """Atomically create a small file in this directory, never overwriting an existing one."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self / name)
        return ManagedLocation(self.spark, f"{self.path}/{name}")


class ManagedLocation(Location):
    """A file or directory created by this run. Only these can be deleted through this module."""

    def remove(self) -> None:
        """Delete this path recursively."""
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)
