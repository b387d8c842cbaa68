"""Run a function over each partition's Arrow batches in Spark's Python workers."""

from __future__ import annotations

import ctypes
import io
import mmap
import pickletools
import sys
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from importlib import resources
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources.filesystem import Location
from starsift.sources.scratch import application_scratch_path

Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")

# Several copies of each batch are held in off-heap memory that Spark does not track.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20

# Aligns the integers after a large pickle's 7-byte header so NumPy does not need to copy them.
_PADDING = bytes(1)

_worker_cache: dict[tuple, object] = {}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns in ``schema`` order.

    Workers are reused across tasks, so each task releases freed memory to the OS. If the session
    has no ``BATCH_SETTING``, it is set to ``BATCH_BYTES``. Larger rows are never split.
    """
    spark, step = df.sparkSession, uuid.uuid4()
    ship_library(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        _switch_step(step)
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def get_or_create_cached(factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached until the worker runs a different ``map_batches`` step."""
    key = (factory, *args)
    if key not in _worker_cache:
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


@lru_cache(maxsize=1)
def _switch_step(step: uuid.UUID) -> None:
    """Clear the worker cache and release memory if ``step`` changed since the previous task."""
    _worker_cache.clear()
    _release_free_memory()


def _release_free_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def broadcast_integers(spark: SparkSession, data: bytes) -> Broadcast[bytes]:
    """Broadcast packed 64-bit integers for use with ``mmap_broadcast_integers``."""
    return spark.sparkContext.broadcast(_PADDING + data)


def mmap_broadcast_integers(broadcast: Broadcast[bytes]) -> np.ndarray:
    """Memory-map broadcast integers so that all workers on an executor share one copy.

    ``broadcast.value`` would unpickle a copy per core, so map the executor's broadcast file
    instead. With I/O encryption there is no such file, and this falls back to ``value``.
    """
    if not getattr(broadcast, "_path", None):
        return np.frombuffer(broadcast.value, "<i8", offset=len(_PADDING))
    with open(broadcast._path, "rb") as file:
        mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    size = next(
        len(item)
        for _, item, _ in pickletools.genops(mapped)
        if isinstance(item, bytes)
    )
    payload = memoryview(mapped)[mapped.tell() - size : mapped.tell()]
    return np.frombuffer(payload, "<i8", offset=len(_PADDING))


@cache
def ship_library(context: SparkContext) -> None:
    """Zip and distribute this package so that Python workers do not need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("starsift", resources.files("starsift"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    spark = SparkSession.active()
    folder = Location(spark, application_scratch_path(spark, "code"))
    context.addPyFile(folder.new_file("starsift-workers.zip", buffer.getvalue()).uri())
