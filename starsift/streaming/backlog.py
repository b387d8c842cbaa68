"""Replay a static table as a stream ordered by day."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from starsift.operators.lookup import PARTITION_BYTES, estimate_row_bytes
from starsift.sources.filesystem import Location
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.store import TableStore
from starsift.sources.tables import stream_files


def stream_by_day(
    feed: DataFrame, store: TableStore, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a review feed in bounded micro-batches, ordered by the day of ``received_at``.

    The file stream source reads the oldest files first, so days are written sequentially with
    increasing modification times. Low-volume days share a file, which is never split across
    batches. The staged files are kept in ``store`` so that a restarted job can reuse them.
    """
    if "inbox" not in store.notes:
        staging_dir = store.root.new_folder("inbox")
        staging_dir.make_folder()
        with scratch_scope(store.spark):
            dated_df = feed.withColumn(
                "day", unix_date(col("received_at").cast("date"))
            )
            dated_df = materialize(dated_df.orderBy("day", "review_id", "revision"))
            day_sizes = sorted(
                dated_df.groupBy("day").agg(F.sum(estimate_row_bytes(feed))).collect()
            )
            max_file_bytes = min(PARTITION_BYTES, max_batch_bytes or PARTITION_BYTES)
            for days in _group_days_by_size(day_sizes, max_file_bytes):
                group_df = dated_df.filter(col("day").between(days[0], days[-1])).drop(
                    "day"
                )
                output_df = group_df if len(days) == 1 else group_df.repartition(1)
                output_df.write.mode("append").parquet(staging_dir.path)
                _wait_for_next_mtime(staging_dir)
        store.commit(
            notes={"inbox": staging_dir.path.removeprefix(f"{store.root.path}/")}
        )
    source_dir = store.root / store.notes["inbox"]
    return stream_files(store.spark, source_dir.path, "review_feed", max_batch_bytes)


def _wait_for_next_mtime(folder: Location) -> None:
    """Wait until new files get a later mtime. Object stores have only one-second resolution."""

    def probe_mtime() -> int:
        probe = folder.new_file(f"_clock-{uuid.uuid4().hex}", "")
        mtime = probe.modified()
        probe.remove()
        return mtime

    start_mtime = probe_mtime()
    while probe_mtime() <= start_mtime:
        time.sleep(0.1)


def _group_days_by_size(
    day_sizes: Iterable[tuple[int, int]], max_bytes: int
) -> list[list[int]]:
    """Group consecutive days up to ``max_bytes`` per group. An oversized day gets its own group."""
    groups, remaining_bytes = [], 0
    for day, size in day_sizes:
        if size > remaining_bytes:
            groups.append([])
            remaining_bytes = max_bytes
        groups[-1].append(day)
        remaining_bytes -= size
    return groups
