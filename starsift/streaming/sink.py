"""Exactly-once streaming sink for a table store."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.session import temporary_settings
from starsift.sources.scratch import scratch_scope
from starsift.sources.store import TableStore, Write

_log = logging.getLogger(__name__)

# Keep state off-heap in RocksDB. These defaults apply only where the session does not set them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so queries must not start concurrently.
_start_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    build_writes: Callable[[DataFrame], Sequence[Write]],
    interval: str | None = None,
    output_mode: str = "append",
    rules: object = None,
) -> StreamingQuery:
    """Start a query that atomically commits each micro-batch's writes with its batch ID.

    On restart, Spark replays the batch that was in progress. If that batch was already committed,
    it is skipped; otherwise none of its writes are visible and it is reprocessed.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    stops after processing all available data, and the next run resumes from the checkpoint. A
    restart must use the same ``rules`` (the job's model and parameters), because totals computed
    under different rules cannot be combined.
    """
    rules_repr = repr(rules)
    if store.notes.get("rules", rules_repr) != rules_repr:
        raise ValueError(
            f"{store.root.path} was built with {store.notes['rules']}, not {rules_repr}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("last_batch", -1):
            _log.info("batch %d is already in %s", batch_id, store.root.path)
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            store.commit(
                *build_writes(batch_df),
                notes={"last_batch": batch_id, "rules": rules_repr},
            )

    checkpoint_dir = store.root / "_progress"
    if "last_batch" in store.notes and not checkpoint_dir.exists():
        raise RuntimeError(
            f"{checkpoint_dir.path} is gone, so the stream cannot tell where to go on"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir.path
    )
    with _start_lock, temporary_settings(store.spark, _get_state_settings(store.spark)):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local":
        # Each partition opens its own state stores; the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return {name: spark.conf.get(name, default) for name, default in defaults.items()}
