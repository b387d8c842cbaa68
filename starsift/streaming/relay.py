"""Chain two streaming queries so that texts are scored before any stateful processing.

Scoring aggregates over the words of a review, and a streaming query does not allow an aggregation
before another stateful operator. The first query therefore reduces each micro-batch to compact
prediction rows and appends them to a staging directory. The second query reads that directory and
holds all the state.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources.store import TableStore, Write
from starsift.sources.tables import stream_parquet
from starsift.streaming.sink import start_stream


class ChainedQuery(NamedTuple):
    """Two running streaming queries managed as one, where the first feeds the second."""

    first: StreamingQuery
    second: StreamingQuery

    def awaitTermination(self) -> None:
        """Block until the second query terminates. If either fails, stop the other and raise."""
        try:
            while not self.second.awaitTermination(1):
                if error := self.first.exception():
                    raise error
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        """Block until both queries have processed all available data."""
        for query in self:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self:
            query.stop()


def start_chained_query(
    stream_df: DataFrame,
    store: TableStore,
    transform_batch: Callable[[DataFrame], DataFrame],
    schema: str,
    start_downstream: Callable[[DataFrame], StreamingQuery],
    interval: str | None = None,
    rules: object = None,
) -> ChainedQuery:
    """Stage the output of ``transform_batch`` with ``schema`` and stream it to ``start_downstream``.

    Staging is at-least-once: an interrupted micro-batch is written again on restart, so the
    downstream query must tolerate duplicates. See ``start_stream`` for ``interval`` and ``rules``.
    Without an interval, the upstream query has processed all available data when this returns.
    """
    staging_dir = store.root / "_relay" / "rows"
    staging_dir.make_folder()

    def stage_batch(batch_df: DataFrame) -> list[Write]:
        transform_batch(batch_df).to(StructType.fromDDL(schema)).write.mode(
            "append"
        ).parquet(staging_dir.path)
        return []

    progress_store = TableStore(store.spark, (store.root / "_relay").path)
    upstream_query = start_stream(
        stream_df, progress_store, stage_batch, interval, rules=rules
    )
    try:
        if not interval:
            upstream_query.awaitTermination()
        return ChainedQuery(
            upstream_query,
            start_downstream(stream_parquet(store.spark, staging_dir.path, schema)),
        )
    except BaseException:
        upstream_query.stop()
        raise
