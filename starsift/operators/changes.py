"""Process a change data capture (CDC) feed with duplicate rows and out-of-order revisions.

Duplicates and revisions are aggregated map-side before the shuffle, so a review with many rows
does not cause skew, and all subsequent joins have unique keys on the batch side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from starsift.operators.lookup import (
    broadcast_if_small,
    look_up,
    estimate_row_bytes,
    estimate_table_bytes,
)
from starsift.sources.scratch import materialize

VERSION_KEY = ("review_id", "revision")


def get_latest_revisions(versions: DataFrame) -> DataFrame:
    """Return the row with the highest ``revision`` per ``review_id``, including tombstones."""
    value_cols = [name for name in versions.columns if name != "review_id"]
    latest = max_by(struct(*value_cols), "revision").alias("latest")
    return versions.groupBy("review_id").agg(latest).select("review_id", "latest.*")


def get_current_reviews(versions: DataFrame) -> DataFrame:
    """Return the latest revision of each review, unless it is marked ``is_deleted``."""
    return get_latest_revisions(versions).filter("NOT is_deleted")


def split_by_arrival_time(feed: DataFrame, count: int) -> list[DataFrame]:
    """Split a backlog into up to ``count`` ordered batches of similar ``received_at`` spans."""
    received_date = col("received_at").cast("date")
    min_date, max_date = feed.agg(F.min(received_date), F.max(received_date)).first()
    if min_date is None:
        return []
    num_days = (max_date - min_date).days + 1
    start_dates = sorted(
        {min_date + timedelta(days=num_days * index // count) for index in range(count)}
    )
    start_filters = [expr(f"received_at >= DATE '{start}'") for start in start_dates]
    return [
        feed.filter(current_filter & ~next_filter)
        for current_filter, next_filter in pairwise([*start_filters, lit(False)])
    ]


def deduplicate_new_rows(
    batch: DataFrame, keys: Sequence[str], existing_df: DataFrame | None
) -> DataFrame:
    """Deduplicate ``batch`` and drop keys found in ``existing_df``. The result is cheap to reuse."""
    deduped_df = materialize(batch.dropDuplicates(list(keys)))
    if existing_df is None:
        return deduped_df
    duplicate_keys = materialize(
        filter_by_batch_keys(existing_df.select(*keys), deduped_df, keys)
    )
    return deduped_df.join(broadcast_if_small(duplicate_keys), list(keys), "anti")


class RevisionChanges(NamedTuple):
    """The versions accepted from a batch and the existing versions they supersede."""

    accepted: DataFrame
    superseded: DataFrame


def detect_revision_changes(batch: DataFrame, history: DataFrame) -> RevisionChanges:
    """Compare a batch with previously accepted versions. Both results are cheap to reuse.

    ``history`` must retain tombstones, or a late-arriving older revision would undo a delete.
    """
    incoming_df = materialize(get_latest_revisions(batch))
    existing_df = materialize(
        get_latest_revisions(filter_by_batch_keys(history, incoming_df, ["review_id"]))
    )
    size_bytes = estimate_table_bytes(incoming_df.select(*VERSION_KEY))

    def join_on_revision(
        left_df: DataFrame, operator: str, right_df: DataFrame, how: str
    ) -> DataFrame:
        right_keys = right_df.selectExpr(
            "review_id AS other_id", "revision AS other_revision"
        )
        condition = expr(f"review_id = other_id AND revision {operator} other_revision")
        return left_df.join(broadcast_if_small(right_keys, size_bytes), condition, how)

    return RevisionChanges(
        join_on_revision(incoming_df, "<=", existing_df, "anti"),
        join_on_revision(existing_df, "<", incoming_df, "semi"),
    )


def to_signed_changes(accepted: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return non-deleted versions with ``sign`` 1 (accepted) or -1 (superseded) to update totals."""
    additions = accepted.withColumn("sign", lit(1))
    retractions = superseded.withColumn("sign", lit(-1))
    return additions.unionByName(retractions).filter("NOT is_deleted")


def apply_changes(
    target_df: DataFrame, changes: DataFrame, condition: Column | str = "true"
) -> DataFrame:
    """Upsert changes matching ``condition`` by ``review_id``; delete the other changed reviews."""
    unchanged_df = target_df.join(
        broadcast_if_small(changes.select("review_id")), "review_id", "anti"
    )
    return unchanged_df.unionByName(changes.filter(condition).select(target_df.columns))


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large history table with a materialized batch that has unique keys.

    A range filter on the first join key is pushed down to the scan. If the batch's keys are small
    enough to broadcast, the history is filtered without a shuffle.
    """
    batch_keys = batch.select(*keys)
    size_bytes, min_key, max_key = batch_keys.agg(
        F.sum(estimate_row_bytes(batch_keys)), F.min(keys[0]), F.max(keys[0])
    ).first()
    in_range_df = history.filter(col(keys[0]).between(min_key, max_key))
    return look_up(in_range_df, batch_keys, keys, how="semi", size=size_bytes or 0)
