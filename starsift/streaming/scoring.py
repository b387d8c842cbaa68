"""Score a change feed of review versions with a fixed model and maintain prediction counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.changes import VERSION_KEY, get_latest_revisions
from starsift.operators.naive_bayes import Model, score_columns
from starsift.operators.profiles import NEGATIVE, POSITIVE
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize
from starsift.sources.store import Append, Replace, TableStore, Write
from starsift.streaming.relay import ChainedQuery, start_chained_query
from starsift.streaming.sink import start_stream
from starsift.streaming.state import deduplicate_stream, build_revision_changelog

_VERSION_DDL = "review_id bigint, revision int"
_PREDICTION_COUNTS_DDL = "negative_reviews bigint, positive_reviews bigint"


def score_versions(
    feed: DataFrame, model: Model, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append one row per review version to ``predictions``, excluding deletions."""
    scores_ddl = ", ".join(f"{name} double" for name in score_columns(model.profile))
    store.ensure({"predictions": f"{_VERSION_DDL}, {scores_ddl}, predicted_score int"})

    def build_writes(batch_df: DataFrame) -> list[Write]:
        materialized_df = materialize(batch_df)
        return [
            Append(
                "predictions",
                model.predict(materialized_df, VERSION_KEY).drop("scored_words"),
            )
        ]

    texts_df = deduplicate_stream(
        feed.filter("NOT is_deleted").select(*VERSION_KEY, "text"), VERSION_KEY
    )
    return start_stream(texts_df, store, build_writes, interval, rules=model.stamp)


def track_hourly_sentiment(
    feed: DataFrame,
    model: Model,
    store: TableStore,
    max_delay: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``hourly_sentiment``: prediction counts for all versions by ``changed_at`` hour.

    Versions with a null ``changed_at``, or received more than ``max_delay`` after it, are
    quarantined in ``set_aside`` with a reason. Lateness depends only on a row's own timestamps,
    so arrival order does not matter.
    """
    deadline = col("changed_at") + lit(max_delay)
    quarantine_reason = when(isnull("changed_at"), "undated").when(
        col("received_at") > deadline, "overdue"
    )
    flagged_df = deduplicate_stream(feed, VERSION_KEY).withColumn(
        "reason", quarantine_reason
    )
    store.ensure(
        {
            "hourly_sentiment": f"window_start timestamp_ntz, {_PREDICTION_COUNTS_DDL}",
            "set_aside": flagged_df.schema,
        }
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        materialized_df = materialize(batch_df)
        on_time_df = materialized_df.filter(
            "reason IS NULL AND NOT is_deleted"
        ).withColumn("window_start", window("changed_at", "1 hour").start)
        predictions_df = model.predict(on_time_df, [*VERSION_KEY, "window_start"])
        delta_df = predictions_df.select(
            "window_start", *_prediction_count_columns(lit(1))
        )
        totals_df = sum_by_keys(
            store.read("hourly_sentiment"), delta_df, keys=["window_start"]
        )
        return [
            Replace("hourly_sentiment", totals_df),
            Append("set_aside", materialized_df.filter("reason IS NOT NULL")),
        ]

    return start_stream(
        flagged_df, store, build_writes, interval, rules=(model.stamp, max_delay)
    )


def track_venue_sentiment(
    feed: DataFrame, model: Model, store: TableStore, interval: str | None = None
) -> ChainedQuery:
    """Maintain ``venue_sentiment``: prediction counts for each venue's current reviews.

    The latest versions in each micro-batch are scored first. The state then holds only venues and
    predictions, which is enough to retract the previous version on an edit, venue change or
    deletion.
    """
    store.ensure({"venue_sentiment": f"venue_id bigint, {_PREDICTION_COUNTS_DDL}"})

    def score_batch(batch_df: DataFrame) -> DataFrame:
        latest_df = materialize(get_latest_revisions(batch_df))
        scored_df = model.predict(
            latest_df.filter("NOT is_deleted"), [*VERSION_KEY, "venue_id"]
        )
        deletions_df = latest_df.filter("is_deleted").select(*VERSION_KEY)
        return scored_df.unionByName(deletions_df, allowMissingColumns=True)

    def build_writes(changelog_df: DataFrame) -> list[Write]:
        delta_df = changelog_df.select(
            "venue_id", *_prediction_count_columns(col("sign"))
        )
        totals_df = sum_by_keys(
            store.read("venue_sentiment"), delta_df, keys=["venue_id"]
        )
        return [
            Replace(
                "venue_sentiment",
                totals_df.filter("negative_reviews + positive_reviews > 0"),
            )
        ]

    def start_totals_query(predictions_df: DataFrame) -> StreamingQuery:
        changelog_df = build_revision_changelog(predictions_df)
        return start_stream(
            changelog_df, store, build_writes, interval, "update", rules=model.stamp
        )

    versions_df = feed.select(*VERSION_KEY, "is_deleted", "venue_id", "text")
    schema = f"{_VERSION_DDL}, venue_id bigint, predicted_score int"
    return start_chained_query(
        versions_df,
        store,
        score_batch,
        schema,
        start_totals_query,
        interval,
        model.stamp,
    )


def _prediction_count_columns(weight: Column) -> list[Column]:
    return [
        when(col("predicted_score") == label, weight).otherwise(0).alias(name)
        for name, label in (
            ("negative_reviews", NEGATIVE),
            ("positive_reviews", POSITIVE),
        )
    ]
