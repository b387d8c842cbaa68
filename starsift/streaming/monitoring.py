"""Monitor live model accuracy against delayed ratings that arrive on a second stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from starsift.functions import measures
from starsift.operators.counting import filter_labelled
from starsift.operators.naive_bayes import Model
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize
from starsift.sources.store import Replace, TableStore, Write
from starsift.streaming.relay import ChainedQuery, start_chained_query
from starsift.streaming.sink import start_stream
from starsift.streaming.state import deduplicate_stream

DAILY_SCHEMA = (
    "rated_day date, ratings bigint, correct bigint, accuracy_percentage double"
)

_PREDICTIONS_SCHEMA = "review_id bigint, changed_at timestamp_ntz, predicted_score int"


def track_rating_accuracy(
    feed: DataFrame,
    ratings: DataFrame,
    model: Model,
    store: TableStore,
    max_gap: timedelta = timedelta(hours=168),
    lanes: int = 4,
    interval: str | None = None,
) -> ChainedQuery:
    """Maintain ``daily_accuracy``: how often a review's first-revision prediction matches ratings.

    A rating counts if it was given at most ``max_gap`` after the review was written. Either side
    may arrive arbitrarily late, so the stream-stream join has no watermark. Reviews are scored
    before the join, so its state holds a prediction and a timestamp for each.

    The join key is salted to spread each review's ratings over ``lanes`` tasks, each of which
    keeps a copy of the prediction in its state. If ratings are not skewed, use 1 to save space.
    """
    store.ensure({"daily_accuracy": DAILY_SCHEMA})

    def predict_batch(batch_df: DataFrame) -> DataFrame:
        reviews_df = materialize(batch_df.dropDuplicates(["review_id"]))
        return model.predict(reviews_df, ["review_id", "changed_at"])

    def build_writes(batch_df: DataFrame) -> list[Write]:
        stored_df = store.read("daily_accuracy").drop("accuracy_percentage")
        daily_df = sum_by_keys(stored_df, batch_df, keys=["rated_day"]).withColumn(
            "accuracy_percentage", measures.percentage(col("correct"), col("ratings"))
        )
        return [Replace("daily_accuracy", daily_df)]

    def start_accuracy_query(predictions_df: DataFrame) -> StreamingQuery:
        valid_ratings_df = filter_labelled(ratings, model.profile).filter(
            "rated_at IS NOT NULL"
        )
        matched_df = _join_ratings_to_predictions(
            predictions_df, valid_ratings_df, max_gap, lanes
        )
        query_config = model.stamp, max_gap, lanes
        return start_stream(
            matched_df, store, build_writes, interval, rules=query_config
        )

    first_revisions_df = feed.filter(
        "revision = 1 AND NOT is_deleted AND changed_at IS NOT NULL"
    )
    texts_df = first_revisions_df.select("review_id", "changed_at", "text")
    return start_chained_query(
        texts_df,
        store,
        predict_batch,
        _PREDICTIONS_SCHEMA,
        start_accuracy_query,
        interval,
        model.stamp,
    )


def _join_ratings_to_predictions(
    predictions_df: DataFrame, ratings: DataFrame, max_gap: timedelta, lanes: int
) -> DataFrame:
    """Join deduplicated ratings to predictions within ``max_gap`` and return daily count deltas."""
    scored_df = predictions_df.dropDuplicates(["review_id"])
    scored_df = scored_df.withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    unique_ratings_df = deduplicate_stream(ratings.drop("received_at"), ["rating_id"])
    unique_ratings_df = unique_ratings_df.withColumn(
        "lane", pmod(F.hash("rating_id"), lit(lanes))
    )

    written_at = col("changed_at")
    within_max_gap = col("rated_at").between(written_at, written_at + lit(max_gap))
    matched_df = unique_ratings_df.join(scored_df, ["review_id", "lane"]).filter(
        within_max_gap
    )
    return matched_df.selectExpr(
        "date(rated_at) AS rated_day",
        "1L AS ratings",
        "bigint(label = predicted_score) AS correct",
    )
