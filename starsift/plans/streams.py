"""Queries that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.models import load_model, save_model
from starsift.operators.profiles import FREQUENCY, PRESENCE
from starsift.plans.inputs import (
    read_order_tables,
    train_review_model,
    training_reviews,
)
from starsift.plans.tpch import REPORT_YEAR
from starsift.sources.store import TableStore
from starsift.sources.tables import read_table, stream_table
from starsift.streaming import backlog, ingest, learning, monitoring, orders, scoring


def landing_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of raw records and return the deduplicated tagged reviews."""
    store = TableStore.temporary(spark)
    ingest.ingest_records(
        stream_table(spark, sf_dir, "review_landing"), store
    ).awaitTermination()
    return store.read("tagged_reviews")


def review_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every review version in the feed with a saved model."""
    model_store = TableStore.temporary(spark)
    store = TableStore.temporary(spark)
    save_model(train_review_model(spark, sf_dir, PRESENCE), model_store)
    feed = stream_table(spark, sf_dir, "review_feed")
    scoring.score_versions(feed, load_model(model_store), store).awaitTermination()
    return store.read("predictions")


def model_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on a stream of labeled reviews and return its likelihoods and priors."""
    store = TableStore.temporary(spark)
    reviews = stream_table(spark, sf_dir, "review_train")
    learning.track_word_counts(reviews, store).awaitTermination()
    model = learning.current_model(store)
    return model.word_likelihoods().join(
        model.priors().drop("reviews").hint("broadcast"), "score"
    )


def sentiment_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count positive and negative predictions per event-time hour, excluding late rows."""
    store = TableStore.temporary(spark)
    model = train_review_model(spark, sf_dir, FREQUENCY)
    feed = stream_table(spark, sf_dir, "review_feed")
    scoring.track_hourly_sentiment(feed, model, store).awaitTermination()
    return store.read("hourly_sentiment")


def venue_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track sentiment totals per venue, with retractions for edited, moved and deleted reviews."""
    store = TableStore.temporary(spark)
    model = train_review_model(spark, sf_dir, FREQUENCY)
    feed = stream_table(spark, sf_dir, "review_feed")
    scoring.track_venue_sentiment(feed, model, store).awaitTermination()
    return store.read("venue_sentiment")


def late_rating_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily accuracy of streamed predictions against ratings from a second stream."""
    store = TableStore.temporary(spark)
    model = train_review_model(spark, sf_dir, FREQUENCY)
    feed, ratings = (
        stream_table(spark, sf_dir, name) for name in ("review_feed", "late_ratings")
    )
    monitoring.track_rating_accuracy(feed, ratings, model, store).awaitTermination()
    return store.read("daily_accuracy").drop("correct")


def score_then_learn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each day's new reviews with an online model trained through the previous day."""
    store = TableStore.temporary(spark)
    learning.seed_online_model(store, training_reviews(spark, sf_dir))
    feed = backlog.stream_by_day(read_table(spark, sf_dir, "review_feed"), store)
    learning.score_then_learn(feed, store).awaitTermination()
    return store.read("predictions")


def pricing_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pricing summary from a stream of line items."""
    store = TableStore.temporary(spark)
    orders.track_pricing_summary(
        stream_table(spark, sf_dir, "lineitem"), store
    ).awaitTermination()
    return store.read("pricing_summary")


def local_supplier_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute local supplier revenue per nation from streamed line items and static tables."""
    store = TableStore.temporary(spark)
    line_items = stream_table(spark, sf_dir, "lineitem")
    tables = read_order_tables(spark, sf_dir)
    orders.track_local_supplier_volume(
        line_items, tables, store, start=REPORT_YEAR
    ).awaitTermination()
    return store.read("local_supplier_volume")


def large_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders whose total quantity exceeds 300 in a stream of line items."""
    store = TableStore.temporary(spark)
    orders.track_large_orders(
        stream_table(spark, sf_dir, "lineitem"), store
    ).awaitTermination()
    return store.read("large_orders")
