"""End-to-end batch job runs, from input data to persisted results."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.jobs import history, model_merge, models
from starsift.jobs.frequency import run_frequency_job
from starsift.jobs.landing import run_landing_job
from starsift.jobs.presence import PresenceJob, run_presence_job
from starsift.jobs.publishing import control_totals, publish_sentiment_tables
from starsift.jobs.rating_audit import run_rating_audit
from starsift.jobs.refresh import run_refresh
from starsift.jobs.release import release_model
from starsift.jobs.upsert import current_predictions, upsert_predictions
from starsift.operators.changes import split_by_arrival_time, get_current_reviews
from starsift.operators.counting import count_words
from starsift.operators.naive_bayes import fit, fit_merged_counts
from starsift.operators.profiles import FREQUENCY
from starsift.plans.inputs import (
    get_review_paths,
    read_review_splits,
    train_review_model,
    training_reviews,
)
from starsift.sources.scratch import materialize, scratch_path, scratch_scope
from starsift.sources.store import TableStore
from starsift.sources.tables import read_table, table_path

SECOND_LOAD_FROM = date(2025, 1, 16)
REFRESH_CUT_OFFS = (date(2025, 1, 11), date(2025, 1, 21), None)


def presence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a model, class scores and predictions as tables, and report the accuracy."""
    return run_presence_job(
        spark, *get_review_paths(sf_dir), scratch_path(spark, "presence")
    )


def frequency_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and union both review files, train and predict in one call, and report the accuracy."""
    return run_frequency_job(
        spark, *get_review_paths(sf_dir), scratch_path(spark, "frequency")
    )


def landing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest raw JSON, quarantine invalid records, train a model and write its predictions."""
    records_path = table_path(sf_dir, "review_landing")
    return run_landing_job(spark, records_path, scratch_path(spark, "landing"))


def restarted_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop a presence job after the model stage, resume it as a new job and return its predictions."""
    paths = (*get_review_paths(sf_dir), scratch_path(spark, "presence"))
    PresenceJob(spark, *paths).run(until="model")
    resumed_job = PresenceJob(spark, *paths)
    resumed_job.run(resume=True)
    return resumed_job.predictions()


def stored_model_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a model, then load it and score all test reviews, ignoring their labels."""
    train_path, test_path = get_review_paths(sf_dir)
    model_path = scratch_path(spark, "model")
    models.train_model(spark, train_path, model_path)
    return models.score_reviews(
        spark, model_path, test_path, scratch_path(spark, "scoring")
    )


def merged_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed into a stored model in three batches and return its word likelihoods."""
    store = TableStore.temporary(spark)
    model_merge.initialize_model(store, training_reviews(spark, sf_dir))
    for batch in split_by_arrival_time(
        read_table(spark, sf_dir, "review_feed"), count=3
    ):
        model_merge.merge_feed(store, batch)
    return model_merge.load_merged_model(store).word_likelihoods()


def upserted_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert predictions for two incremental feed loads and return the current predictions."""
    store = TableStore.temporary(spark)
    model = train_review_model(spark, sf_dir, FREQUENCY)
    for batch in _split_feed_loads(spark, sf_dir):
        upsert_predictions(store, model, batch)
    return current_predictions(store)


def released_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed's predictions after submitting a model retrained with the feed for release."""
    store, (train, test) = TableStore.temporary(spark), read_review_splits(
        spark, sf_dir
    )
    with scratch_scope(spark):
        feed = read_table(spark, sf_dir, "review_feed")
        feed = feed.select("review_id", "revision", "is_deleted", "label", "text")
        current_reviews, train_counts = map(
            materialize, (get_current_reviews(feed), count_words(train, FREQUENCY))
        )
        retrained_model = fit_merged_counts(
            train_counts, count_words(current_reviews, FREQUENCY), profile=FREQUENCY
        )
        for model in (fit(train_counts, FREQUENCY), retrained_model):
            release_model(store, model, test, current_reviews)
    return store.read("predictions")


def published_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish twice, with one feed load per run, and read the control totals in a new session."""
    (train_path, test_path), output_path = get_review_paths(sf_dir), scratch_path(
        spark, "published"
    )
    first_batch, second_batch = _split_feed_loads(spark, sf_dir)
    publish_sentiment_tables(spark, test_path, train_path, output_path, [first_batch])
    publish_sentiment_tables(spark, train_path, test_path, output_path, [second_batch])
    return control_totals(spark.newSession(), output_path)


def scheduled_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reports of three refresh runs, each retraining on the feed up to its cutoff."""
    paths = (
        *get_review_paths(sf_dir),
        table_path(sf_dir, "review_feed"),
        scratch_path(spark, "refresh"),
    )
    return reduce(
        DataFrame.union,
        [run_refresh(spark, *paths, cutoff) for cutoff in REFRESH_CUT_OFFS],
    )


def rating_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute leave-one-out scores for each training review and flag ratings they contradict."""
    reviews_path = table_path(sf_dir, "review_train")
    return run_rating_audit(spark, reviews_path, scratch_path(spark, "audit"))


def sentiment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed in three batches and return each review's SCD Type 2 prediction history."""
    store = TableStore.temporary(spark)
    model = train_review_model(spark, sf_dir, FREQUENCY)
    store.ensure(history.SCHEMAS)
    for batch in split_by_arrival_time(
        read_table(spark, sf_dir, "review_feed"), count=3
    ):
        history.merge_history(store, model, batch)
    return history.sentiment_history(store)


def _split_feed_loads(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    feed = read_table(spark, sf_dir, "review_feed")
    is_first_load = col("received_at") < SECOND_LOAD_FROM
    return [feed.filter(is_first_load), feed.filter(~is_first_load)]
