"""Scheduled job that retrains on all reviews to date and replaces model and predictions together.

Runs share no state other than their inputs and the published tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.models import model_tables
from starsift.operators import naive_bayes
from starsift.operators.changes import VERSION_KEY, get_current_reviews
from starsift.operators.corpus import prepare_reviews
from starsift.operators.evaluation import accuracy
from starsift.operators.profiles import PRESENCE
from starsift.sources.publish import Publisher, read_published
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.tables import create_literal_df, read_feed, read_reviews

REPORT_SCHEMA = (
    "run_number int, vocabulary_size bigint, accuracy_percentage double, feed_reviews bigint, "
    "feed_score_total double, flipped_reviews bigint"
)

_RUNS_SCHEMA = "run_number int, cut_off timestamp_ntz, model string"
_SCORE_COLUMNS = naive_bayes.score_columns(PRESENCE)


def run_refresh(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    feed_path: str,
    output: str,
    cut_off: date | None = None,
) -> DataFrame:
    """Retrain on the training set plus the feed's current reviews, publish, and return a report.

    Only feed rows received before ``cut_off`` are included. The four model tables, ``test_scores``,
    ``test_predictions``, ``feed_scores``, ``feed_predictions`` and the ``runs`` log are published
    together. In ``feed_predictions``, ``previous_score`` is the previous run's prediction for the
    same revision, if any.
    """
    publisher = Publisher(spark, output)
    feed = read_feed(spark, feed_path)
    if cut_off is not None:
        feed = feed.filter(f"received_at < TIMESTAMP_NTZ '{cut_off}'")
    train_df = read_reviews(spark, train_path)
    test_df = read_reviews(spark, test_path)
    with scratch_scope(spark):
        current_df = get_current_reviews(
            feed.select(*VERSION_KEY, "is_deleted", "label", "text")
        )
        current_df = materialize(current_df)
        labelled_df = train_df.select("label", "text").union(
            current_df.select("label", "text")
        )
        model = naive_bayes.train(labelled_df, PRESENCE)
        test_results = materialize(model.predict_labelled(prepare_reviews(test_df)))
        feed_results = materialize(model.predict(current_df, VERSION_KEY))
        tables = {
            **model_tables(model),
            "test_scores": test_results.select(
                "review_id", "actual_score", *_SCORE_COLUMNS
            ),
            "test_predictions": test_results.select(
                "review_id", "actual_score", "predicted_score"
            ),
            "feed_scores": feed_results.select(*VERSION_KEY, *_SCORE_COLUMNS),
            "feed_predictions": _join_previous_predictions(
                feed_results, publisher.get("feed_predictions")
            ),
            "runs": _append_run_log(publisher, cut_off, model.stamp),
        }
        publisher.publish(tables)
    return refresh_report(spark, output)


def refresh_report(spark: SparkSession, output: str) -> DataFrame:
    """Return a single-row snapshot of metrics for the published tables, unaffected by later runs.

    ``feed_score_total`` sums both class scores over the ``feed_reviews``. ``flipped_reviews``
    counts reviews whose prediction changed since the previous run although their revision did not.
    """

    def compute_metric(table: str, agg_expr: str) -> object:
        return read_published(spark, output, table).selectExpr(agg_expr).first()[0]

    test_metrics = accuracy(read_published(spark, output, "test_predictions")).first()
    flipped_count = compute_metric(
        "feed_predictions", "count_if(predicted_score != previous_score)"
    )
    report = {
        "run_number": compute_metric("runs", "max(run_number)"),
        "vocabulary_size": compute_metric("vocabulary_size", "max(v)"),
        "accuracy_percentage": test_metrics.accuracy_percentage,
        "feed_reviews": compute_metric("feed_predictions", "count(*)"),
        "feed_score_total": compute_metric(
            "feed_scores", f"sum({' + '.join(_SCORE_COLUMNS)})"
        ),
        "flipped_reviews": flipped_count,
    }
    return create_literal_df(spark, [report], REPORT_SCHEMA)


def _join_previous_predictions(
    predictions: DataFrame, published_df: DataFrame | None
) -> DataFrame:
    current_df = predictions.select(*VERSION_KEY, "predicted_score")
    previous_df = (
        current_df.limit(0)
        if published_df is None
        else published_df.select(current_df.columns)
    )
    previous_df = previous_df.withColumnRenamed("predicted_score", "previous_score")
    return current_df.join(previous_df, list(VERSION_KEY), "left")


def _append_run_log(
    publisher: Publisher, cut_off: date | None, model_fingerprint: str
) -> DataFrame:
    runs = publisher.get("runs") or create_literal_df(publisher.spark, [], _RUNS_SCHEMA)
    entry = {
        "run_number": runs.count() + 1,
        "cut_off": cut_off and str(cut_off),
        "model": model_fingerprint,
    }
    return runs.union(
        create_literal_df(publisher.spark, [entry], _RUNS_SCHEMA)
    ).coalesce(1)
