"""Tuning experiments that retrain the classifier with different data or hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import backtest, tuning
from starsift.operators.changes import get_current_reviews
from starsift.plans.inputs import read_review_splits, training_reviews
from starsift.sources.tables import read_table


def cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training corpus."""
    return tuning.cross_validation(training_reviews(spark, sf_dir))


def monthly_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest accuracy over time with monthly retraining."""
    return backtest.monthly_backtest(training_reviews(spark, sf_dir))


def learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure accuracy by training set size to assess whether more reviews would help."""
    return tuning.learning_curve(*read_review_splits(spark, sf_dir))


def unseen_floor_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare accuracy across six fallback probabilities for words unseen in a class."""
    return tuning.unseen_floor_sweep(*read_review_splits(spark, sf_dir))


def smoothing_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare accuracy across six additive smoothing values used instead of the fixed fallback."""
    return tuning.smoothing_sweep(*read_review_splits(spark, sf_dir))


def stopword_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare accuracy with no stopword list, the standard list and a corpus-derived list."""
    return tuning.stopword_ablation(*read_review_splits(spark, sf_dir))


def vocabulary_pruning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare model size and accuracy as rare words are pruned."""
    return tuning.vocabulary_pruning(*read_review_splits(spark, sf_dir))


def retrain_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predictions before and after adding current feed reviews to the training set."""
    train, test = read_review_splits(spark, sf_dir)
    feed = read_table(spark, sf_dir, "review_feed")
    current_reviews = get_current_reviews(
        feed.select("review_id", "revision", "is_deleted", "label", "text")
    )
    return tuning.retrain_comparison(train, current_reviews, test)
