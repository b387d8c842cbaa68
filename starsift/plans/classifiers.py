"""Queries for the model tables and the predictions of each classifier variant."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, when

from starsift.operators import linear, naive_bayes, reasons, segments
from starsift.operators.changes import get_current_reviews
from starsift.operators.counting import count_words_without_sentinel, filter_labelled
from starsift.operators.profiles import FREQUENCY, PRESENCE, RATINGS
from starsift.operators.self_training import self_train
from starsift.plans.inputs import (
    predict_test_reviews,
    read_test_reviews,
    read_review_splits,
    train_review_model,
    training_reviews,
)
from starsift.sources.store import Replace, TableStore
from starsift.sources.tables import read_table, repartition_small_scan

FIVE_STARS = replace(
    FREQUENCY, name="five_stars", classes=RATINGS, require_every_class=False
)
WORD_PAIRS = replace(FREQUENCY, name="word_pairs", word_pairs=True)
BINARIZED = replace(PRESENCE, name="binarized", repeats_in_training=False)
HASHED = replace(FREQUENCY, name="hashed", buckets=2**18)


def priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each class's share of the training reviews under both profiles."""
    return naive_bayes.class_priors(
        training_reviews(spark, sf_dir), [PRESENCE, FREQUENCY]
    )


def class_word_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count word occurrences per class in the training reviews."""
    return naive_bayes.words_per_class(training_reviews(spark, sf_dir), PRESENCE)


def vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of distinct training words."""
    counts = count_words_without_sentinel(training_reviews(spark, sf_dir), PRESENCE)
    return naive_bayes.vocabulary_size(counts, PRESENCE)


def word_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back the add-one smoothed likelihood of each observed (class, word) pair."""
    store = TableStore.temporary(spark)
    likelihoods = train_review_model(spark, sf_dir, PRESENCE).word_likelihoods()
    store.commit(Replace("word_likelihoods", likelihoods.drop("word_count")))
    return store.read("word_likelihoods")


def predict_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each test review, counting each distinct word once."""
    return predict_test_reviews(spark, sf_dir, PRESENCE).drop("scored_words")


def predict_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and classify each test review, counting every word occurrence."""
    return predict_test_reviews(spark, sf_dir, FREQUENCY).drop("scored_words")


def predict_with_word_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with unigrams and bigrams to capture phrases such as "not good"."""
    return predict_test_reviews(spark, sf_dir, WORD_PAIRS).drop("scored_words")


def predict_binarized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with binarized word counts, so a repetitive training review cannot dominate."""
    return predict_test_reviews(spark, sf_dir, BINARIZED).drop("scored_words")


def predict_hashed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with feature hashing, which caps the model at 262,144 likelihoods per class."""
    predictions = predict_test_reviews(spark, sf_dir, HASHED)
    return predictions.select("review_id", "actual_score", "predicted_score")


def predict_five_stars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the most likely of the five ratings for each test review, with its log posterior."""
    max_log_posterior = greatest(*naive_bayes.score_columns(FIVE_STARS)).alias(
        "log_posterior"
    )
    predictions = predict_test_reviews(spark, sf_dir, FIVE_STARS)
    return predictions.select(
        "review_id", "actual_score", max_log_posterior, "predicted_score"
    )


def train_and_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and predict in one call on keyless rows tagged as training or test."""
    tagged_reviews = repartition_small_scan(read_table(spark, sf_dir, "tagged_reviews"))
    return segments.train_and_predict(tagged_reviews, keep=["review"])


def train_and_predict_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and predict on the tagged reviews with an independent model for each market."""
    tagged_reviews = repartition_small_scan(read_table(spark, sf_dir, "tagged_reviews"))
    return segments.train_and_predict(tagged_reviews, by=["market"], keep=["review"])


def predict_with_venue_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with per-venue models, falling back to the global one if a venue has too few reviews."""
    predictions = segments.predict_with_local_models(
        *read_review_splits(spark, sf_dir), "venue_id"
    )
    return predictions.select(
        "review_id",
        when(col("is_local"), "venue").otherwise("global").alias("model_scope"),
        "actual_score",
        *naive_bayes.score_columns(FREQUENCY),
        "predicted_score",
    )


def predict_semi_supervised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict with a model that is also self-trained on the feed's unlabelled reviews."""
    feed = read_table(spark, sf_dir, "review_feed")
    current_reviews = get_current_reviews(
        feed.select("review_id", "revision", "is_deleted", "label", "text")
    )
    model = self_train(
        training_reviews(spark, sf_dir), current_reviews.filter("label IS NULL")
    )
    return model.predict_labelled(read_test_reviews(spark, sf_dir)).drop("scored_words")


def prediction_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three words contributing to each prediction."""
    reviews = filter_labelled(read_table(spark, sf_dir, "review_test"), FREQUENCY)
    return reasons.explain_predictions(
        train_review_model(spark, sf_dir, FREQUENCY), reviews
    )


def logistic_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each test review's probability of a top rating with logistic regression."""
    return linear.logistic_sentiment(*read_review_splits(spark, sf_dir))


def star_rating_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each test review's rating on the full scale with a regression model."""
    return linear.rating_regression(*read_review_splits(spark, sf_dir))
