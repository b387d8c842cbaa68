"""Tokenization and vocabulary analysis queries that do not require model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import register_tokenizer
from starsift.operators import corpus, drift, vocabulary
from starsift.plans.inputs import (
    read_test_reviews,
    read_review_splits,
    training_reviews,
)
from starsift.sources.tables import read_table


def text_tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each training review, preserving word order."""
    return corpus.tokenize(training_reviews(spark, sf_dir)).select("review_id", "words")


def text_tokenize_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each test review with both stopword lists, using the registered SQL function."""
    register_tokenizer(spark, "clean_text")
    read_test_reviews(spark, sf_dir).createOrReplaceTempView("reviews_to_tokenize")
    return spark.sql("""
        SELECT review_id,
               clean_text(text) AS presence_words,
               clean_text(text, 'frequency') AS frequency_words
        FROM reviews_to_tokenize
        """)


def text_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the training reviews into one row per word occurrence."""
    return corpus.explode_words(corpus.prepare_reviews(training_reviews(spark, sf_dir)))


def text_bag_of_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences of each word in each training review."""
    return corpus.bag_of_words(corpus.prepare_reviews(training_reviews(spark, sf_dir)))


def corpus_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile both splits for class balance, unusable labels, missing text and size."""
    reviews = corpus.union_train_test(*read_review_splits(spark, sf_dir))
    return corpus.profile_corpus(reviews, by=["data_mode", "label"])


def indicative_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most indicative words for each class."""
    return vocabulary.indicative_words(training_reviews(spark, sf_dir))


def word_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each word's chi-square association with the rating, for feature selection."""
    return vocabulary.chi_square(training_reviews(spark, sf_dir))


def rising_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words trending year over year, which an older model may have no weights for."""
    return vocabulary.trending_words(training_reviews(spark, sf_dir))


def unseen_word_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of test words given the fallback probability in one or both classes."""
    return vocabulary.unseen_word_rates(*read_review_splits(spark, sf_dir))


def frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stopword candidates that make up at least 0.5% of a class's word occurrences."""
    return vocabulary.frequent_words(training_reviews(spark, sf_dir))


def vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly vocabulary growth to size a model before training."""
    return vocabulary.vocabulary_growth(training_reviews(spark, sf_dir))


def feed_word_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily drift of the feed's word distribution from the training corpus."""
    feed = read_table(spark, sf_dir, "review_feed")
    return drift.daily_word_drift(training_reviews(spark, sf_dir), feed)
