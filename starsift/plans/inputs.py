"""Shared inputs for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import naive_bayes, tpch
from starsift.operators.naive_bayes import Model
from starsift.operators.profiles import Profile
from starsift.sources.tables import read_table, repartition_small_scan, table_path


def training_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``review_train`` table."""
    return repartition_small_scan(read_table(spark, sf_dir, "review_train"))


def read_test_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``review_test`` table."""
    return repartition_small_scan(read_table(spark, sf_dir, "review_test"))


def read_review_splits(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test reviews."""
    return training_reviews(spark, sf_dir), read_test_reviews(spark, sf_dir)


def get_review_paths(sf_dir: str) -> tuple[str, str]:
    """Return the paths of the training and test review tables."""
    return table_path(sf_dir, "review_train"), table_path(sf_dir, "review_test")


def train_review_model(spark: SparkSession, sf_dir: str, profile: Profile) -> Model:
    """Train a Naive Bayes model on ``review_train``."""
    return naive_bayes.train(training_reviews(spark, sf_dir), profile)


def predict_test_reviews(
    spark: SparkSession, sf_dir: str, profile: Profile
) -> DataFrame:
    """Train a model, then score and classify the test reviews in the profile's classes."""
    return train_review_model(spark, sf_dir, profile).predict_labelled(
        read_test_reviews(spark, sf_dir)
    )


def read_order_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Read the six tables used by the TPC-H queries, keyed by table name."""
    return {name: read_table(spark, sf_dir, name) for name in tpch.TABLES}
