"""Per-venue sentiment queries based on predictions for the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.operators import naive_bayes, venues
from starsift.operators.profiles import FREQUENCY
from starsift.plans.inputs import read_review_splits

# Review IDs are only unique within a split, so the split is part of the composite key.
_REVIEW_KEY = ("is_test", "review_id")


def sentiment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize predicted sentiment and actual ratings per venue."""
    return venues.venue_summary(_predict_corpus(spark, sf_dir, "label"))


def sentiment_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each venue's rolling 30-day share of reviews predicted as positive."""
    return venues.venue_trend(_predict_corpus(spark, sf_dir, "posted_at"))


def aspect_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sentiment by venue and aspect (food, service, staff, price or room)."""
    return venues.aspect_sentiment(
        *_load_corpus_and_train(spark, sf_dir), key=_REVIEW_KEY
    )


def _predict_corpus(spark: SparkSession, sf_dir: str, detail: str) -> DataFrame:
    reviews, model = _load_corpus_and_train(spark, sf_dir)
    return model.predict(reviews, keep=[*_REVIEW_KEY, "venue_id", detail])


def _load_corpus_and_train(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, naive_bayes.Model]:
    train, test = read_review_splits(spark, sf_dir)
    reviews = train.withColumn("is_test", lit(False)).unionByName(
        test.withColumn("is_test", lit(True))
    )
    return reviews, naive_bayes.train(train, FREQUENCY)
