"""Predicted sentiment per venue. Reviews are pre-aggregated before any shuffle by venue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    split,
    unix_date,
    when,
)

from starsift.functions import text
from starsift.operators.naive_bayes import Model
from starsift.operators.profiles import NEGATIVE, POSITIVE
from starsift.operators.totals import sum_by_keys

ASPECTS = ("food", "service", "staff", "price", "room")


def venue_summary(predictions: DataFrame) -> DataFrame:
    """Return the review count, positive prediction share and mean valid label per ``venue_id``."""
    return predictions.groupBy("venue_id").agg(
        count("*").alias("reviews"),
        expr(f"avg(int(predicted_score = {POSITIVE}))").alias("positive_share"),
        avg(when(col("label").between(NEGATIVE, POSITIVE), col("label"))).alias(
            "mean_label"
        ),
    )


def venue_trend(predictions: DataFrame, days: int = 30) -> DataFrame:
    """Compute the rolling positive share over ``days`` per ``venue_id`` and ``posted_at`` date.

    The window runs over one row per venue and day, however many reviews a venue has.
    """
    daily_counts = (
        predictions.filter("venue_id IS NOT NULL AND posted_at IS NOT NULL")
        .groupBy("venue_id", col("posted_at").cast("date").alias("posted_day"))
        .agg(
            count("*").alias("day_reviews"),
            expr(f"count_if(predicted_score = {POSITIVE})").alias("positives"),
        )
    )
    rolling_window = (
        Window.partitionBy("venue_id")
        .orderBy(unix_date("posted_day"))
        .rangeBetween(1 - days, 0)
    )
    window_reviews = F.sum("day_reviews").over(rolling_window)
    return daily_counts.select(
        "venue_id",
        "posted_day",
        "day_reviews",
        window_reviews.alias("window_reviews"),
        (F.sum("positives").over(rolling_window) / window_reviews).alias(
            "positive_share"
        ),
    )


def aspect_sentiment(
    reviews: DataFrame,
    model: Model,
    aspects: Sequence[str] = ASPECTS,
    key: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Count positive and negative sentences containing each ``aspect`` token, per ``venue_id``.

    Text is split on ``.``, ``!``, ``?`` and line feeds, and each sentence is classified as if it
    were a review. The ``reviews`` column counts distinct reviews, by ``key``, with such a sentence.
    """
    sentences = posexplode(split("text", "[.!?\\n]")).alias("sentence", "text")
    aspect_terms = lit(
        [name for name in aspects if name not in model.profile.stopwords]
    )
    mentions = reviews.select(*key, "venue_id", sentences).withColumn(
        "aspect", explode(array_intersect(text.tokens("text"), aspect_terms))
    )
    predictions = model.predict(mentions, [*key, "venue_id", "aspect", "sentence"])
    counts_by_review = predictions.groupBy(*key, "venue_id", "aspect").agg(
        lit(1).alias("reviews"),
        expr(f"count_if(predicted_score = {NEGATIVE}) AS negative_sentences"),
        expr(f"count_if(predicted_score = {POSITIVE}) AS positive_sentences"),
    )
    return sum_by_keys(counts_by_review.drop(*key), keys=["venue_id", "aspect"])
