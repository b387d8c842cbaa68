"""Detect reviews whose rating contradicts their text, such as a positive review with one star.

A model trained on a review is biased towards that review's rating, especially when it contains
rare words. Each review is therefore scored with a leave-one-out model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starsift.operators.corpus import prepare_reviews
from starsift.operators.leave_one_out import leave_one_out_scores
from starsift.operators.lookup import broadcast_if_small
from starsift.operators.naive_bayes import score_columns
from starsift.operators.profiles import FREQUENCY, NEGATIVE
from starsift.sources.publish import Publisher
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_reviews

SUSPECT_REVIEWS_TABLE = "suspect_reviews"

# Log-odds margin at which the opposite class is about 150 times as likely as the labelled one.
DEFAULT_THRESHOLD = 5.0


def run_rating_audit(
    spark: SparkSession,
    reviews_path: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return both class scores and an ``is_suspect`` flag for every review rated 0 or 4.

    A review is flagged if the opposite class outscores its labelled class by at least
    ``threshold``, after rounding to six decimals. Flagged reviews are published with their text as
    ``suspect_reviews``, which is fully overwritten on each run.
    """
    publisher = Publisher(spark, output)
    reviews = prepare_reviews(read_reviews(spark, reviews_path), FREQUENCY)
    neg_score, pos_score = map(col, score_columns(FREQUENCY))
    margin = when(col("actual_score") == NEGATIVE, pos_score - neg_score).otherwise(
        neg_score - pos_score
    )
    scores = leave_one_out_scores(reviews, FREQUENCY)
    audit_df = materialize(
        scores.withColumn("is_suspect", F.round(margin, 6) >= threshold)
    )

    flagged_df = audit_df.filter("is_suspect").drop("actual_score", "is_suspect")
    publisher.publish(
        {
            SUSPECT_REVIEWS_TABLE: reviews.join(
                broadcast_if_small(flagged_df), "review_id"
            )
        }
    )
    return audit_df
