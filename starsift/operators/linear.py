"""Linear bag-of-words models, as alternatives to Naive Bayes.

A review's margin is the intercept plus the sum of its distinct words' weights. The sum is divided
by the square root of the distinct word count so that long reviews do not dominate. Weights are
stored one per word in a table that is joined like any other model's; the intercept is the weight of
the review sentinel.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from starsift.functions import measures, text
from starsift.operators.counting import IS_SENTINEL, REVIEW_SENTINEL
from starsift.operators.descent import minimize
from starsift.operators.example_blocks import MarginFunction, ExampleBlocks
from starsift.operators.profiles import NEGATIVE, POSITIVE, RATINGS
from starsift.operators.weights import WordWeights

TOLERANCE = 1e-4
MAX_PASSES = 500


class Loss(NamedTuple):
    """A loss over margins and targets, with its derivative, typical curvature and link function."""

    value: MarginFunction
    slope: MarginFunction
    curvature: float
    link: Callable[[float], float]


LOGISTIC = Loss(
    value=lambda margin, target: np.logaddexp(0, margin) - target * margin,
    slope=lambda margin, target: np.exp(-np.logaddexp(0, -margin)) - target,
    curvature=0.1,
    link=lambda mean: math.log(mean / (1 - mean)),
)

SQUARED = Loss(
    value=lambda margin, target: (margin - target) ** 2 / 2,
    slope=lambda margin, target: margin - target,
    curvature=1.0,
    link=float,
)


class LinearModel(NamedTuple):
    """A table of each ``word``'s ``weight`` and ``uses``, and its broadcast size in bytes."""

    words: DataFrame
    size: int

    def margins(self, reviews: DataFrame) -> DataFrame:
        """Replace ``terms`` with each review's ``margin``; other columns must form a unique key."""
        weights_df = self.words.selectExpr(
            "word",
            "uses",
            f"IF({IS_SENTINEL}, 0D, weight) AS weights",
            f"IF({IS_SENTINEL}, weight, 0D) AS intercept",
        )
        lookup = WordWeights(weights_df, {"weights": 0.0, "intercept": 0.0}, self.size)
        sums = lookup.sum_over(
            reviews.withColumn("word", explode("terms")).drop("terms")
        )
        margin = expr("intercept + weights / sqrt(greatest(terms - 1, 1))")
        return sums.withColumn("margin", margin).drop("terms", "weights", "intercept")


def fit_linear(
    reviews: DataFrame,
    loss: Loss,
    penalty: float,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> LinearModel:
    """Fit a linear model that predicts ``target`` from ``text``, or raise ``NotConvergedError``.

    ``penalty`` is the L2 regularisation strength relative to the summed loss, so its effect shrinks
    as the corpus grows. Examples are encoded and materialized once; each pass transfers only
    weights and gradients.
    """
    examples = reviews.select(col("target").cast("double"), _distinct_terms()).dropna(
        subset="target"
    )
    blocks = ExampleBlocks.of(examples.withColumn("share", _feature_value("terms")))

    def compute_losses(weights: DataFrame) -> DataFrame:
        return blocks.losses(weights, loss.value, loss.slope)

    penalties = when(expr(IS_SENTINEL), 0.0).otherwise(float(penalty))
    initial = blocks.words.select(
        "word",
        "word_id",
        "uses",
        when(expr(IS_SENTINEL), loss.link(blocks.mean)).otherwise(0.0).alias("weight"),
        penalties.alias("penalty"),
        (1 / sqrt(loss.curvature * col("mass") + penalties)).alias("scale"),
    )
    return LinearModel(
        minimize(initial, compute_losses, tolerance, max_passes).words, blocks.size
    )


def logistic_sentiment(
    train: DataFrame,
    test: DataFrame,
    penalty: float = 0.1,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Predict ``probability_4`` and ``predicted_score`` for test reviews labelled 0 or 4.

    Uses logistic regression. The result is empty unless both classes have training reviews.
    """
    has_binary_label = col("label").isin(NEGATIVE, POSITIVE)
    examples = train.filter(has_binary_label).withColumn(
        "target", col("label") == POSITIVE
    )
    has_both_classes = examples.select("target").distinct().count() == 2
    model = (
        fit_linear(examples, LOGISTIC, penalty, tolerance) if has_both_classes else None
    )
    probability = measures.sigmoid(col("margin"))
    return _predict_test_margins(test.filter(has_binary_label), model).select(
        "review_id",
        "actual_score",
        probability.alias(f"probability_{POSITIVE}"),
        when(probability >= 0.5, POSITIVE).otherwise(NEGATIVE).alias("predicted_score"),
    )


def rating_regression(
    train: DataFrame,
    test: DataFrame,
    penalty: float = 2.0,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``predicted_rating`` from 0 to 4 for each rated test review using ridge regression.

    The result is empty if there are no rated training reviews.
    """
    is_rated = col("label").isin(*RATINGS)
    examples = train.filter(is_rated).withColumn("target", col("label"))
    model = (
        None
        if examples.isEmpty()
        else fit_linear(examples, SQUARED, penalty, tolerance)
    )
    rating = least(greatest("margin", lit(NEGATIVE)), lit(POSITIVE))
    return _predict_test_margins(test.filter(is_rated), model).select(
        "review_id", "actual_score", rating.alias("predicted_rating")
    )


def _predict_test_margins(test: DataFrame, model: LinearModel | None) -> DataFrame:
    reviews = test.select(
        "review_id", col("label").alias("actual_score"), _distinct_terms()
    )
    if model is None:
        return reviews.limit(0).withColumn("margin", lit(0.0))
    return model.margins(reviews)


def _feature_value(terms_col: str) -> Column:
    """Return the L2-normalised feature value of a review's words, not counting the sentinel."""
    return 1 / sqrt(greatest(F.size(terms_col) - 1, lit(1)))


def _distinct_terms() -> Column:
    return array_append(array_distinct(text.words("text")), REVIEW_SENTINEL).alias(
        "terms"
    )
