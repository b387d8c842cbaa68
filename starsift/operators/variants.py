"""Evaluate multiple binary classifiers in a single pass.

Models that differ in training rows, vocabulary or smoothing are all derived from one wide count
table. Each is reduced to a single weight per word, the word's contribution to the margin between
the classes, so one pass over the test text scores them all.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from starsift.functions import measures, sql
from starsift.operators.counting import (
    IS_SENTINEL,
    filter_labelled,
    explode_scored_terms,
)
from starsift.operators.lookup import estimate_row_bytes
from starsift.operators.profiles import TIE_TOLERANCE, Profile
from starsift.operators.weights import WordWeights


@dataclass(frozen=True)
class Variant:
    """Configuration for one model in a comparison.

    Attributes:
        setting: The value that identifies the variant in a report.
        counts: SQL expressions over the count table for word counts in the lower and upper class.
        vocabulary: SQL predicate selecting the words used in both training and scoring.
        alpha: The additive smoothing parameter.
        unseen_probability: The likelihood of a word seen only in the other class; ``None``
            applies normal smoothing to its zero count.
        judged_on: SQL predicate selecting the test reviews used to compute accuracy.
    """

    setting: int | float | str
    counts: Sequence[str]
    unseen_probability: float | None
    vocabulary: str = "true"
    alpha: float = 1.0
    judged_on: str = "true"

    def kept_counts(self) -> list[str]:
        """Return SQL expressions for the counts, with out-of-vocabulary words set to zero."""
        return [
            f"IF({IS_SENTINEL} OR ({self.vocabulary}), {count}, 0)"
            for count in self.counts
        ]


class VariantSet:
    """Model variants fitted to a shared, materialized count table."""

    def __init__(
        self, counts: DataFrame, profile: Profile, variants: Sequence[Variant]
    ):
        if len(profile.classes) != 2:
            raise ValueError(
                "variants are compared by margin, which needs exactly two classes"
            )
        self._profile = profile
        self._variants = variants
        size_bytes = F.sum(
            estimate_row_bytes(counts.select("word"), further_columns=len(variants))
        )
        size_bytes, *self._totals = counts.agg(
            size_bytes, *map(_totals, variants)
        ).first()
        margins = {
            f"margin_{index}": _word_margin(variant, totals)
            for index, (variant, totals) in enumerate(zip(variants, self._totals))
        }
        total_count = " + ".join(name for name in counts.columns if name != "word")
        table = counts.withColumns(margins).select(
            "word", F.expr(total_count).alias("uses"), *margins
        )
        self._weights = WordWeights(table, dict.fromkeys(margins, 0.0), size_bytes or 0)

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Return ``review_id, label`` and a ``predicted_<index>`` column per variant.

        Predictions are null for variants whose training data is missing a class.
        """
        profile = self._profile
        labelled = filter_labelled(reviews, profile).select(
            "review_id", "label", "text"
        )
        margins = self._weights.sum_over(explode_scored_terms(labelled, profile))
        if not profile.keep_wordless:
            margins = margins.filter("terms > 1")
        lower, upper = profile.classes
        threshold_sql = (
            f">= -{TIE_TOLERANCE}" if profile.ties_to_highest else f"> {TIE_TOLERANCE}"
        )
        prediction_exprs = (
            (
                f"IF(margin_{index} {threshold_sql}, {upper}, {lower})"
                if _has_all_classes(totals)
                else "int(NULL)"
            )
            for index, totals in enumerate(self._totals)
        )
        columns = (
            f"{expr} AS predicted_{index}"
            for index, expr in enumerate(prediction_exprs)
        )
        return margins.selectExpr("review_id", "label", *columns)

    def report(
        self, reviews: DataFrame, setting_col: str, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per variant with its accuracy on ``reviews``.

        ``setting_col`` names the first column. ``extra_cols`` may include ``training_reviews`` and
        ``vocabulary_size``.
        """
        structs = (
            struct(
                lit(variant.setting).alias(setting_col),
                F.expr(f"{sum(totals.reviews)}L AS training_reviews"),
                F.expr(f"{totals.v}L AS vocabulary_size"),
                F.expr(
                    f"count_if({variant.judged_on} AND predicted_{index} IS NOT NULL) AS total"
                ),
                F.expr(
                    f"count_if({variant.judged_on} AND predicted_{index} = label) AS correct"
                ),
            )
            for index, (variant, totals) in enumerate(zip(self._variants, self._totals))
        )
        metrics = (
            self.predict(reviews)
            .agg(array(*structs).alias("rows"))
            .select(inline("rows"))
        )
        return metrics.select(
            setting_col,
            *extra_cols,
            col("total").alias("total_reviews"),
            measures.percentage(col("correct"), col("total")).alias(
                "accuracy_percentage"
            ),
        )


def _totals(variant: Variant) -> Column:
    counts = variant.kept_counts()
    review_totals = ", ".join(
        f"coalesce(sum(IF({IS_SENTINEL}, {count}, 0)), 0)" for count in counts
    )
    word_totals = ", ".join(
        f"coalesce(sum(IF({IS_SENTINEL}, 0, {count})), 0)" for count in counts
    )
    vocab_size = f"count_if(NOT {IS_SENTINEL} AND {' + '.join(counts)} > 0)"
    return F.expr(
        f"struct(array({review_totals}) AS reviews, array({word_totals}) AS words, {vocab_size} AS v)"
    )


def _has_all_classes(totals: Row) -> bool:
    return min(totals.reviews) > 0


def _word_margin(variant: Variant, totals: Row) -> Column:
    """Return a word's log-likelihood ratio of upper to lower class, or 0 if unseen in both."""
    if not _has_all_classes(totals):
        return lit(0.0)

    def log_likelihood(count: str, total_words: int) -> str:
        denominator = total_words + variant.alpha * totals.v
        smoothed = f"ln(({count} + {sql.numeric_literal(variant.alpha)}) / {sql.numeric_literal(denominator)})"
        if variant.unseen_probability is None:
            return smoothed
        return f"IF({count} > 0, {smoothed}, {sql.numeric_literal(math.log(variant.unseen_probability))})"

    counts = variant.kept_counts()
    lower_log_prob, upper_log_prob = map(log_likelihood, counts, totals.words)
    prior_log_odds = math.log(totals.reviews[1] / totals.reviews[0])
    return F.expr(
        f"CASE WHEN {IS_SENTINEL} THEN {sql.numeric_literal(prior_log_odds)} WHEN {' + '.join(counts)} = 0 THEN 0D"
        f" ELSE {upper_log_prob} - {lower_log_prob} END"
    )
