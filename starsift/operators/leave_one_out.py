"""Leave-one-out scoring of training reviews, without retraining the model for each review.

Holding out a review subtracts its words from its class's counts and total, and removes words unique
to it from the vocabulary. The likelihood numerator then depends only on the word, the review's
label and the word's count in the review. The denominator is the same for all words in a review, so
it is applied after aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, greatest, least, lit, ln, when

from starsift.functions.text import has_word
from starsift.operators.corpus import count_words_per_review
from starsift.operators.counting import (
    IS_SENTINEL,
    REVIEW_SENTINEL,
    class_counters,
    count_columns,
    filter_labelled,
)
from starsift.operators.lookup import look_up, estimate_table_bytes
from starsift.operators.naive_bayes import count_totals, score_columns
from starsift.operators.profiles import FREQUENCY, Profile
from starsift.operators.totals import sum_by_keys
from starsift.operators.weights import WordWeights
from starsift.sources.scratch import materialize


def leave_one_out_scores(reviews: DataFrame, profile: Profile = FREQUENCY) -> DataFrame:
    """Return ``review_id``, ``actual_score`` and class scores for reviews in the profile's classes.

    Duplicate texts with other ids stay in the training data. A review is omitted if the remaining
    reviews lack a class. The profile must count every occurrence of unhashed unigrams in training.
    """
    if profile.word_pairs or profile.buckets or not profile.repeats_in_training:
        raise ValueError(
            "only profiles that count all occurrences of single words are supported"
        )
    terms = _count_review_terms(
        filter_labelled(reviews, profile).select("review_id", "label", "text"), profile
    )
    term_groups = materialize(terms.groupBy("label", "word_count", "word").count())
    counters = class_counters(profile, col("word_count") * col("count"))
    counts = term_groups.withColumns(counters).select("word", *counters)
    counts = materialize(sum_by_keys(counts, keys=["word"]))
    totals = counts.agg(*count_totals(profile)).fillna(0).first()

    join_key = concat_ws(" ", "label", "word_count", "word").alias("word")
    components = _parts(profile)
    lookup_df = look_up(term_groups, counts, ["word"]).withColumns(components)
    lookup_df = materialize(
        lookup_df.select(join_key, col("count").alias("uses"), *components)
    )
    weights = WordWeights(
        lookup_df, dict.fromkeys(components, 0), estimate_table_bytes(lookup_df)
    )
    sums = weights.sum_over(terms.select("review_id", "label", join_key))

    def score(label: int) -> Column:
        held_out_words = when(col("label") == label, col("length")).otherwise(0)
        denominator = (
            totals[f"words_{label}"] - held_out_words + totals["v"] - col("sole_words")
        )
        seen_count = col(f"seen_{label}")
        return (
            col(f"numerators_{label}")
            - seen_count * ln(greatest(denominator, lit(1)))
            + (col("scored") - seen_count) * math.log(profile.unseen_probability)
            + ln(col(f"others_{label}") / max(totals["reviews"] - 1, 1))
        )

    scores = (
        score(c).alias(name) for c, name in zip(profile.classes, score_columns(profile))
    )
    scorable_df = sums.filter(
        least(*(f"others_{label}" for label in profile.classes)) > 0
    )
    return scorable_df.select("review_id", col("label").alias("actual_score"), *scores)


def _count_review_terms(reviews: DataFrame, profile: Profile) -> DataFrame:
    """Return each review's distinct words with their ``word_count``, plus its sentinel row."""
    eligible_df = reviews.filter(
        has_word("text", profile.stopwords) | profile.keep_wordless
    )
    sentinels = eligible_df.select("review_id", "label", lit(REVIEW_SENTINEL), lit(1))
    return count_words_per_review(reviews, profile.stopwords).union(sentinels)


def _parts(profile: Profile) -> dict[str, Column]:
    """Build a word's additive score components from its ``word_count`` and the review ``label``."""
    is_sentinel = expr(IS_SENTINEL)
    word_count = col("word_count")
    scored_count = when(is_sentinel, 0).otherwise(
        word_count if profile.repeats_in_scoring else 1
    )
    is_unique_to_review = expr(" + ".join(count_columns(profile))) == word_count
    components = {
        "scored": scored_count,
        "length": when(is_sentinel, 0).otherwise(word_count),
        "sole_words": (is_unique_to_review & ~is_sentinel).cast("int"),
    }
    for label, held_out in zip(
        profile.classes, class_counters(profile, word_count).values()
    ):
        remaining = col(f"n_{label}") - held_out
        components[f"others_{label}"] = when(is_sentinel, remaining).otherwise(0)
        components[f"seen_{label}"] = when(remaining > 0, scored_count).otherwise(0)
        components[f"numerators_{label}"] = scored_count * ln(remaining + 1)
    return components
