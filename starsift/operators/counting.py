"""Compute the word counts that all models are derived from, in a single pass over the corpus.

A count table has one row per word and one ``n_<label>`` column per class. Each counted review also
emits the ``REVIEW_SENTINEL`` token once, so that row holds the review counts. This keeps all model
inputs in one table, and lets tables be added and subtracted row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starsift.functions import sql, text
from starsift.operators.profiles import Profile
from starsift.operators.totals import sum_by_keys

# The brackets and space prevent collisions with any word, bigram, hash bucket or text fragment.
REVIEW_SENTINEL = "<a review>"
IS_SENTINEL = f"(word = {sql.string(REVIEW_SENTINEL)})"


def count_columns(profile: Profile) -> list[str]:
    """Return the count column names, one per class."""
    return [f"n_{label}" for label in profile.classes]


def class_counters(
    profile: Profile, weight: Column | int = 1, prefix: str = "n"
) -> dict[str, Column]:
    """Build ``<prefix>_<label>`` expressions: ``weight`` for reviews in that class, otherwise 0."""
    return {
        f"{prefix}_{label}": when(expr(f"label = {label}"), weight).otherwise(0)
        for label in profile.classes
    }


def filter_labelled(reviews: DataFrame, profile: Profile) -> DataFrame:
    """Return the reviews whose label is one of the profile's classes."""
    return reviews.filter(f"label IN {profile.classes}")


def count_words(
    reviews: DataFrame,
    profile: Profile,
    by: Sequence[str] = (),
    counters: Mapping[str, Column] | None = None,
    labelled_only: bool = True,
) -> DataFrame:
    """Build a count table from the reviews' ``label`` and ``text``, grouped by the ``by`` columns.

    ``counters`` overrides the default per-class columns. Each expression gives the weight of a word
    occurrence in a review, so multiple folds, slices or signs can be counted in one pass. If
    ``labelled_only`` is false, words from reviews outside the classes are included with zero counts.
    """
    counters = counters or class_counters(profile)
    weighted_df = (
        filter_labelled(reviews, profile) if labelled_only else reviews
    ).select(*by, "text", *(weight.alias(name) for name, weight in counters.items()))
    should_count = (
        lit(True) if profile.keep_wordless else text.has_word("text", profile.stopwords)
    )
    sentinel = array(when(should_count, REVIEW_SENTINEL))
    # Fragments rarely repeat within small groups, so pre-aggregation is not worthwhile there.
    if profile.repeats_in_training and not profile.word_pairs and not by:
        terms_df = _terms_by_fragment(weighted_df, profile, sentinel)
    else:
        terms_df = _terms_by_review(
            weighted_df, profile, sentinel, profile.repeats_in_training
        )
    return sum_by_keys(terms_df, keys=[*by, "word"])


def count_words_without_sentinel(reviews: DataFrame, profile: Profile) -> DataFrame:
    """Build a count table without the sentinel row, for vocabulary analysis."""
    return count_words(reviews, replace(profile, keep_wordless=True)).filter(
        f"NOT {IS_SENTINEL}"
    )


def explode_scored_terms(reviews: DataFrame, profile: Profile) -> DataFrame:
    """Explode ``text`` into one row per scored ``word``, plus one sentinel row per review."""
    sentinel = array(lit(REVIEW_SENTINEL))
    return _terms_by_review(reviews, profile, sentinel, profile.repeats_in_scoring)


def _terms_by_review(
    reviews: DataFrame, profile: Profile, sentinel: Column, keep_duplicates: bool
) -> DataFrame:
    if profile.word_pairs:
        reviews = reviews.withColumn("_words", text.words("text", profile.stopwords))
        terms = concat("_words", text.word_pairs("_words"))
    else:
        terms = text.tokens("text")
    return _explode_terms(
        reviews,
        concat(terms if keep_duplicates else array_distinct(terms), sentinel),
        profile,
    )


def _terms_by_fragment(
    weighted_df: DataFrame, profile: Profile, sentinel: Column
) -> DataFrame:
    """Pre-aggregate space-delimited fragments, then tokenize each distinct fragment once.

    Tokens never span a space, so the counts are unchanged. Case folding and regex matching, which
    dominate the cost, then scale with vocabulary size instead of corpus size.
    """
    fragments = concat(expr("split(coalesce(text, ''), ' ')"), sentinel)
    fragment_counts = sum_by_keys(
        weighted_df.withColumn("text", explode(fragments)), keys=["text"]
    )
    is_sentinel = expr(f"text = {sql.string(REVIEW_SENTINEL)}")
    terms = when(is_sentinel, array("text")).otherwise(text.tokens("text"))
    return _explode_terms(fragment_counts, terms, profile)


def _explode_terms(df: DataFrame, terms: Column, profile: Profile) -> DataFrame:
    terms_df = (
        df.withColumn("word", explode(terms))
        .drop("text", "_words")
        .filter(isnotnull("word") & text.is_word("word", profile.stopwords))
    )
    if profile.buckets is None:
        return terms_df
    bucket_expr = f"CAST(pmod(xxhash64(word), {profile.buckets}) AS STRING)"
    return terms_df.withColumn("word", expr(f"IF({IS_SENTINEL}, word, {bucket_expr})"))
