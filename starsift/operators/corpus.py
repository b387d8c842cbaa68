"""Review preprocessing, tokenization and corpus statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
)

from starsift.functions import text
from starsift.functions.text import STOPWORDS
from starsift.operators.counting import filter_labelled
from starsift.operators.lookup import look_up
from starsift.operators.profiles import PRESENCE, Profile
from starsift.operators.ranking import number_rows, with_running_totals

MODES = ("train", "test")


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Add a 1-based ``review_id`` column unless it already exists.

    If present, ``source_file`` and ``source_row`` are used to derive deterministic IDs without
    copying any text. Otherwise, the rows are numbered consecutively and materialized.
    """
    if "review_id" in reviews.columns:
        return reviews
    if "source_row" not in reviews.columns:
        return number_rows(reviews, "review_id")
    file_spans = reviews.groupBy("source_file").agg(expr("max(source_row) + 1 AS span"))
    file_offsets = with_running_totals(
        file_spans, col("source_file"), ["span"]
    ).selectExpr("source_file", "span_so_far - span + 1 AS first_id")
    joined_df = look_up(reviews, file_offsets, ["source_file"])
    return joined_df.withColumn("review_id", expr("first_id + source_row")).drop(
        "first_id"
    )


def prepare_reviews(reviews: DataFrame, profile: Profile = PRESENCE) -> DataFrame:
    """Return ``review_id, label, text`` for reviews in the profile's classes."""
    return with_review_ids(filter_labelled(reviews, profile)).select(
        "review_id", "label", "text"
    )


def prepare_tagged(tagged_df: DataFrame, profile: Profile = PRESENCE) -> DataFrame:
    """Assign review IDs to tagged train and test rows, starting at 1 for each ``data_mode``."""
    reviews = tagged_df.select("data_mode", "label", col("review").alias("text"))
    splits = (
        prepare_reviews(reviews.filter(col("data_mode") == mode), profile).select(
            lit(mode).alias("data_mode"),
            "review_id",
            col("text").alias("review_text"),
            col("label").alias("score"),
        )
        for mode in MODES
    )
    return reduce(DataFrame.unionByName, splits)


def tag_reviews(
    reviews: DataFrame, mode: str, profile: Profile = PRESENCE
) -> DataFrame:
    """Return ``data_mode, label, review`` for reviews in the profile's classes."""
    return filter_labelled(reviews, profile).select(
        lit(mode).alias("data_mode"), "label", col("text").alias("review")
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, tagging each row with its ``data_mode``."""
    splits = (
        df.withColumn("data_mode", lit(mode))
        for mode, df in zip(MODES, (train_df, test_df))
    )
    return reduce(DataFrame.unionByName, splits)


def tokenize(reviews: DataFrame, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    """Tokenize ``text`` into a ``words`` column, preserving order and duplicates."""
    return reviews.withColumn("words", text.words("text", stopwords))


def explode_words(
    reviews: DataFrame, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Return one ``review_id, word, score`` row per word occurrence."""
    word = explode(text.tokens("text")).alias("word")
    occurrences = reviews.select("review_id", word, col("label").alias("score"))
    return occurrences.filter(text.is_word("word", stopwords))


def bag_of_words(reviews: DataFrame, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    """Return the sparse document-term matrix as ``review_id, word, word_count, score``."""
    word_counts = count_words_per_review(
        reviews.select("review_id", "label", "text"), stopwords
    )
    return word_counts.select(
        "review_id", "word", "word_count", col("label").alias("score")
    )


def count_words_per_review(
    reviews: DataFrame, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Explode ``text`` into one row per distinct ``word`` with its ``word_count``.

    Sorting a review's tokens makes duplicates adjacent, so the counts can be computed as run
    lengths without a shuffle.
    """
    passthrough_cols = [name for name in reviews.columns if name != "text"]
    run_boundaries = "filter(sequence(0, size(_sorted)), i -> NOT get(_sorted, i) <=> get(_sorted, i - 1))"
    return (
        reviews.withColumn("_sorted", sort_array(text.tokens("text")))
        .withColumn("_edges", expr(run_boundaries))
        .select("*", posexplode_outer("_edges").alias("_run", "_start"))
        .select(
            *passthrough_cols,
            expr("get(_sorted, _start)").alias("word"),
            expr("bigint(get(_edges, _run + 1) - _start)").alias("word_count"),
        )
        .filter(isnotnull("word") & text.is_word("word", stopwords))
    )


def profile_corpus(
    reviews: DataFrame, by: Sequence[str], stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Compute size, missing-text and exact vocabulary statistics per group in a single pass."""
    # Count each review once: on its first word, or on the null row emitted if it has no words.
    occurrences = tokenize(reviews, stopwords).select(
        *by,
        isnull("text").alias("is_null"),
        size("words").alias("length"),
        posexplode_outer("words").alias("position", "word"),
    )
    word_stats = occurrences.groupBy(*by, "word").agg(
        expr("count_if(coalesce(position, 0) = 0)").alias("reviews"),
        count_if("is_null").alias("null_texts"),
        count("word").alias("occurrences"),
        F.max("length").alias("length"),
    )
    return word_stats.groupBy(*by).agg(
        F.sum("reviews").alias("reviews"),
        F.sum("null_texts").alias("null_texts"),
        expr("sum(IF(word IS NULL, reviews, 0))").alias("wordless_reviews"),
        F.sum("occurrences").alias("word_occurrences"),
        count("word").alias("distinct_words"),
        F.max("length").cast("bigint").alias("max_words"),
    )
