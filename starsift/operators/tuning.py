"""Tuning experiments. Each counts the training text once and scores the test text once.

Input reviews must have ``review_id``, ``label`` and ``text`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from starsift.functions import sql
from starsift.functions.text import STOPWORDS
from starsift.operators.counting import (
    IS_SENTINEL,
    class_counters,
    count_columns,
    count_words,
    filter_labelled,
)
from starsift.operators.profiles import FREQUENCY, PRESENCE, Profile
from starsift.operators.ranking import number_rows
from starsift.operators.variants import Variant, VariantSet
from starsift.sources.scratch import materialize

# The frequency profile with the standard stopword list.
TEXTBOOK = replace(FREQUENCY, name="textbook", stopwords=STOPWORDS)


def unseen_floor_sweep(
    train: DataFrame,
    test: DataFrame,
    exponents: Sequence[int] = (0, -4, -6, -8, -10, -12),
    profile: Profile = PRESENCE,
) -> DataFrame:
    """Report accuracy with a likelihood of ``10 ** floor_exponent`` for words unseen in a class."""
    variants = [
        Variant(exponent, count_columns(profile), 10.0**exponent)
        for exponent in exponents
    ]
    counts = materialize(count_words(train, profile))
    return VariantSet(counts, profile, variants).report(test, "floor_exponent")


def smoothing_sweep(
    train: DataFrame,
    test: DataFrame,
    alphas: Sequence[float] = (0.01, 0.1, 0.5, 1, 2, 10),
    profile: Profile = TEXTBOOK,
) -> DataFrame:
    """Report accuracy with additive smoothing, adding ``alpha`` to all counts including zeros."""
    variants = [
        Variant(
            float(alpha), count_columns(profile), unseen_probability=None, alpha=alpha
        )
        for alpha in alphas
    ]
    counts = materialize(count_words(train, profile))
    return VariantSet(counts, profile, variants).report(test, "alpha")


def vocabulary_pruning(
    train: DataFrame,
    test: DataFrame,
    min_counts: Sequence[int] = (1, 2, 5, 20, 100),
    profile: Profile = FREQUENCY,
) -> DataFrame:
    """Report vocabulary size and accuracy using only words seen at least ``min_count`` times."""
    columns = count_columns(profile)
    variants = [
        Variant(
            min_count,
            columns,
            profile.unseen_probability,
            f"{' + '.join(columns)} >= {min_count}",
        )
        for min_count in min_counts
    ]
    counts = materialize(count_words(train, profile))
    return VariantSet(counts, profile, variants).report(
        test, "min_count", ["vocabulary_size"]
    )


def stopword_ablation(
    train: DataFrame, test: DataFrame, profile: Profile = TEXTBOOK
) -> DataFrame:
    """Report accuracy for three stop lists: none, the profile's, and as many most-frequent words."""
    unfiltered = replace(profile, stopwords=())
    counts = materialize(count_words(train, unfiltered))
    columns = count_columns(profile)
    ranked = counts.filter(f"NOT {IS_SENTINEL}").orderBy(
        expr(" + ".join(columns)).desc(), "word"
    )
    top_words = [row.word for row in ranked.take(len(profile.stopwords))]
    variants = [
        Variant(name, columns, profile.unseen_probability, sql.not_in("word", words))
        for name, words in {
            "none": (),
            "standard": profile.stopwords,
            "frequent": top_words,
        }.items()
    ]
    return VariantSet(counts, unfiltered, variants).report(
        test, "stop_list", ["vocabulary_size"]
    )


def cross_validation(
    reviews: DataFrame, num_folds: int = 5, profile: Profile = FREQUENCY
) -> DataFrame:
    """Report accuracy on each held-out fold, assigning folds by ``review_id`` mod ``num_folds``."""
    fold_sql = f"pmod(review_id, {num_folds})"
    variants = [
        Variant(
            fold,
            _sum_slices_sql(
                profile, [other for other in range(num_folds) if other != fold]
            ),
            profile.unseen_probability,
            judged_on=f"{fold_sql} = {fold}",
        )
        for fold in range(num_folds)
    ]
    counts = _count_words_by_slice(reviews, profile, expr(fold_sql), num_folds)
    return VariantSet(counts, profile, variants).report(
        reviews, "fold", ["training_reviews"]
    )


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    percents: Sequence[int] = (5, 10, 25, 50, 100),
    profile: Profile = FREQUENCY,
) -> DataFrame:
    """Report accuracy when training on the first ``train_percent`` of reviews by ``review_id``."""
    percents = sorted(percents)
    ids = number_rows(
        filter_labelled(train, profile).select("review_id"), "place", ["review_id"]
    )
    total = ids.count()
    sizes = [-(-total * percent // 100) for percent in percents]
    cutoff_ids = dict(
        ids.filter(col("place").isin(sizes)).select("place", "review_id").collect()
    )

    # Assign each review to the slice of the smallest training set that includes it.
    exceeds_cutoff = (
        f"int(review_id > {cutoff_ids[size]})" if size else "1" for size in sizes
    )
    counts = _count_words_by_slice(
        train, profile, expr(" + ".join(exceeds_cutoff)), len(percents)
    )
    variants = [
        Variant(
            percent,
            _sum_slices_sql(profile, range(index + 1)),
            profile.unseen_probability,
        )
        for index, percent in enumerate(percents)
    ]
    return VariantSet(counts, profile, variants).report(
        test, "train_percent", ["training_reviews"]
    )


def retrain_comparison(
    train: DataFrame,
    new_reviews: DataFrame,
    test: DataFrame,
    profile: Profile = FREQUENCY,
) -> DataFrame:
    """Count test reviews by label and prediction before and after adding ``new_reviews``."""
    combined = train.selectExpr("label", "text", "0 AS age").unionByName(
        new_reviews.selectExpr("label", "text", "1 AS age")
    )
    variants = [
        Variant(name, _sum_slices_sql(profile, slice_ids), profile.unseen_probability)
        for name, slice_ids in (("old", [0]), ("new", [0, 1]))
    ]
    models = VariantSet(
        _count_words_by_slice(combined, profile, col("age"), 2), profile, variants
    )
    predictions = models.predict(test).selectExpr(
        "label AS actual_score",
        "predicted_0 AS old_prediction",
        "predicted_1 AS new_prediction",
    )
    return (
        predictions.dropna()
        .groupBy(*predictions.columns)
        .agg(count("*").alias("reviews"))
    )


def _count_words_by_slice(
    reviews: DataFrame, profile: Profile, slice_id: Column, num_slices: int
) -> DataFrame:
    """Materialize a count table with an ``s<slice>_<label>`` column per ``slice_id`` and class."""
    counters: dict[str, Column] = {}
    for index in range(num_slices):
        counters |= class_counters(
            profile, (slice_id == index).cast("int"), prefix=f"s{index}"
        )
    return materialize(count_words(reviews, profile, counters=counters))


def _sum_slices_sql(profile: Profile, slice_ids: Sequence[int]) -> list[str]:
    return [
        " + ".join(f"s{index}_{label}" for index in slice_ids)
        for label in profile.classes
    ]
