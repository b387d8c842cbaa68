"""Naive Bayes classifier: estimate probabilities from word counts and predict review classes.

    class score = ln(class prior) + sum of ln(likelihood) over the review's words
    likelihood  = (occurrences in the class + 1) / (total words in the class + vocabulary size)

Unlike standard Laplace smoothing, a word unseen in a class gets the profile's fixed
``unseen_probability`` for that class, whether or not it occurs in another class.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from starsift.functions import sql, text
from starsift.operators.counting import (
    IS_SENTINEL,
    class_counters,
    count_columns,
    count_words,
    filter_labelled,
    explode_scored_terms,
)
from starsift.operators.lookup import get_broadcast_limit, look_up, estimate_row_bytes
from starsift.operators.profiles import TIE_TOLERANCE, Profile
from starsift.operators.totals import sum_by_keys
from starsift.operators.weights import WordWeights
from starsift.sources.scratch import materialize


def score_columns(profile: Profile) -> list[str]:
    """Return the score column name for each class."""
    return [f"log_posterior_score_{label}" for label in profile.classes]


def predicted_class(profile: Profile) -> Column:
    """Return the highest-scoring class, using the profile's tie-breaking rule."""
    max_score = f"greatest({', '.join(score_columns(profile))})"
    ordered = sorted(
        zip(profile.classes, score_columns(profile)), reverse=profile.ties_to_highest
    )
    cases = (
        f"WHEN {score} >= {max_score} - {TIE_TOLERANCE} THEN {label}"
        for label, score in ordered
    )
    return expr(f"CASE {' '.join(cases)} END")


@dataclass(frozen=True)
class Model:
    """A trained classifier, or one classifier per ``by`` group.

    Attributes:
        profile: The configuration used for training.
        table: A count table with a probability ``p_<label>`` for each positive count: the
            likelihood on word rows and the prior on the sentinel row.
        size: Estimated broadcast size of the weights, in bytes.
        by: The grouping columns, if any.
    """

    profile: Profile
    table: DataFrame
    size: int
    by: tuple[str, ...] = ()

    def priors(self) -> DataFrame:
        """Return each class's share of training reviews as ``score, reviews, prob_of_score``."""
        sentinel_rows = self._by_class().filter(IS_SENTINEL)
        return sentinel_rows.select(*self.by, "score", "n", "p").withColumnsRenamed(
            {"n": "reviews", "p": "prob_of_score"}
        )

    def word_likelihoods(self) -> DataFrame:
        """Return ``score, word, word_count, p_word_given_score`` for each word seen in a class."""
        word_rows = self._by_class().filter(f"NOT {IS_SENTINEL}")
        return word_rows.select(*self.by, "score", "word", "n", "p").withColumnsRenamed(
            {"n": "word_count", "p": "p_word_given_score"}
        )

    def class_word_totals(self) -> DataFrame:
        """Return ``score, total_word_count`` for each class that has words."""
        return class_word_totals(self.table, self.profile, self.by)

    def vocabulary_size(self) -> DataFrame:
        """Return the number of distinct training words as ``v``."""
        return vocabulary_size(self.table, self.profile, self.by)

    def score(
        self, reviews: DataFrame, keep: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        """Compute the class scores and ``scored_words`` count for each review's ``text``.

        The result includes the ``by`` and ``keep`` columns, which together must form a unique key.
        Reviews without a complete model are dropped.
        """
        key_columns = list(dict.fromkeys([*self.by, *keep]))
        terms = explode_scored_terms(reviews.select(*key_columns, "text"), self.profile)
        scores = self.weights.sum_over(terms).filter(
            "IF(marks > 1, raise_error('several reviews share one key'), marks = 1)"
        )
        if not self.profile.keep_wordless:
            scores = scores.filter("terms > 1")
        scored_words = expr("terms - 1").alias("scored_words")
        return scores.select(*key_columns, scored_words, *score_columns(self.profile))

    def predict(
        self, reviews: DataFrame, keep: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        """Add ``predicted_score`` to the output of ``score``. Labels are not required."""
        return self.score(reviews, keep).withColumn(
            "predicted_score", predicted_class(self.profile)
        )

    def predict_labelled(
        self, reviews: DataFrame, keep: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        """Predict reviews labelled with a known class, keeping the label as ``actual_score``."""
        labelled = filter_labelled(reviews, self.profile).withColumnRenamed(
            "label", "actual_score"
        )
        return self.predict(labelled, [*keep, "actual_score"])

    @cached_property
    def stamp(self) -> str:
        """A fingerprint of the profile and all counts, stable across saving and loading."""
        counts = (col(name).cast("bigint") for name in count_columns(self.profile))
        digest = self.table.agg(bit_xor(xxhash64(*self.by, "word", *counts))).first()[0]
        return hashlib.sha256(repr((self.profile, digest)).encode()).hexdigest()[:16]

    @cached_property
    def weights(self) -> WordWeights:
        """Log probabilities per word. ``marks`` sums to 1 for a review with a complete model."""
        count_cols = count_columns(self.profile)
        unseen_log_prob = math.log(self.profile.unseen_probability)
        coverage_fn = "least" if self.profile.require_every_class else "greatest"
        fallback_sql = (
            f"IF({IS_SENTINEL}, double('-inf'), {sql.numeric_literal(unseen_log_prob)})"
        )
        log_prob_exprs = (
            f"coalesce(ln(p_{label}), {fallback_sql}) AS {name}"
            for label, name in zip(self.profile.classes, score_columns(self.profile))
        )
        table = self.table.selectExpr(
            *map(sql.identifier, self.by),
            "word",
            f"{' + '.join(count_cols)} AS uses",
            f"int({IS_SENTINEL} AND {coverage_fn}({', '.join(count_cols)}) > 0) AS marks",
            *log_prob_exprs,
        )
        defaults = {
            "marks": 0,
            **dict.fromkeys(score_columns(self.profile), unseen_log_prob),
        }
        return WordWeights(table, defaults, self.size, self.by)

    def _by_class(self) -> DataFrame:
        structs = (
            f"struct({c} AS score, n_{c} AS n, p_{c} AS p)"
            for c in self.profile.classes
        )
        class_rows = expr(f"inline(array({', '.join(structs)}))")
        return self.table.select(*self.by, "word", class_rows).filter("n > 0")


def train(reviews: DataFrame, profile: Profile, by: Sequence[str] = ()) -> Model:
    """Train on ``label`` and ``text`` in one pass. With ``by``, train one model per group.

    Grouping columns are just extra aggregation keys, so large groups do not cause partition skew.
    """
    return fit(materialize(count_words(reviews, profile, by)), profile, by)


def train_profiles(reviews: DataFrame, profiles: Sequence[Profile]) -> list[Model]:
    """Train several profiles in one pass. They may differ in stopwords and scoring options."""
    counting_configs = {
        (profile.classes, profile.repeats_in_training) for profile in profiles
    }
    if len(counting_configs) > 1 or any(p.word_pairs or p.buckets for p in profiles):
        raise ValueError(
            "only profiles that count the same single words can share a pass"
        )
    counters: dict[str, Column] = {}
    for index, profile in enumerate(profiles):
        included = (
            1 if profile.keep_wordless else text.has_word("text", profile.stopwords)
        )
        counters |= class_counters(
            profile, lit(included).cast("int"), prefix=f"n{index}"
        )
    unfiltered_profile = replace(profiles[0], stopwords=(), keep_wordless=True)
    shared_counts = materialize(
        count_words(reviews, unfiltered_profile, counters=counters)
    )

    models = []
    for index, profile in enumerate(profiles):
        aliases = (f"n{index}_{label} AS n_{label}" for label in profile.classes)
        counts = shared_counts.filter(
            text.is_word("word", profile.stopwords)
        ).selectExpr("word", *aliases)
        models.append(fit(counts, profile))
    return models


def fit(counts: DataFrame, profile: Profile, by: Sequence[str] = ()) -> Model:
    """Fit a model to a count table. Materialize ``counts`` first, as it is read several times."""
    size_expr = coalesce(
        F.sum(estimate_row_bytes(counts, further_columns=1)), lit(0)
    ).alias("_bytes")
    if not by:
        totals = counts.agg(size_expr, *count_totals(profile)).first().asDict()
        table = counts.selectExpr(
            "*", *(f"{n or 0}L AS {name}" for name, n in totals.items())
        )
        return Model(profile, with_probabilities(table, profile), totals["_bytes"])

    group_totals = materialize(
        counts.groupBy(*by).agg(size_expr, *count_totals(profile))
    )
    sizes = group_totals.agg(F.sum("_bytes"), F.sum(estimate_row_bytes(group_totals)))
    model_bytes, totals_bytes = (size or 0 for size in sizes.first())
    table = with_probabilities(
        look_up(counts, group_totals, by=by, size=totals_bytes), profile, by
    )
    if totals_bytes > get_broadcast_limit(counts.sparkSession):
        # Materialize to avoid repeating the shuffle join on every use of the model.
        table = materialize(table)
    return Model(profile, table, model_bytes, tuple(by))


def fit_merged_counts(*count_tables: DataFrame, profile: Profile) -> Model:
    """Fit a single model to the sum of several count tables, ignoring any grouping columns."""
    counts = (table.select("word", *count_columns(profile)) for table in count_tables)
    return fit(materialize(sum_by_keys(*counts, keys=["word"])), profile)


def with_probabilities(
    counts: DataFrame, profile: Profile, by: Sequence[str] = ()
) -> DataFrame:
    """Build a model table from counts that include ``reviews``, ``v`` and ``words_<label>``."""
    probabilities = (
        f"CASE WHEN n_{c} <= 0 THEN NULL WHEN {IS_SENTINEL} THEN n_{c} / reviews"
        f" ELSE (n_{c} + 1) / (words_{c} + v) END AS p_{c}"
        for c in profile.classes
    )
    passthrough_columns = map(sql.identifier, [*by, "word", *count_columns(profile)])
    return counts.selectExpr(*passthrough_columns, *probabilities)


def class_word_totals(
    counts: DataFrame, profile: Profile, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``score, total_word_count`` for each class that has words in a count table."""
    structs = (
        f"struct({c} AS score, words_{c} AS total_word_count)" for c in profile.classes
    )
    totals = counts.groupBy(*by).agg(*count_totals(profile))
    class_totals = totals.select(*by, expr(f"inline(array({', '.join(structs)}))"))
    return class_totals.filter("total_word_count > 0")


def vocabulary_size(
    counts: DataFrame, profile: Profile, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact number of distinct words in a count table as ``v``."""
    return counts.groupBy(*by).agg(*count_totals(profile)).select(*by, "v")


def class_priors(reviews: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Compute ``profile, score, reviews, prob_of_score`` from reviews without counting words."""
    counts, structs = [], []
    for index, profile in enumerate(profiles):
        included = (
            lit(True)
            if profile.keep_wordless
            else text.has_word("text", profile.stopwords)
        )
        aliases = {label: f"reviews_{index}_{label}" for label in profile.classes}
        for label, name in aliases.items():
            counts.append(count_if((col("label") == label) & included).alias(name))
            structs.append(
                struct(
                    lit(profile.name).alias("profile"),
                    lit(label).alias("score"),
                    col(name).alias("reviews"),
                    try_divide(name, expr(" + ".join(aliases.values()))).alias(
                        "prob_of_score"
                    ),
                )
            )
    return reviews.agg(*counts).select(inline(array(*structs))).filter("reviews > 0")


def words_per_class(reviews: DataFrame, profile: Profile) -> DataFrame:
    """Compute ``score, total_word_count`` from reviews without shuffling individual words."""
    word_count = F.sum(F.size(text.words("text", profile.stopwords))).alias(
        "total_word_count"
    )
    totals = (
        filter_labelled(reviews, profile)
        .groupBy(col("label").alias("score"))
        .agg(word_count)
    )
    return totals.filter("total_word_count > 0")


def count_totals(profile: Profile) -> list[Column]:
    """Build the ``reviews``, ``v`` and ``words_<label>`` aggregates for a count table."""
    total_count = " + ".join(count_columns(profile))
    return [
        expr(f"sum(IF({IS_SENTINEL}, {total_count}, 0)) AS reviews"),
        expr(f"count_if(NOT {IS_SENTINEL} AND {total_count} > 0) AS v"),
        *(
            expr(f"sum(IF({IS_SENTINEL}, 0, n_{c})) AS words_{c}")
            for c in profile.classes
        ),
    ]
