"""Quality filters based on repetition counts and divergence from per-language references.

Each document's character-class and common-word histograms are compared with a language's reference
by Jensen-Shannon distance. References are fitted on trusted texts only: fitting them on the corpus
being evaluated would let a large enough volume of low-quality text skew the baseline and pass.

Only built-in expressions are used. Evaluation needs no shuffle when the references are few enough
to inline in the query plan; otherwise they are joined as a table. Spark interprets expressions
inside lambdas, so the expensive steps, splitting and sorting, are separate columns that get codegen.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    ifnull,
    inline_outer,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from starsift.llm.expressions import bind_once, split_at_whitespace
from starsift.llm.frames import store
from starsift.operators.ranking import top_n_per_group, with_row_ids
from starsift.sources.scratch import materialize

# Character classes other than whitespace, non-uppercase letters and the catch-all class.
CHARACTER_CLASSES = (r"[#*$%&|<>]", r"\p{Lu}", r"\p{N}", r"[.,;:'\"()\-]")
_LETTERS_AND_WHITESPACE = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\x20\x09-\x0D]+"

# Base rule thresholds, and the window size in words used to detect repetition.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Maximum number of references to collect and inline in the query plan. Does not affect results.
MOST_INLINED = 200

# To limit the influence of one mislabelled text, its weight is capped at FULL_WEIGHT_CHARS
# characters, and a reference with fewer than QUORUM texts applies only to its own language tag.
FULL_WEIGHT_CHARS = 10_000
QUORUM = 3

# Weight of a text within the length cap. Integer weights keep sums independent of row order.
_FULL_WEIGHT = 2**16

_REFERENCES_SCHEMA = (
    "array<struct<lang: string, n_texts: bigint, class_shares: array<double>, "
    "words: array<string>, word_shares: array<double>>>"
)


class LanguageReference(NamedTuple):
    """A language's reference histograms. ``word_shares`` ends with the share of all other words."""

    lang: str
    n_texts: int
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


# A sequence of references, or a DataFrame with the same fields and one row per language.
References = Sequence[LanguageReference] | DataFrame


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds on a document's distance from a reference, from 0 (identical) to 1 (disjoint).

    Histograms with fewer than ``min_chars`` characters or ``min_words`` words are not checked.
    Otherwise, each threshold is widened by ``noise_margin`` times the divergence expected from
    sampling noise at that sample size. A text with no common words has a word distance of about
    0.35 from its language.
    """

    max_char_distance: float = 0.3
    max_word_distance: float = 0.2
    min_chars: int = 200
    min_words: int = 80
    noise_margin: float = 1.5


def fit_references(
    trusted_df: DataFrame, n_common_words: int = 24, min_words: int = 2000
) -> References:
    """Aggregate the rows of ``trusted_df`` (``text``, ``lang``) into per-language histograms.

    Every language with at least one word gets a reference. Rows with a null ``lang`` are ignored,
    and duplicate rows count each time. Returns a list for up to ``MOST_INLINED`` references, and a
    materialized DataFrame otherwise. Common words are the most frequent alphabetic words, without
    normalization and with ties broken by byte order. A language with fewer than ``min_words`` words
    has too little data to identify them, so its list is empty.
    """
    weight = ceil(_FULL_WEIGHT / greatest(length("text") / FULL_WEIGHT_CHARS, lit(1)))
    texts_df = trusted_df.select(
        col("lang").cast("string"), "text", weight.alias("weight")
    ).dropna()
    # Classify each distinct token only once. A null sentinel ends each text, so whitespace can be
    # counted as the number of tokens minus the number of texts.
    tokens = explode(array_append(split_at_whitespace(col("text")), lit(None)))
    token_counts_df = materialize(
        texts_df.withColumn("text", tokens)
        .groupBy("lang", "text")
        .agg(F.sum("weight").alias("count"), count_if(isnull("text")).alias("n_texts"))
    )
    class_sums = [
        F.sum(col("classes")[i] * col("count"))
        for i in range(len(CHARACTER_CLASSES) + 2)
    ]
    totals_df = (
        _with_words_and_classes(token_counts_df)
        .groupBy("lang")
        .agg(
            array(*class_sums, expr("sum(if(text IS NULL, -count, count))")).alias(
                "classes"
            ),
            expr("sum(if(text != '', count, 0))").alias("n_words"),
            F.sum("n_texts").alias("n_texts"),
        )
        .filter("n_words > 0")
    )
    word_counts_df = token_counts_df.withColumnRenamed("text", "word").filter(
        col("word").rlike(r"\A\p{L}+\z")
    )
    common_words_df = top_n_per_group(
        word_counts_df, ["lang"], [desc("count"), "word"], n_common_words, "rank"
    )
    ranked_words = sort_array(collect_list(struct("rank", "word", "count"))).alias(
        "top"
    )
    n_words = col("n_words")
    top_words = ifnull(when(n_words >= min_words * _FULL_WEIGHT, col("top")), array())
    references_df = materialize(
        totals_df.join(
            common_words_df.groupBy("lang").agg(ranked_words), "lang", "left"
        ).select(
            "lang",
            "n_texts",
            _normalize_counts(col("classes")).alias("class_shares"),
            top_words["word"].alias("words"),
            _normalize_counts(_append_remainder(top_words["count"], n_words)).alias(
                "word_shares"
            ),
        )
    )
    if references_df.count() > MOST_INLINED:
        return references_df
    return sorted(LanguageReference(*row) for row in references_df.collect())


def evaluate_quality(
    docs_df: DataFrame,
    references: References,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Compute quality metrics and flags for each row (``doc_id``, ``text``, ``lang``).

    A document fails the base rules if it has fewer than 50 words, or if over half of its words are
    in repeated trigrams. It is ``divergent`` if it is too far from both its tagged language and its
    most likely language, so a wrong or null ``lang`` alone never rejects it. The most likely
    language is the one whose common words it uses most, among those with at least ``QUORUM`` texts.
    Ties go to the language with more trusted texts, then to the name that sorts last.
    ``reference_lang`` and the distances refer to the tagged language if it fits, and otherwise to
    the closer of the two.

    If the tagged language has no known common words, only the character-class distance can mark the
    document as ``divergent``.

    Null text is treated as empty and fails. Each row is evaluated independently on its full text,
    so null ids and duplicate rows pass through, and no row affects another's result. Other columns
    are ignored. If no reference applies, the distances are null and only the base rules are used.
    Empty input gives an empty result.
    """
    return (
        _with_quality_metrics(docs_df, struct("doc_id"), references, rules)
        .select("row.*", "*")
        .drop("row")
    )


def filter_quality(
    docs_df: DataFrame,
    references: References,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all input columns unchanged."""
    return (
        _with_quality_metrics(docs_df, struct("*"), references, rules)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_metrics(
    docs_df: DataFrame, row: Column, references: References, rules: DivergenceRules
) -> DataFrame:
    text, lang, words, classes = map(col, ("text", "lang", "words", "classes"))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": length(text) - element_at(classes, -1),
        "n_symbols": classes[0],
        "n_dup_lines": bind_once(
            lines, lambda x: F.size(x) - F.size(array_distinct(x))
        ),
        "n_repeat_words": _count_repeated_words(words, col("window_order")),
    }
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    divergent = ifnull("fit.divergent", lit(False))
    texts_df = docs_df.select(
        row.alias("row"), lang.cast("string"), ifnull(text, lit("")).alias("text")
    )
    if isinstance(references, DataFrame):
        texts_df = _with_joined_fit(texts_df, references, rules)
        fit = col("fit")
    else:
        fit = _best_fit(lang, words, classes, references, rules).alias("fit")
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()), fit
    )
    texts_df = _with_words_and_classes(texts_df).withColumn(
        "window_order", _window_order(words)
    )
    # The generator stops Spark from recomputing the metrics for each filter that uses them.
    metrics_df = texts_df.select("row", inline_outer(array(metrics)))
    return metrics_df.select(
        *metrics_df.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & ~divergent).alias("kept"),
        divergent.alias("divergent"),
        "fit.reference_lang",
        "fit.char_distance",
        "fit.word_distance",
    )


def _with_words_and_classes(texts_df: DataFrame) -> DataFrame:
    """Add the ``words`` and the character-class counts (``classes``) of each ``text``.

    Counts are ordered as ``CHARACTER_CLASSES``, unclassified, non-uppercase letters, whitespace.
    """
    text = col("text")
    special_chars = col("marks")
    # Strip most characters with the cheapest regex first, so the others scan only the remainder.
    stripped_text = regexp_replace(
        regexp_replace(text, "[a-z ]+", ""), _LETTERS_AND_WHITESPACE, ""
    )
    class_counts = [
        length(special_chars) - length(regexp_replace(special_chars, f"{pattern}+", ""))
        for pattern in CHARACTER_CLASSES
    ]
    n_other = length(
        regexp_replace(special_chars, f"[{''.join(CHARACTER_CLASSES)}]+", "")
    )
    n_spaces = F.size("parts") - 1
    return texts_df.withColumns(
        {"parts": split_at_whitespace(text), "marks": stripped_text}
    ).select(
        *texts_df.columns,
        array_remove("parts", "").alias("words"),
        array(
            *class_counts,
            n_other,
            length(text) - length(special_chars) - n_spaces,
            n_spaces,
        ).alias("classes"),
    )


def _window_order(words: Column) -> Column:
    """Return window end indices, sorted so equal windows are adjacent; null if there are none."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    shifted = [F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)]
    end_indices = sequence(lit(REPEAT_WINDOW - 1), F.size(words) - 1).alias("last")
    return when(n_windows > 0, sort_array(arrays_zip(*shifted, end_indices))["last"])


def _count_repeated_words(words: Column, order: Column) -> Column:
    """Count the words covered by a window that equals an adjacent window in ``order``."""
    n_pairs = F.size(order) - 1
    offsets = range(REPEAT_WINDOW)

    def is_duplicate(pair: Column) -> Column:
        return reduce(
            and_,
            (
                words[pair.one - offset] == words[pair.other - offset]
                for offset in offsets
            ),
        )

    def get_word_indices(pair: Column) -> Column:
        return array(
            *(end - offset for end in (pair.one, pair.other) for offset in offsets)
        )

    adjacent = F.slice(order, 1, n_pairs).alias("one"), F.slice(
        order, 2, n_pairs
    ).alias("other")
    repeated_indices = flatten(
        transform(F.filter(arrays_zip(*adjacent), is_duplicate), get_word_indices)
    )
    return when(order.isNull(), 0).otherwise(F.size(array_distinct(repeated_indices)))


def _best_fit(
    lang: Column,
    words: Column,
    classes: Column,
    references: Sequence[LanguageReference],
    rules: DivergenceRules,
) -> Column:
    """Run ``_evaluate_fit`` on the tagged language, also trying the most likely one if it fails."""
    inlined_references = from_json(
        lit(json.dumps([ref._asdict() for ref in references])), _REFERENCES_SCHEMA
    )
    vocabulary = sorted({word for ref in references for word in ref.words})

    def select_fit(common_words: Column) -> Column:
        def evaluate_reference(ref: Column, has_tagged_ref: Column) -> Column:
            return bind_once(
                ref,
                lambda x: _evaluate_fit(
                    x, words, common_words, classes, has_tagged_ref, rules
                ),
            )

        def score_candidate(ref: Column) -> Column:
            n_matches = F.size(
                F.filter(common_words, lambda word: array_contains(ref.words, word))
            )
            return struct(n_matches, _precedence(ref), ref.alias("entry"))

        def apply_fallback(tagged_fit: Column) -> Column:
            candidates = transform(
                F.filter(inlined_references, lambda ref: ref.n_texts >= QUORUM),
                score_candidate,
            )
            fallback_fit = evaluate_reference(
                array_max(candidates).entry, tagged_fit.isNotNull()
            )
            return when(~tagged_fit.divergent, tagged_fit).otherwise(
                least(tagged_fit, fallback_fit)
            )

        tagged_ref = get(F.filter(inlined_references, lambda ref: ref.lang == lang), 0)
        return bind_once(evaluate_reference(tagged_ref, lit(True)), apply_fallback)

    return bind_once(F.filter(words, lambda word: word.isin(vocabulary)), select_fit)


def _with_joined_fit(
    texts_df: DataFrame, references_df: DataFrame, rules: DivergenceRules
) -> DataFrame:
    """Add a ``fit`` column equal to ``_best_fit``, using joins for any number of references."""
    ref, words, classes = map(col, ("entry", "words", "classes"))
    lookup_table = references_df.select(
        "lang", struct(*LanguageReference._fields).alias("entry")
    )
    lookup_table = store(lookup_table, octet_length(to_json(ref)))

    def with_fit(df: DataFrame, has_tagged_ref: Column) -> DataFrame:
        joined_df = _with_words_and_classes(lookup_table.joined_to(df, "lang"))
        fit = _evaluate_fit(ref, words, words, classes, has_tagged_ref, rules)
        return joined_df.select(*df.columns, fit.alias("fit"))

    tagged_fit_df = with_row_ids(with_fit(texts_df, lit(True)), "number")
    is_accepted = col("fit.divergent").eqNullSafe(False)
    retagged_df = _with_likeliest_lang(
        tagged_fit_df.filter(~is_accepted), lookup_table.rows
    )
    fallback_fit_df = with_fit(
        retagged_df.withColumnRenamed("fit", "own"), isnotnull("own")
    )
    fallback_fit_df = fallback_fit_df.withColumn("fit", least("own", "fit")).drop("own")
    return tagged_fit_df.filter(is_accepted).unionByName(fallback_fit_df).drop("number")


def _with_likeliest_lang(texts_df: DataFrame, references_df: DataFrame) -> DataFrame:
    """Set ``lang`` to the language with the most common-word matches, using an inverted index."""
    candidates_df = references_df.filter(col("entry.n_texts") >= QUORUM)
    candidates_df = candidates_df.select(
        "entry.words", _precedence(col("entry")).alias("choice")
    )
    default_lang = candidates_df.agg(F.max("choice").lang).first()[0]
    word_index = candidates_df.withColumn("word", explode("words")).groupBy("word")
    word_index = store(
        word_index.agg(collect_list("choice").alias("choices")), 64 * F.size("choices")
    )

    words_df = texts_df.select(
        "number", explode(split_at_whitespace(col("text"))).alias("word")
    )
    words_df = word_index.joined_to(words_df, "word", "inner").withColumn(
        "choice", explode("choices")
    )
    match_counts_df = words_df.groupBy("number", "choice").count()
    best_lang_df = match_counts_df.groupBy("number").agg(
        expr("max(struct(count, choice)).choice.lang AS lang")
    )
    retagged_df = texts_df.drop("lang").join(best_lang_df, "number", "left")
    return retagged_df.withColumn("lang", coalesce("lang", lit(default_lang)))


def _precedence(ref: Column) -> Column:
    return struct(ref.n_texts.alias("n_texts"), ref.lang.alias("lang"))


def _evaluate_fit(
    ref: Column,
    words: Column,
    common_words: Column,
    classes: Column,
    has_tagged_ref: Column,
    rules: DivergenceRules,
) -> Column:
    """Compare a text with a reference and return the ``divergent`` flag, distances and ``excess``.

    ``excess`` is the larger of the two distance-to-threshold ratios. Better fits sort first, and a
    null ``ref`` gives null. ``common_words`` must include all of the ``words`` that the reference
    lists. ``has_tagged_ref`` indicates whether the text's tagged language has a reference.
    """
    n_words = F.size(words)
    n_chars = aggregate(classes, lit(0), lambda acc, x: acc + x)

    def compute_ratio(
        distance: Column, threshold: float, shares: Column, size: Column, min_size: int
    ) -> Column:
        sampling_noise = (F.size(shares) - 1) / (8 * math.log(2) * size)
        adjusted_threshold = sqrt(threshold**2 + rules.noise_margin * sampling_noise)
        return when(size >= max(1, min_size), distance / adjusted_threshold).otherwise(
            0.0
        )

    def build_fit(char_distance: Column, word_distance: Column) -> Column:
        char_ratio = compute_ratio(
            char_distance,
            rules.max_char_distance,
            class_shares,
            n_chars,
            rules.min_chars,
        )
        max_ratio = greatest(
            char_ratio,
            compute_ratio(
                word_distance,
                rules.max_word_distance,
                word_shares,
                n_words,
                rules.min_words,
            ),
        )
        return struct(
            (when(has_tagged_ref, max_ratio).otherwise(char_ratio) > 1).alias(
                "divergent"
            ),
            max_ratio.alias("excess"),
            ref.lang.alias("reference_lang"),
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
        )

    class_shares = ref.class_shares
    word_shares = ref.word_shares
    word_counts = transform(
        ref.words,
        lambda x: F.size(common_words) - F.size(array_remove(common_words, x)),
    )
    distances = array(
        _jensen_shannon_distance(classes, n_chars, class_shares),
        _jensen_shannon_distance(
            _append_remainder(word_counts, n_words), n_words, word_shares
        ),
    )
    return when(
        ref.isNotNull(), bind_once(distances, lambda pair: build_fit(pair[0], pair[1]))
    )


def _jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of counts from shares; null if ``total`` is 0."""

    def compute_term(count: Column, q: Column) -> Column:
        p = count / total
        p_term, q_term = (
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return (p_term + q_term) / 2

    divergence = aggregate(
        zip_with(counts, shares, compute_term), lit(0.0), lambda acc, x: acc + x
    )
    return when(total > 0, sqrt(greatest(divergence, lit(0.0))))


def _append_remainder(counts: Column, total: Column) -> Column:
    return bind_once(
        counts,
        lambda arr: array_append(arr, aggregate(arr, total, lambda acc, x: acc - x)),
    )


def _normalize_counts(counts: Column) -> Column:
    total = aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)
    return bind_once(total, lambda x: transform(counts, lambda count: count / x))
