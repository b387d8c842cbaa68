"""Corpus vocabulary statistics: discriminative words, trending words and vocabulary size."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    trunc,
    try_divide,
    xxhash64,
    year,
    zeroifnull,
)

from starsift.functions import text
from starsift.operators.corpus import explode_words
from starsift.operators.counting import (
    IS_SENTINEL,
    class_counters,
    count_words,
    count_words_without_sentinel,
    filter_labelled,
)
from starsift.operators.lookup import look_up, estimate_table_bytes
from starsift.operators.profiles import PRESENCE, Profile
from starsift.operators.ranking import top_n_per_group
from starsift.operators.weights import WordWeights
from starsift.sources.scratch import materialize

# Pre-aggregate each group's sketches in this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def indicative_words(
    reviews: DataFrame,
    top_n: int = 50,
    min_occurrences: int = 5,
    profile: Profile = PRESENCE,
) -> DataFrame:
    """Return each class's ``top_n`` words by add-one smoothed count ratio to the other classes."""
    total_expr = " + ".join(f"n_{label}" for label in profile.classes)
    class_structs = (
        f"struct({label} AS score, n_{label} AS class_count, {total_expr} - n_{label} AS other_count)"
        for label in profile.classes
    )
    candidates = (
        count_words_without_sentinel(reviews, profile)
        .selectExpr("word", f"inline(array({', '.join(class_structs)}))")
        .filter(col("class_count") >= min_occurrences)
        .withColumn("count_ratio", expr("(class_count + 1) / (other_count + 1)"))
    )
    top_words = top_n_per_group(
        candidates, ["score"], [desc("count_ratio"), "word"], top_n, rank="word_rank"
    )
    return top_words.select(
        "score", "word_rank", "word", "class_count", "other_count", "count_ratio"
    )


def chi_square(reviews: DataFrame, profile: Profile = PRESENCE) -> DataFrame:
    """Compute Pearson's chi-square statistic for each word's presence against the two classes."""
    lower, upper = profile.classes
    doc_freq_profile = replace(profile, repeats_in_training=False, keep_wordless=True)
    counts = materialize(count_words(reviews, doc_freq_profile))
    class_sizes = counts.filter(IS_SENTINEL).selectExpr(
        f"struct(n_{lower} AS lower, n_{upper} AS upper)"
    )
    counts_with_sizes = counts.filter(f"NOT {IS_SENTINEL}").withColumn(
        "sizes", class_sizes.scalar()
    )
    # Use exact decimals because the two products can overflow 64 bits and nearly cancel.
    contingency_stats = counts_with_sizes.selectExpr(
        "*",
        f"double(CAST(n_{lower} AS DECIMAL(18)) * CAST(sizes.upper AS DECIMAL(18))"
        f" - CAST(n_{upper} AS DECIMAL(18)) * CAST(sizes.lower AS DECIMAL(18))) AS imbalance",
        f"n_{lower} + n_{upper} AS present",
        "sizes.lower + sizes.upper AS total",
    )
    return contingency_stats.selectExpr(
        "word",
        f"n_{lower} AS reviews_{lower}",
        f"n_{upper} AS reviews_{upper}",
        "try_divide(total * imbalance * imbalance,"
        " double(present) * (total - present) * sizes.lower * sizes.upper) AS chi_square",
    )


def trending_words(
    reviews: DataFrame,
    min_ratio: float = 2.0,
    min_z: float = 4.0,
    profile: Profile = PRESENCE,
) -> DataFrame:
    """Find words with a sharp year-over-year rise in usage by ``posted_at``, such as new slang.

    All dated reviews are included, regardless of label. The share of reviews containing a word must
    grow by a factor of at least ``min_ratio``, with a z-score (``rise_z``) of at least ``min_z``.
    The first threshold sets the effect size, and the second ensures statistical significance.

    ``positive_share`` is the upper class's share of the word's reviews in either class, or null if
    there are none. A value near 0 or 1 indicates a sentiment signal that an older model lacks.
    """
    lower, upper = profile.classes
    dated_reviews = reviews.filter("posted_at IS NOT NULL").withColumn(
        "year", year("posted_at")
    )
    doc_freq_profile = replace(profile, repeats_in_training=False, keep_wordless=True)
    counters = {"reviews": lit(1), **class_counters(profile)}
    counts = count_words(
        dated_reviews, doc_freq_profile, ["year"], counters, labelled_only=False
    )
    previous_year_window = (
        Window.partitionBy("word").orderBy("year").rangeBetween(-1, -1)
    )
    previous_count = zeroifnull(F.sum("reviews").over(previous_year_window))
    yearly_counts = materialize(counts.withColumn("previous_reviews", previous_count))

    yearly_totals = yearly_counts.filter(IS_SENTINEL).selectExpr(
        "year", "reviews AS n", "previous_reviews AS m"
    )
    shares = look_up(
        yearly_counts.filter(f"NOT {IS_SENTINEL}"), yearly_totals, ["year"]
    ).selectExpr(
        "*",
        "reviews / n - try_divide(previous_reviews, m) AS rise",
        "(reviews + previous_reviews) / (n + m) AS pooled",
    )
    meets_min_ratio = (
        expr("double(reviews) * m") >= expr("double(previous_reviews) * n") * min_ratio
    )
    candidates = shares.filter(meets_min_ratio).selectExpr(
        "word",
        "year",
        "previous_reviews",
        "reviews",
        f"try_divide(n_{upper}, n_{lower} + n_{upper}) AS positive_share",
        "try_divide(rise, sqrt(pooled * (1 - pooled) * (1 / n + try_divide(1, m)))) AS rise_z",
    )
    return candidates.filter(col("rise_z") >= min_z)


def unseen_word_rates(
    train: DataFrame, test: DataFrame, profile: Profile = PRESENCE
) -> DataFrame:
    """Measure how much of each test label's text was ``seen_in`` both, one or neither training class."""
    lower, upper = profile.classes
    categories = ["both", f"only_{lower}", f"only_{upper}", "neither"]
    seen_in_expr = (
        f"IF(n_{upper} = 0, 'only_{lower}', IF(n_{lower} = 0, 'only_{upper}', 'both'))"
    )
    train_vocab = count_words_without_sentinel(train, profile).selectExpr(
        "word", f"{seen_in_expr} AS seen_in"
    )
    test_vocab = materialize(
        count_words_without_sentinel(test, profile)
        .join(train_vocab, "word", "left")
        .fillna("neither", ["seen_in"])
    )

    # Word and occurrence counts come from the vocabulary; only review counts need to rescan the text.
    class_structs = (
        f"struct({label} AS actual_score, n_{label} AS n)" for label in profile.classes
    )
    word_stats = (
        test_vocab.selectExpr("seen_in", f"inline(array({', '.join(class_structs)}))")
        .filter("n > 0")
        .groupBy("actual_score", "seen_in")
        .agg(count("*").alias("distinct_words"), F.sum("n").alias("occurrences"))
    )
    flag_exprs = (
        f"int(seen_in = '{category}') AS in_{category}" for category in categories
    )
    flags = test_vocab.selectExpr("word", f"n_{lower} + n_{upper} AS uses", *flag_exprs)
    lookup = WordWeights(
        flags,
        {f"in_{category}": 0 for category in categories},
        estimate_table_bytes(flags),
    )
    category_exprs = (
        f"IF(in_{category} > 0, '{category}', NULL)" for category in categories
    )
    review_counts = (
        lookup.sum_over(
            explode_words(filter_labelled(test, profile), profile.stopwords)
        )
        .selectExpr(
            "score AS actual_score",
            f"explode(array({', '.join(category_exprs)})) AS seen_in",
        )
        .groupBy("actual_score", "seen_in")
        .agg(count("*").alias("reviews"))
    )
    share = col("occurrences") / F.sum("occurrences").over(
        Window.partitionBy("actual_score")
    )
    rates = word_stats.join(review_counts, ["actual_score", "seen_in"])
    return rates.withColumn("occurrence_share", share)


def frequent_words(
    reviews: DataFrame, min_share: float = 0.005, profile: Profile = PRESENCE
) -> DataFrame:
    """Return words that make up at least ``min_share`` of their class's text, with exact counts.

    Map-side aggregation makes exact counts cheaper here than a sketch. At most ``1 / min_share``
    words per class pass the filter, and no sort is needed.
    """
    counts = materialize(count_words_without_sentinel(reviews, profile))
    sum_exprs = (f"sum(n_{label}) AS n_{label}" for label in profile.classes)
    totals = counts.selectExpr(f"struct({', '.join(sum_exprs)})").scalar()
    class_structs = (
        f"struct({label} AS score, word, n_{label} AS estimated_count, totals.n_{label} AS total_word_count)"
        for label in profile.classes
    )
    class_counts = counts.withColumn("totals", totals).selectExpr(
        f"inline(array({', '.join(class_structs)}))"
    )
    return class_counts.filter(
        try_divide("estimated_count", "total_word_count") >= min_share
    )


def vocabulary_growth(
    reviews: DataFrame, precision: int = 15, profile: Profile = PRESENCE
) -> DataFrame:
    """Estimate monthly and cumulative distinct words by ``posted_at``, without shuffling words.

    Each month uses a HyperLogLog sketch of ``2 ** precision`` registers; 15 gives a standard error
    of 0.6%. The cumulative union is a window over one row per month.
    """
    month = trunc(col("posted_at").cast("date"), "month").alias("month_start")
    words = (
        filter_labelled(reviews, profile)
        .filter("posted_at IS NOT NULL")
        .select(month, explode(text.tokens("text")).alias("word"))
        .filter(text.is_word("word", profile.stopwords))
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
    )
    partial_sketches = words.groupBy("month_start", "lane").agg(
        count("*").alias("occurrences"),
        hll_sketch_agg(xxhash64("word"), precision).alias("sketch"),
    )
    monthly_sketches = partial_sketches.groupBy("month_start").agg(
        F.sum("occurrences").alias("word_occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "word_occurrences",
        hll_sketch_estimate("sketch").alias("month_words"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_words"),
    )
