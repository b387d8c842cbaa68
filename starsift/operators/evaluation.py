"""Evaluation metrics for the output of ``Model.predict_labelled``.

Metrics that rank or threshold by margin expect the two classes 0 and 4, with 4 as positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
)

from starsift.functions import measures
from starsift.operators.profiles import NEGATIVE, POSITIVE
from starsift.operators.ranking import top_n_per_group, with_running_totals

# Margins are compared at this precision so that floating-point error does not break ties.
MARGIN_DECIMALS = 6


def exact_margin() -> Column:
    """Return the positive class score minus the negative class score."""
    return expr(f"log_posterior_score_{POSITIVE} - log_posterior_score_{NEGATIVE}")


def margin() -> Column:
    """Return the margin rounded to ``MARGIN_DECIMALS`` for comparisons."""
    return F.round(exact_margin(), MARGIN_DECIMALS)


def count_labels(predictions: DataFrame, key: Column) -> DataFrame:
    """Count the actual ``positives`` and ``negatives`` for each ``key``."""
    return predictions.groupBy(key).agg(
        expr(f"count_if(actual_score = {POSITIVE})").alias("positives"),
        expr(f"count_if(actual_score = {NEGATIVE})").alias("negatives"),
    )


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``total_reviews`` and ``accuracy_percentage``, which is null for empty input."""
    return _aggregate_accuracy(predictions, by).drop("correct")


def accuracy_by_length(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per ``length_band``: ``scored_words`` rounded down to a power of two."""
    band = measures.power_of_two_floor(col("scored_words"))
    return accuracy(predictions.withColumn("length_band", band), by=["length_band"])


def accuracy_interval(predictions: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute accuracy and its bootstrap interval, ``lower_percentage`` to ``upper_percentage``.

    The number of correct predictions in a resample is binomial, so its percentiles follow from the
    correct and total counts. No sampling is needed, and the confidence bounds are deterministic.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    correct = col("correct")
    total = col("total_reviews")
    bounds = {
        name: measures.percentage(
            measures.binomial_quantile(correct, total, z_score), total
        )
        for name, z_score in (("lower_percentage", -z), ("upper_percentage", z))
    }
    return _aggregate_accuracy(predictions).withColumns(bounds).drop("correct")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count ``reviews`` per observed (label, prediction) pair, with their share of that label."""
    counts = predictions.groupBy("actual_score", "predicted_score").agg(
        F.count("*").alias("reviews")
    )
    label_total = F.sum("reviews").over(Window.partitionBy("actual_score"))
    return counts.withColumn("label_share", col("reviews") / label_total)


def class_metrics(
    predictions: DataFrame, classes: Sequence[int] = (NEGATIVE, POSITIVE)
) -> DataFrame:
    """Return confusion counts, precision, recall and F1 for every class, even for empty input."""
    structs = (
        f"""struct(
            {label} AS score,
            count_if(actual_score = {label} AND predicted_score = {label}) AS true_positives,
            count_if(actual_score != {label} AND predicted_score = {label}) AS false_positives,
            count_if(actual_score = {label} AND predicted_score != {label}) AS false_negatives)"""
        for label in classes
    )
    counts = predictions.agg(array(*map(expr, structs)).alias("rows")).select(
        inline("rows")
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives)"
        " AS f1",
    )


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Compute the margin's exact ``auc`` and ``average_precision``; null unless both labels occur.

    Both use cumulative label counts over descending distinct margins, avoiding a pairwise join.
    """
    cumulative_counts = with_running_totals(
        count_labels(predictions, margin().alias("margin")),
        desc("margin"),
        counts=["positives", "negatives"],
    )
    totals = cumulative_counts.selectExpr(
        "double(sum(positives)) AS positives",
        "double(sum(negatives)) AS negatives",
        "sum(negatives * (positives_so_far - positives / 2)) AS pairs_in_order",
        "sum(positives * (positives_so_far / (positives_so_far + negatives_so_far))) AS precisions",
    )
    return totals.selectExpr(
        "try_divide(pairs_in_order, positives * negatives) AS auc",
        "IF(negatives > 0, try_divide(precisions, positives), NULL) AS average_precision",
    )


def threshold_sweep(
    predictions: DataFrame, lowest: int = -20, highest: int = 20
) -> DataFrame:
    """Compute confusion counts per integer ``threshold``, treating margins above it as positive."""
    # A margin exceeds an integer if and only if its ceiling does, so a small histogram is enough.
    ceiling = least(greatest(ceil(margin()), lit(lowest)), lit(highest + 1))
    histogram = count_labels(predictions, ceiling.alias("ceiling"))
    thresholds = histogram.agg(collect_list(struct("*")).alias("bars")).withColumn(
        "threshold", explode(sequence(lit(lowest), lit(highest)))
    )

    def count_reviews(count_field: str, comparison: str) -> Column:
        bins = f"filter(bars, bar -> bar.ceiling {comparison} threshold)"
        return expr(f"aggregate({bins}, 0L, (total, bar) -> total + bar.{count_field})")

    return thresholds.select(
        "threshold",
        count_reviews("positives", ">").alias("true_positives"),
        count_reviews("negatives", ">").alias("false_positives"),
        count_reviews("positives", "<=").alias("false_negatives"),
        count_reviews("negatives", "<=").alias("true_negatives"),
    )


def reliability_bins(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate in equal-width bins."""
    scored_df = predictions.withColumn("probability", measures.sigmoid(margin()))
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return scored_df.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("reviews"),
        avg("probability").alias("mean_probability"),
        expr(f"avg(int(actual_score = {POSITIVE}))").alias("positive_share"),
    )


def margin_quantiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate margin percentiles per label; ``rank_error`` sets the sketch size."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(exact_margin(), quantiles, round(1 / rank_error))
    per_label = predictions.groupBy("actual_score").agg(estimates.alias("margin"))
    return per_label.withColumn("percentile", lit(list(percentiles))).select(
        "actual_score", inline(arrays_zip("percentile", "margin"))
    )


def worst_errors(
    predictions: DataFrame, reviews: DataFrame, count: int = 100
) -> DataFrame:
    """Return the ``count`` most confident errors per label, with their text from ``reviews``."""
    errors = predictions.filter("actual_score != predicted_score").select(
        "actual_score", "review_id", F.abs(exact_margin()).alias("confidence")
    )
    order_by = [F.round("confidence", MARGIN_DECIMALS).desc(), "review_id"]
    top_errors = top_n_per_group(
        errors, ["actual_score"], order_by, count, rank="error_rank"
    )
    # Broadcast at most ``count`` narrow rows per label to avoid shuffling the review text.
    joined = reviews.select("review_id", "text").join(
        broadcast(top_errors), "review_id"
    )
    return joined.select(
        "actual_score", "error_rank", "review_id", "confidence", "text"
    )


def disagreements(**predictions: DataFrame) -> DataFrame:
    """Return reviews where the named classifiers disagree or only some have a prediction.

    Each classifier's prediction is in ``<name>_prediction``.
    """
    join_keys = ["review_id", "actual_score"]
    prediction_cols = [f"{name}_prediction" for name in predictions]
    joined, *other_dfs = (
        df.select(*join_keys, col("predicted_score").alias(col_name))
        for col_name, df in zip(prediction_cols, predictions.values())
    )
    for other_df in other_dfs:
        joined = joined.join(other_df, join_keys, "full")
    return joined.filter(size(array_distinct(array(*prediction_cols))) > 1)


def _aggregate_accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    counts = predictions.groupBy(*by).agg(
        F.count("*").alias("total_reviews"),
        expr("count_if(actual_score = predicted_score)").alias("correct"),
    )
    accuracy_pct = measures.percentage(col("correct"), col("total_reviews"))
    return counts.withColumn("accuracy_percentage", accuracy_pct)
