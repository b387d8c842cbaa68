"""Classifier evaluation on the test reviews. Uses the frequency profile unless stated otherwise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.operators import evaluation, naive_bayes, segments
from starsift.operators.calibration import fit_calibration
from starsift.operators.profiles import FREQUENCY, PRESENCE
from starsift.plans.classifiers import FIVE_STARS
from starsift.plans.inputs import predict_test_reviews, read_review_splits
from starsift.sources.tables import read_table, repartition_small_scan


def class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each class."""
    return evaluation.class_metrics(predict_test_reviews(spark, sf_dir, FREQUENCY))


def five_star_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix of the five-star classifier."""
    return evaluation.confusion_matrix(predict_test_reviews(spark, sf_dir, FIVE_STARS))


def market_model_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each market's accuracy under its own model and a model pooled across all markets."""
    tagged_reviews = repartition_small_scan(read_table(spark, sf_dir, "tagged_reviews"))
    return segments.compare_with_pooled_model(tagged_reviews, "market")


def accuracy_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy by review length to show where the classifier has too little signal."""
    return evaluation.accuracy_by_length(predict_test_reviews(spark, sf_dir, FREQUENCY))


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve and the average precision."""
    return evaluation.ranking_quality(predict_test_reviews(spark, sf_dir, FREQUENCY))


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts at margin thresholds from -20 to 20, for choosing an operating point."""
    return evaluation.threshold_sweep(predict_test_reviews(spark, sf_dir, FREQUENCY))


def reliability_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted probability with the observed share of top ratings, in ten bins."""
    return evaluation.reliability_bins(predict_test_reviews(spark, sf_dir, FREQUENCY))


def probability_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the curve that maps margins to calibrated probabilities."""
    return fit_calibration(predict_test_reviews(spark, sf_dir, FREQUENCY))


def margin_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate margin percentiles per label, for setting confidence thresholds."""
    return evaluation.margin_quantiles(predict_test_reviews(spark, sf_dir, FREQUENCY))


def worst_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most confidently misclassified reviews of each class, with their text."""
    train, test = read_review_splits(spark, sf_dir)
    return evaluation.worst_errors(
        naive_bayes.train(train, FREQUENCY).predict_labelled(test), test
    )


def profile_disagreements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reviews on which the presence and frequency classifiers disagree."""
    return evaluation.disagreements(**_predict_with_both_profiles(spark, sf_dir))


def accuracy_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both classifiers' accuracy with a 95% confidence interval.

    The intervals help judge whether the difference between the two is significant.
    """
    intervals = (
        evaluation.accuracy_interval(predictions).select(
            lit(profile_name).alias("profile"), "*"
        )
        for profile_name, predictions in _predict_with_both_profiles(
            spark, sf_dir
        ).items()
    )
    return reduce(DataFrame.unionByName, intervals)


def _predict_with_both_profiles(
    spark: SparkSession, sf_dir: str
) -> dict[str, DataFrame]:
    train, test = read_review_splits(spark, sf_dir)
    models = naive_bayes.train_profiles(train, [PRESENCE, FREQUENCY])
    return {model.profile.name: model.predict_labelled(test) for model in models}
