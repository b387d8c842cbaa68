"""Tests for evaluation reports against brute-force results on synthetic predictions."""

import math
import random
from itertools import accumulate
from statistics import NormalDist, fmean

import pytest
from pyspark.sql.functions import col

from starsift.functions import measures
from starsift.operators import evaluation
from starsift.operators.calibration import fit_calibration
from starsift.plans import evaluation as reports
from starsift.plans.batch_jobs_sql import FREQUENCY_ACCURACY, PRESENCE_ACCURACY
from starsift.plans.inputs_sql import FREQUENCY_PREDICTIONS
from tests.support import assert_same_rows, create_df, query_duckdb

SCHEMA = "actual_score int, log_posterior_score_0 double, log_posterior_score_4 double"
MARGINS = f"SELECT actual_score, margin FROM {FREQUENCY_PREDICTIONS}"


def create_predictions_df(spark, margins):
    return create_df(
        spark, [(label, -1.0, margin - 1.0) for label, margin in margins], SCHEMA
    )


def generate_noisy_margins(count):
    rng = random.Random(5)
    labels = rng.choices([0, 4], k=count)
    return [(label, round(rng.gauss(label - 2, 4) * 2) / 2) for label in labels]


def test_ranking_quality_matches_brute_force(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    margins = generate_noisy_margins(400)
    positives, negatives = (
        [m for label, m in margins if label == target_label] for target_label in (4, 0)
    )
    auc = fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    avg_precision = fmean(
        fmean(label == 4 for label, m in margins if m >= a) for a in positives
    )
    assert_same_rows(
        evaluation.ranking_quality(create_predictions_df(spark, margins)),
        [(auc, avg_precision)],
    )


def test_threshold_sweep_treats_margin_at_threshold_as_negative(spark):
    margins = [(4, 0.0), (4, 0.000001), (4, 0.0000001), (0, 1.0), (0, -1e9), (4, 1e9)]
    sweep_df = evaluation.threshold_sweep(
        create_predictions_df(spark, margins), lowest=-1, highest=1
    )
    assert_same_rows(sweep_df, [(-1, 4, 1, 0, 1), (0, 2, 1, 2, 1), (1, 1, 0, 3, 2)])


def test_extreme_margins_fall_into_outermost_bins(spark):
    bins_df = evaluation.reliability_bins(
        create_predictions_df(spark, [(4, 1e6), (0, -1e6), (0, 0.0)])
    )
    assert_same_rows(bins_df, [(9, 1, 1.0, 1.0), (0, 1, 0.0, 0.0), (5, 1, 0.5, 0.0)])


def test_lengths_are_bucketed_by_power_of_two(spark):
    buckets = {0: 0, 1: 1, 2: 2, 3: 2, 7: 4, 8: 8, 2**29 - 1: 2**28, 2**29: 2**29}
    lengths_df = create_df(spark, [(length,) for length in buckets], "n bigint")
    assert_same_rows(
        lengths_df.select("n", measures.power_of_two_floor(col("n"))), buckets.items()
    )


def exact_binomial_quantile(successes, trials, level):
    if successes in (0, trials):
        return successes
    p = successes / trials
    pmf = (
        math.exp(
            math.log(math.comb(trials, k))
            + k * math.log(p)
            + (trials - k) * math.log1p(-p)
        )
        for k in range(trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= level)


@pytest.mark.parametrize("level", [0.025, 0.975])
def test_interval_is_within_one_review_of_exact_bootstrap(spark, level):
    cases = [(k, n) for n in range(1, 40) for k in range(n + 1)]
    cases += [(k, 700) for k in (1, 3, 350, 600, 690, 699)]
    quantile = measures.binomial_quantile(
        col("k"), col("n"), NormalDist().inv_cdf(level)
    )
    for k, n, estimate in (
        create_df(spark, cases, "k bigint, n bigint").select("*", quantile).collect()
    ):
        assert 0 <= estimate <= n
        assert abs(estimate - exact_binomial_quantile(k, n, level)) <= 1


def test_confidence_intervals_contain_exact_accuracies(
    spark, awkward_folder, barren_folder
):
    rows = {
        row.profile: row
        for row in reports.accuracy_interval(spark, awkward_folder).collect()
    }
    for profile, query in (
        ("presence", PRESENCE_ACCURACY),
        ("frequency", FREQUENCY_ACCURACY),
    ):
        _, total, accuracy, lower, upper = rows[profile]
        assert_same_rows([(total, accuracy)], query_duckdb(awkward_folder, query))
        assert 0 < lower < accuracy < upper < 100
    null_intervals = [(profile, 0, None, None, None) for profile in rows]
    assert_same_rows(reports.accuracy_interval(spark, barren_folder), null_intervals)


@pytest.mark.parametrize("folder", ["typical_folder", "awkward_folder"])
def test_margin_quantiles_are_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    margins = query_duckdb(folder, MARGINS)
    rows = reports.margin_quantiles(spark, folder).collect()
    assert len(rows) == 14
    for label, percentile, estimate in rows:
        label_margins = [
            margin for actual_label, margin in margins if actual_label == label
        ]
        assert (
            100 * fmean(margin <= estimate + 1e-6 for margin in label_margins)
            >= percentile - 0.5
        )
        assert (
            100 * fmean(margin < estimate - 1e-6 for margin in label_margins)
            <= percentile + 0.5
        )


def assert_curve_minimizes_loss(result_df, margins):
    """Assert that the log loss gradient is zero, which implies a minimum as the loss is convex."""
    [(total, slope, intercept, log_loss)] = result_df.collect()
    num_positives = sum(label == 4 for label, _ in margins)
    targets = {
        4: (num_positives + 1) / (num_positives + 2),
        0: 1 / (len(margins) - num_positives + 2),
    }
    rounded = [(targets[label], round(m, 6)) for label, m in margins]
    points = [(target, m, slope * m + intercept) for target, m in rounded]
    errors = [((1 + math.tanh(z / 2)) / 2 - target, m) for target, m, z in points]
    losses = [
        max(z, 0) + math.log1p(math.exp(-abs(z))) - target * z
        for target, _, z in points
    ]
    assert total == len(margins)
    assert log_loss == pytest.approx(fmean(losses), rel=1e-9)
    assert abs(fmean(error for error, _ in errors)) < 1e-8
    assert abs(fmean(error * m for error, m in errors)) < 1e-8 * fmean(
        abs(m) for _, m in errors
    )


@pytest.mark.parametrize(
    "margins",
    [
        generate_noisy_margins(300),
        [(0, -3.0), (0, -1.0), (4, 2.0)],
        [*generate_noisy_margins(100), (4, 250_000.0)],
        [*generate_noisy_margins(100), (0, 250_000.0)],
        [(4, 1.0), (4, 5.0)],
        [(0, 1000.0), (4, 1000.001)],
    ],
    ids=[
        "noisy",
        "separable",
        "far and right",
        "far and wrong",
        "one label",
        "close together",
    ],
)
def test_calibration_minimizes_log_loss(spark, margins):
    assert_curve_minimizes_loss(
        fit_calibration(create_predictions_df(spark, margins)), margins
    )


def test_classifier_calibration_minimizes_log_loss(spark, awkward_folder):
    result_df = reports.probability_calibration(spark, awkward_folder)
    assert_curve_minimizes_loss(result_df, query_duckdb(awkward_folder, MARGINS))


@pytest.mark.parametrize("margins", [[], [(0, 2.0), (4, 2.0000001)]])
def test_calibration_requires_two_distinct_margins(spark, margins):
    result_df = fit_calibration(create_predictions_df(spark, margins))
    assert_same_rows(result_df, [(len(margins), None, None, None)])
