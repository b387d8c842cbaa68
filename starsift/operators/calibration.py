"""Platt scaling: fit a logistic curve that maps overconfident margins to calibrated probabilities.

Uses Newton's method with backtracking line search, following Lin, Lin and Weng, "A note on Platt's
probabilistic outputs for support vector machines" (2007). Each iteration runs one aggregation over
the distinct margins and collects six values.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starsift.functions import measures
from starsift.operators.evaluation import count_labels, margin
from starsift.sources.scratch import materialize
from starsift.sources.tables import create_literal_df

_SCHEMA = "total_reviews bigint, slope double, intercept double, log_loss double"
_MAX_EVALUATIONS = 200

# Armijo condition: a step must achieve this fraction of its expected decrease, up to rounding error.
_MIN_DECREASE_RATIO = 1e-4
_LOSS_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 1e-18


class _LossEvaluation(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_calibration(predictions: DataFrame) -> DataFrame:
    """Fit ``sigmoid(slope * margin + intercept)`` and return its parameters as a single row.

    Targets are smoothed away from 0 and 1 so the slope stays finite even if the margin perfectly
    separates the labels. The parameters are null if there are fewer than two distinct margins.
    """
    margin_counts = materialize(count_labels(predictions, margin().alias("margin")))
    stats = margin_counts.selectExpr(
        "count(*) AS distinct_margins",
        "coalesce(sum(positives), 0) AS positives",
        "coalesce(sum(negatives), 0) AS negatives",
        "avg(margin) AS centre",
    ).first()
    result = {"total_reviews": stats.positives + stats.negatives}
    if stats.distinct_margins >= 2:
        pos_target = (stats.positives + 1) / (stats.positives + 2)
        neg_target = 1 / (stats.negatives + 2)
        # Centre the margins to keep the fit well-conditioned when they are tightly clustered.
        training_df = margin_counts.select(
            (col("margin") - stats.centre).alias("x"),
            expr("positives + negatives").alias("n"),
            (col("positives") * pos_target + col("negatives") * neg_target).alias(
                "target"
            ),
        )
        initial_params = np.array(
            [0.0, math.log((stats.positives + 1) / (stats.negatives + 1))]
        )
        (slope, offset), loss = _minimize(
            lambda params: _evaluate_loss(training_df, *map(float, params)),
            initial_params,
        )
        result |= {
            "slope": slope,
            "intercept": offset - slope * stats.centre,
            "log_loss": loss,
        }
    return create_literal_df(predictions.sparkSession, [result], _SCHEMA)


def _evaluate_loss(
    training_df: DataFrame, slope: float, offset: float
) -> _LossEvaluation:
    """Compute the mean log loss, gradient and Hessian at the given parameters."""
    z = col("x") * slope + offset
    terms_df = training_df.withColumns(
        {"z": z, "p": measures.sigmoid(z), "soft": measures.softplus(z)}
    )
    term_exprs = (
        "n * soft - target * z",
        "(n * p - target) * x",
        "n * p - target",
        "n * p * (1 - p) * x * x",
        "n * p * (1 - p) * x",
        "n * p * (1 - p)",
    )
    loss, d_slope, d_offset, h11, h12, h22 = terms_df.selectExpr(
        *(f"sum({term}) / sum(n)" for term in term_exprs)
    ).first()
    return _LossEvaluation(
        loss, np.array([d_slope, d_offset]), np.array([[h11, h12], [h12, h22]])
    )


def _minimize(
    objective: Callable[[np.ndarray], _LossEvaluation], params: np.ndarray
) -> tuple[np.ndarray, float]:
    current, step_size = objective(params), 1.0
    for _ in range(_MAX_EVALUATIONS):
        step = -np.linalg.solve(
            current.hessian * (1 + 1e-12 * np.eye(2)), current.gradient
        )
        expected_decrease = -float(current.gradient @ step)
        if expected_decrease < _CONVERGENCE_TOLERANCE:
            return params + step, current.loss
        candidate = objective(params + step_size * step)
        if (
            candidate.loss
            <= current.loss
            - _MIN_DECREASE_RATIO * step_size * expected_decrease
            + _LOSS_TOLERANCE
        ):
            params = params + step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError("the calibration curve did not converge")
