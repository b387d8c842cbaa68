"""Distributed minimisation of a convex function with one weight per vocabulary word.

Implements vector-free L-BFGS (Chen, Wang and Zhou, 2014), which scales to any vocabulary size. The
weights, gradient and history are columns of a materialized table. Each search direction is a linear
combination of those columns, and its coefficients depend only on their dot products. Each pass
collects only the dot products with the latest gradient and derives the rest from the previous pass.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import aggregate, array, expr, lit, zip_with

from starsift.sources.filesystem import ManagedLocation
from starsift.sources.scratch import scratch_folder, scratch_scope

_log = logging.getLogger(__name__)

# L-BFGS history size: the number of previous steps used to compute the search direction.
MEMORY = 5

# Weights and gradients are almost all distinct, so Parquet dictionary encoding is wasted work.
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


class NotConvergedError(ArithmeticError):
    """Raised when the optimizer does not converge within the maximum number of passes."""


class OptimizationResult(NamedTuple):
    """The table with the fitted ``weight``, the final objective value and the number of passes."""

    words: DataFrame
    objective: float
    passes: int


class _OptimizerState(NamedTuple):
    """An iterate whose ``basis`` column holds the gradient, then (step, gradient delta) pairs."""

    words: DataFrame
    folder: ManagedLocation
    objective: float
    products: np.ndarray


def minimize(
    start: DataFrame,
    losses: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int,
) -> OptimizationResult:
    """Minimise the total loss plus an L2 term of ``penalty * weight**2 / 2`` per word.

    Args:
        start: One row per ``word_id`` with its initial ``weight``, its ``penalty``, and a ``scale``
            approximating the inverse square root of the objective's curvature in that weight.
        losses: Maps such a table to each ``word_id``'s gradient (``slope``) and partial ``loss``.
        tolerance: Stop when the predicted relative decrease in the objective is at most this value.
        max_passes: Maximum number of passes before ``NotConvergedError`` is raised. Each pass calls
            ``losses`` once.
    """
    init_cols = {"step": lit(0.0), "basis": array().cast("array<double>")}
    state = _evaluate(start.withColumns(init_cols), losses, np.eye(0), np.zeros(0))
    step_size = 1.0
    for passes in range(1, max_passes + 1):
        direction = _search_direction(state.products)
        descent_rate = -direction @ state.products[0]
        if descent_rate / 2 <= tolerance * state.objective:
            _log.info("converged to %g in %d passes", state.objective, passes)
            return OptimizationResult(
                state.words.drop("basis"), state.objective, passes
            )
        step = step_size * direction
        trial_df = state.words.withColumn("step", _linear_combination(step.tolist()))
        trial_df = trial_df.withColumn("weight", expr("weight + scale * step"))
        trial = _evaluate(trial_df, losses, state.products, step)
        if trial.objective <= state.objective - 1e-4 * step_size * descent_rate:
            state, trial, step_size = trial, state, 1.0
        else:
            step_size /= 2
        trial.folder.remove()
    raise NotConvergedError(
        f"a tolerance of {tolerance} needs more than {max_passes} passes"
    )


def _evaluate(
    words: DataFrame,
    losses: Callable[[DataFrame], DataFrame],
    products: np.ndarray,
    step: np.ndarray,
) -> _OptimizerState:
    """Evaluate the objective and gradient, and materialize the table with its updated basis.

    ``step`` holds coefficients in the previous basis, whose dot products are ``products``.
    """
    spark = words.sparkSession
    observation = Observation()
    basis_size = min(len(step) + 2, 2 * MEMORY + 1) if len(step) else 1
    gradient = expr("scale * (slope + penalty * weight)")
    new_vectors = "array(gradient, step, gradient - get(basis, 0))"
    basis = expr(
        f"slice(concat({new_vectors}, slice(basis, 2, {basis_size})), 1, {basis_size})"
    )
    factors = ["gradient", *(f"basis[{i}]" for i in range(len(step)))]
    terms = [
        "loss + penalty * pow(weight, 2) / 2",
        *(f"gradient * {x}" for x in factors),
    ]
    totals = expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS totals")

    folder = scratch_folder(spark, "descent")
    with scratch_scope(spark):
        updated_df = words.join(losses(words), "word_id").withColumn(
            "gradient", gradient
        )
        updated_df = updated_df.observe(observation, totals).withColumn("basis", basis)
        updated_df = updated_df.drop("step", "slope", "loss", "gradient")
        updated_df.write.options(**_NO_DICTIONARY_OPTIONS).parquet(folder.path)
    objective, *gradient_products = observation.get["totals"]
    materialized_df = spark.read.schema(updated_df.schema).parquet(folder.path)
    products = _update_dot_products(products, step, gradient_products)[
        :basis_size, :basis_size
    ]
    return _OptimizerState(materialized_df, folder, objective, products)


def _update_dot_products(
    products: np.ndarray, step: np.ndarray, gradient_products: Sequence[float]
) -> np.ndarray:
    """Return the Gram matrix (pairwise dot products) of the new basis.

    ``gradient_products`` holds the new gradient's dot products with itself and the previous basis.
    """
    gram_matrix = np.pad(products, (1, 0))
    gram_matrix[0] = gram_matrix[:, 0] = gradient_products
    if not len(step):
        return gram_matrix
    gradient, prev_gradient, *history = np.eye(len(gram_matrix))
    basis = np.array([gradient, [0, *step], gradient - prev_gradient, *history])
    return basis @ gram_matrix @ basis.T


def _search_direction(products: np.ndarray) -> np.ndarray:
    """Compute the search direction as basis coefficients, using the L-BFGS two-loop recursion."""
    direction = -np.eye(len(products))[0]
    alphas = {}
    step_indices = range(1, len(products), 2)
    for s in step_indices:
        alphas[s] = products[s] @ direction / products[s, s + 1]
        direction[s + 1] -= alphas[s]
    # With no history, try a small step: all words in a review push its margin in one direction.
    direction *= products[1, 2] / products[2, 2] if step_indices else 0.25
    for s in reversed(step_indices):
        direction[s] += alphas[s] - products[s + 1] @ direction / products[s, s + 1]
    return direction


def _linear_combination(coefficients: Sequence[float]) -> Column:
    # A single array literal lets Spark reuse its generated code when the coefficients change.
    terms = zip_with("basis", lit(coefficients), lambda value, coef: value * coef)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)
