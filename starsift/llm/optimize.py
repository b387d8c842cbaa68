"""An L-BFGS optimizer for small models trained on a bounded number of labelled rows."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from starsift.operators.descent import NotConvergedError

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss: Objective,
    n_weights: int,
    l2_penalty: float,
    tolerance: float = 1e-5,
    max_trials: int = 5000,
) -> np.ndarray:
    """Return the weights that minimize a convex ``loss`` with L2 regularization, using L-BFGS.

    ``loss`` returns its value and gradient. Iteration stops when the predicted relative decrease
    is within ``tolerance``. Raises ``NotConvergedError`` after ``max_trials`` trial steps.
    """

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(x)
        return value + l2_penalty * (x @ x) / 2, gradient + l2_penalty * x

    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    value, gradient = evaluate(weights)
    step_size = 1.0
    for _ in range(max_trials):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= tolerance * max(1.0, abs(value)):
            return weights
        step *= step_size
        trial = evaluate(weights + step)
        if trial[0] <= value + 1e-4 * (step @ gradient):
            history.append((step, trial[1] - gradient))
            weights, (value, gradient), step_size = weights + step, trial, 1.0
        else:
            step_size /= 2
    raise NotConvergedError(f"the loss is still {value} after {max_trials} trial steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
