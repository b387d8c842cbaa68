"""Resample a corpus to target domain weights, given probabilistic domain assignments.

A document sampled at ``rate`` adds ``rate * n_tokens * posterior`` to each domain's expected token
count. Projected gradient descent fits the rates by minimizing the squared residuals against the
targets, each divided by the domain's available tokens. With per-token gradients, that weighting
makes a step size of 1 safe for any corpus, but slow once most rates are at a bound. Each iteration
therefore also tries projected Newton steps, using the Hessian over the free rates (Bertsekas, 1982)
with several damping factors, and takes the best step.

Each iteration is one pass over the posteriors that aggregates a few values per pair of domains. A
document's rate is recomputed from its posteriors and the step history, so no rates are stored or
shuffled during fitting.

Small steps do not prove convergence. Each pass therefore also evaluates the dual problem, which
gives a lower bound on the error, and fitting stops when the duality gap is within tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    ifnull,
    inline,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from starsift.llm import frames
from starsift.llm.domains import DomainClassifier
from starsift.llm.words import chunks
from starsift.llm.workers import Batches, map_batches
from starsift.operators.descent import NotConvergedError
from starsift.sources.scratch import materialize

_CLASSIFIED_SCHEMA = f"{frames.KEY_SCHEMA}, n_tokens bigint, posteriors array<double>"

# Fractions of each domain's available tokens added to the Hessian diagonal in the Newton steps.
_DAMPING_FACTORS = 4.0 ** -np.arange(1, 12)


@dataclass(frozen=True)
class MixtureConfig:
    """The target mixture and solver settings.

    Attributes:
        weights: Relative weight of each domain. Unlisted domains get zero weight, and the weight
            of a domain unknown to the classifier is redistributed among the others.
        size: Target token count as a multiple of the corpus token count.
        max_rate: Maximum sampling rate per document.
        tolerance: Maximum allowed gap between the mixture's ``error`` and the optimal error.
        max_steps: Maximum passes over the posteriors before ``NotConvergedError`` is raised.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    seed: int = 0
    max_steps: int = 200

    def __post_init__(self) -> None:
        if (
            min(self.size, self.max_rate, self.tolerance) <= 0
            or min(self.weights.values()) < 0
        ):
            raise ValueError(
                "size, max_rate and tolerance must be above 0, no weight below"
            )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with each domain's target and expected token counts.

    Attributes:
        error: Token-weighted root mean square of the domain residuals, each relative to the
            domain's available tokens.
        least_error: A proven lower bound on the error of any rates.
    """

    keyed_rates: DataFrame
    targets: Mapping[str, float]
    expected: Mapping[str, float]
    error: float
    least_error: float

    def rates(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for each row."""
        return self.keyed_rates.select("key.doc_id", "*").drop("key")

    def draw(self, docs: DataFrame) -> DataFrame:
        """Resample the fitted ``docs``, emitting each row ``copies`` times with all its columns."""
        copy_counts = (
            self.keyed_rates.filter("copies != 1").select("key", "copies").distinct()
        )
        rows = frames.store(copy_counts).joined_in_place(frames.pack_rows(docs), "key")
        copies = array_repeat("row", ifnull("copies", lit(1)))
        return rows.select(inline(copies))


def fit_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> Mixture:
    """Fit a sampling rate to each row of ``docs`` (``doc_id``, ``text``), counting words as tokens.

    Infeasible targets are approximated as closely as possible; compare ``expected`` with
    ``targets``. If the classifier knows none of the weighted domains, all rows get the same rate.
    A row is sampled ``floor(rate)`` times, and possibly once more depending on a hash of its id,
    its text and the seed.

    A null or empty text has no tokens and gets the posteriors of an out-of-vocabulary text. Rows
    with the same id and text are all counted and sampled identically; a null id is treated like
    any other. Other columns are ignored, and empty input gives an empty mixture.
    """
    domains = classifier.domains
    classified = map_batches(
        frames.keyed_texts(docs), partial(_classify, classifier), _CLASSIFIED_SCHEMA
    )
    classified = materialize(classified)
    steps, targets, expected, *errors = _run_descent(classified, domains, config)

    def with_rates(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            yield *batch.columns, _replay_steps(
                _posteriors(batch, len(domains)), steps, config
            )

    keyed_rates = map_batches(
        classified, with_rates, f"{_CLASSIFIED_SCHEMA}, rate double"
    )
    uniform_noise = shiftrightunsigned(xxhash64("key", lit(config.seed)), 32) / 2**32
    posterior_map = map_from_arrays(
        lit(list(domains)).cast("array<string>"), "posteriors"
    )
    keyed_rates = keyed_rates.withColumns(
        {
            "posteriors": posterior_map,
            "copies": floor(col("rate") + uniform_noise).cast("int"),
        }
    )
    by_domain = (dict(zip(domains, totals.tolist())) for totals in (targets, expected))
    return Mixture(keyed_rates, *by_domain, *errors)


class _DescentResult(NamedTuple):
    """The descent steps, each with one value per domain, and the resulting ``Mixture`` fields."""

    steps: Sequence[np.ndarray]
    targets: np.ndarray
    expected: np.ndarray
    error: float = 0.0
    least_error: float = 0.0


def _run_descent(
    classified: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> _DescentResult:
    steps: list[np.ndarray] = []
    [expected], _, [hessian] = _evaluate_trial_steps(
        classified, steps, np.zeros((1, len(domains))), config
    )
    available = expected / min(config.size, config.max_rate)
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains])
    if not available.any() or not weights.any():
        return _DescentResult(steps, expected, expected)
    targets = config.size * available.sum() * weights / weights.sum()
    scale = np.maximum(available, 1)

    lower_bound = 0.0
    for _ in range(config.max_steps):
        preconditioners = [
            np.diag(scale),
            *(hessian + damping * np.diag(scale) for damping in _DAMPING_FACTORS),
        ]
        trials = np.linalg.solve(preconditioners, expected - targets)
        trial_tokens, limit_tokens, hessians = _evaluate_trial_steps(
            classified, steps, trials, config
        )
        errors = np.sqrt((trial_tokens - targets) ** 2 @ (1 / scale) / scale.sum())
        best = errors.argmin()
        steps.append(trials[best])
        expected, hessian = trial_tokens[best], hessians[best]

        # No feasible rates move the token counts past limit_tokens along a trial direction. By the
        # Cauchy-Schwarz inequality, the remaining gap in that direction lower-bounds the error.
        gaps = ((limit_tokens - targets) * trials).sum(1)
        sq_norms = trials**2 @ scale * scale.sum()
        lower_bound = (gaps[gaps > 0] / np.sqrt(sq_norms[gaps > 0])).max(
            initial=lower_bound
        )
        if errors[best] - lower_bound <= config.tolerance:
            return _DescentResult(
                steps, targets, expected, float(errors[best]), float(lower_bound)
            )
    raise NotConvergedError(
        f"{config.max_steps} steps did not prove a fit to {config.tolerance}"
    )


def _evaluate_trial_steps(
    classified: DataFrame,
    steps: Sequence[np.ndarray],
    trials: np.ndarray,
    config: MixtureConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute three corpus-wide aggregates for each trial step.

    These are the expected tokens per domain after the step, their limit as the step size goes to
    infinity, and the Hessian over the rates that the step leaves strictly within their bounds.
    """
    n_domains = trials.shape[1]
    shape = len(trials), n_domains + 2, n_domains

    def aggregate_partition(batches: Batches) -> Iterator[Sequence]:
        sums = np.zeros(shape)
        for batch in batches:
            posteriors = _posteriors(batch, n_domains)
            tokens = posteriors * batch["n_tokens"].to_numpy()[:, None]
            current_rates = _replay_steps(posteriors, steps, config)
            for total, deltas in zip(sums, trials @ posteriors.T):
                rates = np.clip(current_rates - deltas, 0, config.max_rate)
                free_posteriors = posteriors.T * (
                    (rates > 0) & (rates < config.max_rate)
                )
                total += (
                    np.vstack([rates, config.max_rate * (deltas < 0), free_posteriors])
                    @ tokens
                )
        yield np.arange(sums.size), sums.ravel()

    rows = classified.select("n_tokens", "posteriors")
    cells = map_batches(
        rows, aggregate_partition, "cell bigint, tokens double"
    ).groupBy("cell")
    cell_totals = dict(cells.sum("tokens").collect())
    sums = np.array(
        [cell_totals.get(cell, 0.0) for cell in range(math.prod(shape))]
    ).reshape(shape)
    return sums[:, 0], sums[:, 1], sums[:, 2:]


def _replay_steps(
    posteriors: np.ndarray, steps: Sequence[np.ndarray], config: MixtureConfig
) -> np.ndarray:
    """Compute the rates after ``steps``. Identical rows get identical rates across batches."""
    rates = np.full(len(posteriors), min(config.size, config.max_rate), float)
    for step in steps:
        rates = np.clip(rates - (posteriors * step).sum(1), 0, config.max_rate)
    return rates


def _classify(classifier: DomainClassifier, batches: Batches) -> Iterator[Sequence]:
    for chunk in chunks(batches):
        counts, posteriors = classifier.predict(chunk["text"])
        offsets = np.arange(len(chunk) + 1) * posteriors.shape[1]
        yield chunk["key"], counts, pa.ListArray.from_arrays(
            offsets, posteriors.ravel()
        )


def _posteriors(batch: pa.RecordBatch, n_domains: int) -> np.ndarray:
    return batch["posteriors"].flatten().to_numpy().reshape(len(batch), n_domains)
