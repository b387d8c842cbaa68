"""Small numeric expressions shared by the evaluation reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    least,
    length,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability, saturating at 0 and 1 instead of returning NaN."""
    return 1.0 / (1.0 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def power_of_two_floor(count: Column) -> Column:
    """Round ``count`` down to a power of two (0 for 0), avoiding a logarithm's rounding error."""
    highest_bit = length(F.bin(count)) - 1
    return when(count > 0, F.pow(2, highest_bit)).otherwise(0).cast("bigint")


def binomial_quantile(successes: Column, trials: Column, z: float) -> Column:
    """Approximate the success count quantile at z-score ``z`` for a resample of size ``trials``.

    Uses the normal quantile with a Cornish-Fisher skewness correction, rounded to a whole number.
    """
    success_rate = try_divide(successes, trials)
    stddev = sqrt(successes * (1 - success_rate))
    skew_correction = when(
        stddev > 0, (1 - 2 * success_rate) * ((z * z - 1) / 6)
    ).otherwise(0.0)
    quantile = F.round(successes + z * stddev + skew_correction)
    return when(trials > 0, least(greatest(quantile, lit(0.0)), trials))
