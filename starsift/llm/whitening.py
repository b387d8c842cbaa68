"""PCA whitening of embeddings: project onto principal components and scale to unit variance.

The centred vectors are indexed and stored as a tiled distributed matrix X. The size of the scatter
matrix ``X.T @ X`` depends only on the embedding dimension, so its eigendecomposition runs on the
driver. A second distributed matrix multiplication projects the vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    forall,
    lit,
    posexplode,
    size,
    struct,
    zip_with,
)

from starsift.functions import sql
from starsift.llm.tall_matrix import TallMatrix
from starsift.operators.ranking import number_rows

# Variances below these fractions of the largest variance or the mean's squared norm count as zero.
# They are only rounding error, which whitening would amplify.
_MIN_VARIANCE_RATIO = 1e-10
_MIN_VARIANCE_TO_MEAN_RATIO = 1e-24


class _Vectors(NamedTuple):
    """Materialized rows as an ``index`` and a ``row`` struct whose ``column`` field is a vector."""

    indexed: DataFrame
    column: str

    @classmethod
    def of(cls, df: DataFrame, column: str) -> _Vectors:
        numbered_df = number_rows(df.select(struct("*").alias("row")), "index")
        return cls(numbered_df.withColumn("index", col("index") - 1), column)

    @property
    def vector(self) -> Column:
        return col("row")[self.column].cast("array<double>")

    def centred(self, mean: np.ndarray) -> TallMatrix:
        values = zip_with(self.vector, lit(mean), lambda x, mu: x - mu)
        centred_df = self.indexed.select("index", values.alias("values"))
        return TallMatrix.of(centred_df, self.indexed.count(), len(mean))

    def replaced_by(self, matrix: TallMatrix | None) -> DataFrame:
        """Replace each vector with its row in ``matrix``, or an empty array if that is None."""

        def with_vector(value: Column) -> Column:
            return col("row").withField(sql.identifier(self.column), value).alias("row")

        df = self.indexed.select("index", with_vector(array().cast("array<double>")))
        if matrix is not None:
            df = df.join(matrix.indexed_rows(), "index").select(
                with_vector(col("values"))
            )
        return df.select("row.*")


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening transform.

    Attributes:
        count: Number of training vectors.
        axes: Principal axes as unit columns, by descending variance. The largest-magnitude entry
            of each is positive.
        variances: Population variance along each axis (divisor ``count``).
        total_variance: Variance summed over all directions, including discarded ones.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    _fitted: _Vectors
    _centred: TallMatrix | None

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred vectors."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Whiten the vectors in ``column``, preserving all other columns.

        Rows are dropped if their vector is invalid or does not match the fitted dimension.
        """
        vectors = _Vectors.of(_filter_valid_vectors(df, column, len(self.mean)), column)
        if not len(self.variances) or vectors.indexed.isEmpty():
            return vectors.replaced_by(None)
        return vectors.replaced_by(vectors.centred(self.mean).times(self.matrix))

    def fitted_rows(self) -> DataFrame:
        """Whiten the training rows as ``apply`` would, reusing their materialized tiles."""
        return self._fitted.replaced_by(self._whitened)

    def identity_error(self) -> float:
        """Return the max absolute deviation of the whitened training covariance from identity."""
        if self._whitened is None:
            return 0.0
        covariance = self._whitened.scatter() / self.count
        return float(np.abs(covariance - np.eye(len(covariance))).max())

    @cached_property
    def _whitened(self) -> TallMatrix | None:
        return self._centred.times(self.matrix) if len(self.variances) else None


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and contains only finite numbers. Never returns null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (all_finite & (size(vector) > 0)).eqNullSafe(True)


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit PCA whitening on the valid vectors in ``column``, keeping up to ``components`` axes.

    All components are kept by default. Null and empty vectors, and those with null or non-finite
    entries, are excluded. Only vectors of the most common length are used, with ties going to the
    greater length. Rows are not deduplicated. Zero-variance directions are dropped, so a single
    vector or an empty table yields no components. Axes of equal variance have an arbitrary
    rotation. Other columns are ignored.
    """
    length_counts = (
        df.filter(is_valid_vector(col(column)))
        .groupBy(size(column).alias("length"))
        .count()
    )
    count, dimension = length_counts.agg(F.max(struct("count", "length"))).first()[
        0
    ] or (0, 0)
    vectors = _Vectors.of(_filter_valid_vectors(df, column, dimension), column)
    if not count:
        return Whitening(
            0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, vectors, None
        )

    means_df = (
        vectors.indexed.select(posexplode(vectors.vector)).groupBy("pos").avg("col")
    )
    mean = np.array([value for _, value in sorted(means_df.collect())])
    centred = vectors.centred(mean)
    covariance = centred.scatter() / count

    variances, axes = np.linalg.eigh(covariance)
    min_variance = max(
        _MIN_VARIANCE_RATIO * variances[-1], _MIN_VARIANCE_TO_MEAN_RATIO * (mean @ mean)
    )
    top_indices = np.flatnonzero(variances > min_variance)[::-1][:components]
    axes = axes[:, top_indices] * np.sign(
        axes[np.abs(axes).argmax(0)[top_indices], top_indices]
    )
    return Whitening(
        count, mean, axes, variances[top_indices], covariance.trace(), vectors, centred
    )


def _filter_valid_vectors(df: DataFrame, column: str, dimension: int) -> DataFrame:
    return df.filter((size(column) == dimension) & is_valid_vector(col(column)))
