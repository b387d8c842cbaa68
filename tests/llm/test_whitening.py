"""Tests for block matrices and whitening against a local NumPy reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from starsift.llm import queries, tall_matrix
from starsift.llm.tall_matrix import TallMatrix
from starsift.llm.whitening import fit_whitening

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan] * 3,
    [0.0, -math.inf, 0.0],
    [math.inf] * 3,
]


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), EMBEDDINGS_SCHEMA)


def generate_correlated_vectors(count, dimension):
    rng = np.random.default_rng(count)
    vectors = (
        rng.normal(size=(count, dimension)) @ rng.normal(size=(dimension, dimension))
        + 50
    )
    return vectors.astype(np.float32).astype(float)


def assert_equals_numpy(result_df, rows):
    valid_rows = [
        row
        for row in rows
        if row[1] and None not in row[1] and np.isfinite(row[1]).all()
    ]
    x = np.floor(256 * np.array([row[1] for row in valid_rows])).astype(np.int64)
    unique_vectors = np.unique(x, axis=0)
    n = len(unique_vectors)
    sums = unique_vectors.sum(0)
    _, singular_values, axes = np.linalg.svd(
        unique_vectors - sums / n, full_matrices=False
    )
    whitened = (x - sums / n) @ axes[:4].T / singular_values[:4] * math.sqrt(n)

    actual = np.array(sorted(result_df.collect()), object).reshape(
        len(valid_rows), 4, -1
    )
    deviations = ((n * x - sums) ** 2).sum(1).tolist()
    expected = [
        [[row[0], c, n, deviation] for c in (1, 2, 3, 4)]
        for row, deviation in zip(valid_rows, deviations)
    ]
    assert actual[:, :, :4].tolist() == expected
    values, explained, error = np.moveaxis(actual[:, :, 4:].astype(float), 2, 0)
    assert values == pytest.approx(
        whitened * np.sign((values * whitened).sum(0)), abs=1e-9
    )
    assert np.allclose(
        explained,
        singular_values[:4] ** 2 / (singular_values**2).sum(),
        rtol=1e-10,
        atol=0,
    )
    assert error.min() == error.max() < 1e-12


def test_matrix_products_match_numpy_across_tiles_panels_and_tasks(spark, monkeypatch):
    limits = {
        "TILE_ROWS": 4,
        "TILE_COLUMNS": 3,
        "PANEL_BLOCKS": 5,
        "VALUES_PER_TASK": 70,
    }
    for name, value in limits.items():
        monkeypatch.setattr(tall_matrix, name, value)
    splits = []
    original_multiply = tall_matrix._multiply
    monkeypatch.setattr(
        tall_matrix,
        "_multiply",
        lambda *args: splits.append(args[2]) or original_multiply(*args),
    )
    values = generate_correlated_vectors(45, 7)
    factor = generate_correlated_vectors(7, 5)
    df = spark.createDataFrame(
        enumerate(values.tolist()), "index bigint, values array<double>"
    )

    matrix = TallMatrix.of(df, 45, 7)
    assert matrix.scatter() == pytest.approx(values.T @ values)
    assert sorted(splits) == [1, 3, 3], "each panel's rows are dealt out to tasks"
    product = sorted(matrix.times(factor).indexed_rows().collect())
    assert [index for index, _ in product] == list(range(45))
    assert np.array([row for _, row in product]) == pytest.approx(values @ factor)


def test_whitening_yields_identity_covariance_and_preserves_columns(spark):
    vectors = [*generate_correlated_vectors(60, 3).tolist(), *[[50.0, 49.0, 51.0]] * 30]
    conflicting_columns = (
        lit(name).alias(name) for name in ("index", "values", "row", "length", "a.b")
    )
    df = create_embeddings_df(spark, [*vectors, *INVALID_VECTORS, [1.0, 2.0]]).select(
        "*", *conflicting_columns
    )
    df = df.withColumn("vec_id", nullif("vec_id", lit(7)))
    whitening = fit_whitening(df)
    assert whitening.count == 90 and whitening.explained.sum() == pytest.approx(1)
    assert whitening.identity_error() < 1e-12

    result_df = whitening.apply(df)
    actual = sorted(
        result_df.collect(), key=lambda row: 7 if row.vec_id is None else row.vec_id
    )
    assert result_df.columns == df.columns and {row["index"] for row in actual} == {
        "index"
    }
    whitened = np.array([row.embedding for row in actual])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3), abs=1e-10)
    reconstructed = (
        whitened * np.sqrt(whitening.variances) @ whitening.axes.T + whitening.mean
    )
    assert reconstructed == pytest.approx(np.array(vectors))
    fitted_by_id = {
        row.vec_id: row.embedding for row in whitening.fitted_rows().collect()
    }
    assert np.array([fitted_by_id[row.vec_id] for row in actual]) == pytest.approx(
        whitened
    )
    assert whitening.apply(create_embeddings_df(spark, INVALID_VECTORS)).collect() == []


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[0.1, 0.7]] * 3, 0),
        ([[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [4.0, 8.0, 5.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["no rows", "one point", "a line", "tied variances"],
)
def test_whitening_drops_zero_variance_components(spark, vectors, components):
    df = create_embeddings_df(spark, [*vectors, *INVALID_VECTORS])
    whitening = fit_whitening(df, components=4)
    assert len(whitening.explained) == components and whitening.identity_error() < 1e-12
    dimensions = [len(row.embedding) for row in whitening.apply(df).collect()]
    assert dimensions == [components] * len(vectors)


def test_whitening_query_matches_numpy(spark, typical_folder):
    rows = sorted(spark.read.parquet(f"{typical_folder}/embeddings.parquet").collect())
    result_df = queries.whitened_embeddings(spark, typical_folder)
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_equals_numpy(result_df, rows)


def test_whitening_query_deduplicates_quantized_vectors_before_fitting(spark, tmp_path):
    duplicates = [[0.5] * 6, [0.5001] * 6, [0.0] * 6, [-0.0] * 6] * 400
    df = create_embeddings_df(
        spark,
        [
            *(generate_correlated_vectors(40, 6) - 50).tolist(),
            *duplicates,
            *INVALID_VECTORS,
        ],
    )
    for name, input_df in (("odd", df), ("empty", df.limit(0))):
        input_df.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    assert_equals_numpy(
        queries.whitened_embeddings(spark, f"{tmp_path}/odd"), df.collect()
    )
    assert queries.whitened_embeddings(spark, f"{tmp_path}/empty").collect() == []
