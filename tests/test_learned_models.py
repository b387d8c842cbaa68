"""Test models that have no fixed expected output using metrics on held-out reviews."""

from itertools import islice, product
from statistics import fmean
from string import ascii_lowercase

import numpy as np
import pytest

from starsift.operators import descent, example_blocks, linear
from starsift.operators.counting import REVIEW_SENTINEL
from starsift.operators.descent import NotConvergedError
from starsift.operators.lookup import BROADCAST_SETTING
from starsift.plans import classifiers
from starsift.plans.batch_jobs_sql import FREQUENCY_ACCURACY
from tests.support import (
    assert_same_rows,
    create_df,
    count_input_rows,
    shuffled_columns,
    query_duckdb,
    watching_plans,
)

# Synthetic test data.
TRAIN_REVIEWS = [
    (key, 4 * (key % 2), "Great food" if key % 2 else "awful food") for key in range(40)
]
TEST_REVIEWS = [
    (1, 4, "GREAT!"),
    (2, 0, "great"),
    (3, 0, "awful"),
    (4, 4, None),
    (5, 9, "great"),
]


@pytest.fixture(scope="module")
def naive_bayes_result(typical_folder):
    return query_duckdb(typical_folder, FREQUENCY_ACCURACY)[0]


def compute_accuracy(rows):
    return 100 * fmean(row.actual_score == row.predicted_score for row in rows)


def test_feature_hashing_has_minimal_accuracy_loss(
    spark, typical_folder, naive_bayes_result
):
    rows = classifiers.predict_hashed(spark, typical_folder).collect()
    assert len(rows) == naive_bayes_result[0]
    assert compute_accuracy(rows) >= naive_bayes_result[1] - 1


def test_logistic_regression_beats_naive_bayes_with_low_brier_score(
    spark, typical_folder, naive_bayes_result
):
    rows = classifiers.logistic_sentiment(spark, typical_folder).collect()
    assert len(rows) == naive_bayes_result[0]
    assert compute_accuracy(rows) >= naive_bayes_result[1]
    assert all((row.probability_4 >= 0.5) == (row.predicted_score == 4) for row in rows)
    assert (
        fmean((row.probability_4 - (row.actual_score == 4)) ** 2 for row in rows)
        < 0.125
    )


def test_rating_regression_beats_mean_baseline(spark, typical_folder):
    mean_label_sql = "SELECT avg(label) FROM review_train WHERE label BETWEEN 0 AND 4"
    [(mean,)] = query_duckdb(typical_folder, mean_label_sql)
    rows = classifiers.star_rating_regression(spark, typical_folder).collect()
    assert all(0 <= row.predicted_rating <= 4 for row in rows)
    mse = fmean((row.predicted_rating - row.actual_score) ** 2 for row in rows)
    assert mse <= 0.8**2 * fmean((mean - row.actual_score) ** 2 for row in rows)


@pytest.mark.parametrize("learn", [linear.logistic_sentiment, linear.rating_regression])
def test_same_tokens_score_equally_and_null_text_scores_between_classes(spark, learn):
    rows = learn(
        create_df(spark, TRAIN_REVIEWS), create_df(spark, TEST_REVIEWS)
    ).collect()
    predictions = {row.review_id: row[2] for row in rows}
    assert predictions.keys() == {1, 2, 3, 4}
    assert predictions[1] == predictions[2] > predictions[4] > predictions[3]


def test_insufficient_training_data_returns_no_rows(spark):
    test_df = create_df(spark, TEST_REVIEWS)
    assert (
        linear.logistic_sentiment(
            create_df(spark, TRAIN_REVIEWS[::2]), test_df
        ).collect()
        == []
    )
    assert (
        linear.rating_regression(
            create_df(spark, [(1, None, "good")]), test_df
        ).collect()
        == []
    )


@pytest.mark.parametrize("training", [[(1, 3, "good")], [(1, 2, None), (2, 4, "the")]])
def test_regression_falls_back_to_mean_without_informative_features(spark, training):
    predictions_df = linear.rating_regression(
        create_df(spark, training), create_df(spark, TEST_REVIEWS[:1])
    )
    assert_same_rows(predictions_df, [(1, 4, 3.0)])


def test_large_vocabulary_has_one_weight_per_word(spark):
    words = [
        "zz" + "".join(suffix)
        for suffix in islice(product(ascii_lowercase, repeat=4), 70_000)
    ]
    rows = [(key % 2, " ".join(words[key::700])) for key in range(700)]
    model = linear.fit_linear(
        create_df(spark, rows, "target int, text string"), linear.LOGISTIC, 0.1
    )
    weights = dict(model.words.select("word", "weight").collect())
    assert all((weights[word] > 0) == index % 2 for index, word in enumerate(words))


def test_fit_without_broadcast_converges_to_exact_solution_or_raises(spark, configure):
    configure({BROADCAST_SETTING: 0, "spark.sql.shuffle.partitions": 2})
    rows = [
        (4, "good food"),
        (0, "bad food"),
        (3, "good"),
        (1, "bad bad good"),
        (2, None),
    ]
    words = ["good", "bad", "food"]
    presence = np.array(
        [[word in (text or "") for word in words] for _, text in rows], float
    )
    design = np.c_[
        presence / np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1)), np.ones(5)
    ]
    exact_weights = np.linalg.solve(
        design.T @ design + np.diag([2, 2, 2, 0]), design.T @ [4, 0, 3, 1, 2]
    )

    reviews_df = create_df(spark, rows, "target int, text string")
    weights_df = linear.fit_linear(reviews_df, linear.SQUARED, 2, tolerance=1e-8).words
    expected = dict(zip([*words, REVIEW_SENTINEL], exact_weights))
    assert dict(weights_df.select("word", "weight").collect()) == pytest.approx(
        expected, abs=1e-3
    )
    with pytest.raises(NotConvergedError):
        linear.fit_linear(reviews_df, linear.SQUARED, 2, max_passes=1)


def test_cached_dot_products_match_stored_basis_vectors(spark, monkeypatch):
    basis_sizes = []
    original_evaluate = descent._evaluate

    def evaluate_and_check(*args):
        point = original_evaluate(*args)
        basis = np.array([row.basis for row in point.words.collect()])
        norms = np.linalg.norm(basis, axis=0)
        assert (
            abs(point.products - basis.T @ basis) <= 1e-8 * np.outer(norms, norms)
        ).all()
        basis_sizes.append(len(norms))
        return point

    monkeypatch.setattr(descent, "MEMORY", 2)
    monkeypatch.setattr(descent, "_evaluate", evaluate_and_check)
    rows = [
        (key % 3 % 2, " ".join(ascii_lowercase[key % 11 :: key % 7 + 2]))
        for key in range(60)
    ]
    linear.fit_linear(
        create_df(spark, rows, "target int, text string"), linear.LOGISTIC, 0.1, 1e-5
    )
    assert basis_sizes[:5] == [1, 3, 5, 5, 5]


def test_optimizer_does_not_shuffle_examples_with_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure({BROADCAST_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    shuffled_per_pass = []
    original_minimize = linear.minimize

    def minimize_and_record_shuffles(*args):
        with watching_plans(shuffled_per_pass.append, shuffled_columns):
            return original_minimize(*args)

    monkeypatch.setattr(linear, "minimize", minimize_and_record_shuffles)
    linear.rating_regression(
        create_df(spark, TRAIN_REVIEWS), create_df(spark, TEST_REVIEWS)
    )
    assert len(shuffled_per_pass) > 1 and all(
        {"word_id", "block", "weight"} <= columns for columns in shuffled_per_pass
    )
    assert not set().union(*shuffled_per_pass) & {
        "examples",
        "word_ids",
        "places",
        "terms",
        "target",
        "row",
    }


def test_training_scans_reviews_once_then_reads_only_blocks(spark):
    # Synthetic data: many reviews with a three-word vocabulary.
    columns = "id % 2 AS target", "IF(id % 2 = 1, 'great food', 'awful food') AS text"
    reviews_df = spark.range(0, 20_000, 1, 2).selectExpr(*columns)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "linear-fit")
    try:
        linear.fit_linear(reviews_df, linear.LOGISTIC, 100, tolerance=0.1)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 20_000 <= count_input_rows(spark, "linear-fit") < 21_000


@pytest.mark.parametrize("length", [9, 400, 70_000])
def test_block_loss_and_gradients_match_numpy_across_vocabulary_sizes(
    spark, configure, monkeypatch, length
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    monkeypatch.setattr(example_blocks, "BLOCK_TERMS", 5)
    monkeypatch.setattr(example_blocks, "_STRETCH", 2)
    # Example i has either no words or words i through i + length. Word 0 is the intercept.
    terms_expr = (
        f"array_append(IF(id % 3 = 0, array(), sequence(id, id + {length})), 0L)"
    )
    examples_df = spark.range(0, 9, 1, 2).selectExpr(
        "double(id % 2) AS target",
        "1 / (id + 1) AS share",
        f"CAST({terms_expr} AS array<string>) terms",
    )
    design = np.zeros((9, 9 + length))
    targets = np.arange(9) % 2
    for row in (1, 2, 4, 5, 7, 8):
        design[row, row : row + length + 1] = 1 / (row + 1)
    design[:, 0] = 1
    margins = design @ np.cos(np.arange(9 + length))

    blocks = example_blocks.ExampleBlocks.of(examples_df)
    weights_df = blocks.words.selectExpr(
        "*", "cos(int(word)) AS weight", "int(word) AS number"
    )
    actual = blocks.losses(weights_df, linear.LOGISTIC.value, linear.LOGISTIC.slope)
    actual = actual.join(weights_df, "word_id").toArrow().sort_by("number").to_pydict()
    assert blocks.blocks.count() > 2 and blocks.mean == targets.mean()
    assert np.allclose(actual["mass"], (design**2).sum(0), rtol=1e-9)
    assert np.allclose(
        actual["slope"], (1 / (1 + np.exp(-margins)) - targets) @ design, rtol=1e-9
    )
    assert sum(actual["loss"]) == pytest.approx(
        sum(np.log1p(np.exp(margins)) - targets * margins)
    )
