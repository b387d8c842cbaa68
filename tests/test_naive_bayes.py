"""Test the Naive Bayes classifier on synthetic datasets small enough to verify by hand."""

from dataclasses import replace
from math import log

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starsift import FREQUENCY, PRESENCE, accuracy, train, train_and_predict
from starsift.operators.naive_bayes import train_profiles
from starsift.plans import classifiers
from tests import awkward
from tests.support import assert_same_rows, create_df

TRAIN_REVIEWS = [(1, 0, "bad bad slow"), (2, 4, "good good fast")]
TEST_REVIEWS = [
    (11, 0, "slow slow slow good"),
    (12, 4, "unknown"),
    (13, 0, "the 123"),
    (14, 4, "herself"),
    (15, 4, "good fast"),
    (16, 2, "good"),
]
PRIOR = log(1 / 2)
TWICE = log(3 / 7)
ONCE = log(2 / 7)
UNSEEN = log(1e-10)


def predict(spark, profile, training=TRAIN_REVIEWS, tests=TEST_REVIEWS):
    model = train(create_df(spark, training), profile)
    return model.predict_labelled(create_df(spark, tests)).drop("scored_words")


def test_model_tables_match_expected_values(spark):
    model = train(
        create_df(spark, [*TRAIN_REVIEWS, (3, 4, "slow"), (4, 3, "ignored")]), PRESENCE
    )
    assert_same_rows(model.priors(), [(0, 1, 1 / 3), (4, 2, 2 / 3)])
    assert_same_rows(model.class_word_totals(), [(0, 3), (4, 4)])
    assert_same_rows(model.vocabulary_size(), [(4,)])
    assert_same_rows(
        model.word_likelihoods(),
        [
            (0, "bad", 2, 3 / 7),
            (0, "slow", 1, 2 / 7),
            (4, "good", 2, 3 / 8),
            (4, "fast", 1, 2 / 8),
            (4, "slow", 1, 2 / 8),
        ],
    )


def test_presence_scores_distinct_words_drops_empty_reviews_and_breaks_ties_to_higher_class(
    spark,
):
    assert_same_rows(
        predict(spark, PRESENCE),
        [
            (11, 0, PRIOR + ONCE + UNSEEN, PRIOR + UNSEEN + TWICE, 4),
            (12, 4, PRIOR + UNSEEN, PRIOR + UNSEEN, 4),
            (15, 4, PRIOR + 2 * UNSEEN, PRIOR + TWICE + ONCE, 4),
        ],
    )


def test_frequency_scores_all_occurrences_keeps_empty_reviews_and_breaks_ties_to_lower_class(
    spark,
):
    predictions_df = predict(spark, FREQUENCY)
    assert_same_rows(
        predictions_df,
        [
            (11, 0, PRIOR + 3 * ONCE + UNSEEN, PRIOR + 3 * UNSEEN + TWICE, 0),
            (12, 4, PRIOR + UNSEEN, PRIOR + UNSEEN, 0),
            (13, 0, PRIOR, PRIOR, 0),
            (14, 4, PRIOR + UNSEEN, PRIOR + UNSEEN, 0),
            (15, 4, PRIOR + 2 * UNSEEN, PRIOR + TWICE + ONCE, 4),
        ],
    )
    assert_same_rows(accuracy(predictions_df), [(5, 60.0)])


def test_training_reviews_without_tokens_affect_only_frequency_priors(spark):
    reviews_df = create_df(
        spark, [*TRAIN_REVIEWS, (3, 4, "the and"), (4, 4, None), (5, 0, "herself")]
    )
    presence_model, frequency_model = train_profiles(reviews_df, [PRESENCE, FREQUENCY])
    assert_same_rows(presence_model.priors(), [(0, 1, 0.5), (4, 1, 0.5)])
    assert_same_rows(frequency_model.priors(), [(0, 2, 0.4), (4, 3, 0.6)])
    for model in (presence_model, frequency_model):
        assert_same_rows(
            model.word_likelihoods(),
            train(reviews_df, model.profile).word_likelihoods(),
        )


def test_ties_are_independent_of_summation_order(spark):
    symmetric_rows = [(1, 0, "p q q r r r r r"), (2, 4, "x y y z z z z z")]
    word_orders = [
        "p q r x y z",
        "z p y q x r",
        "r x q y p z",
        "x y z r q p",
        "q z r x p y",
    ]
    test_rows = [(key, 0, text) for key, text in enumerate(word_orders)]
    for profile, expected_label in ((PRESENCE, 4), (FREQUENCY, 0)):
        predictions_df = predict(spark, profile, symmetric_rows, test_rows).select(
            "predicted_score"
        )
        assert_same_rows(predictions_df, [(expected_label,)] * len(word_orders))


@pytest.mark.parametrize(
    "training", [[], TRAIN_REVIEWS[:1], [(1, 0, "bad"), (2, 4, "the")]]
)
def test_missing_training_class_yields_no_predictions(spark, training):
    assert_same_rows(accuracy(predict(spark, PRESENCE, training)), [(0, None)])


def test_empty_vocabulary_falls_back_to_priors(spark):
    train_rows = [(1, 0, None), (2, 4, ""), (3, 4, "the")]
    expected = [(9, 0, log(1 / 3) + UNSEEN, log(2 / 3) + UNSEEN, 4)]
    assert_same_rows(predict(spark, FREQUENCY, train_rows, [(9, 0, "bad")]), expected)


def test_custom_classes_and_unseen_probability(spark):
    profile = replace(FREQUENCY, classes=(3, 1), unseen_probability=0.01)
    predictions_df = predict(
        spark, profile, [(1, 1, "meh"), (2, 3, "fine")], [(9, 3, "fine")]
    )
    assert_same_rows(predictions_df, [(9, 3, PRIOR + log(0.01), PRIOR + log(2 / 3), 3)])


@pytest.mark.parametrize(
    "change", [{"classes": (4,)}, {"unseen_probability": 0}, {"buckets": 0}]
)
def test_rejects_invalid_profiles(change):
    with pytest.raises(ValueError):
        replace(PRESENCE, **change)


def test_duplicate_review_keys_raise_error(spark):
    with pytest.raises(PySparkException, match="share one key"):
        predict(spark, FREQUENCY, tests=[(7, 0, "bad"), (7, 0, "good")]).collect()


def test_train_and_predict_accepts_custom_columns_and_keeps_duplicate_rows(spark):
    rows = [
        ("train", 0, "bad"),
        ("train", 4, "good"),
        ("Test", 4, "good"),
        (None, 4, "good"),
    ]
    rows += [("test", 0, "good")] * 3 + [("test", 4, None), ("test", 2, "good")]
    df = create_df(spark, rows, "part string, stars int, text string")
    predictions_df = train_and_predict(
        df, mode="part", label="stars", text="text", keep=["text"]
    )
    assert_same_rows(predictions_df, [("good", 0, 4)] * 3 + [(None, 4, 0)])


def test_grouped_run_matches_separate_run_per_group(spark):
    tagged_df = create_df(spark, awkward.tables()["tagged_reviews"], "tagged_reviews")
    grouped_rows = train_and_predict(
        tagged_df, by=["market"], keep=["review"]
    ).collect()
    assert {row.market for row in grouped_rows} == {"north", "north ", "North", None}
    for market in ("north ", None):
        market_df = train_and_predict(
            tagged_df.filter(col("market").eqNullSafe(market)), keep=["review"]
        )
        assert_same_rows(
            market_df, [row[1:] for row in grouped_rows if row.market == market]
        )


def test_feature_hashing_caps_vocabulary_size_and_preserves_totals(spark):
    reviews_df = create_df(spark, awkward.tables()["review_train"], "review_train")
    unhashed_model = train(reviews_df, FREQUENCY)
    hashed_model = train(reviews_df, replace(FREQUENCY, buckets=8))
    assert_same_rows(hashed_model.vocabulary_size(), [(8,)])
    assert_same_rows(
        hashed_model.class_word_totals(), unhashed_model.class_word_totals()
    )
    assert_same_rows(hashed_model.priors(), unhashed_model.priors())


def test_feature_hashing_without_collisions_preserves_predictions(
    spark, awkward_folder
):
    hashed_df = classifiers.predict_hashed(spark, awkward_folder)
    unhashed_df = classifiers.predict_frequency(spark, awkward_folder)
    assert_same_rows(hashed_df, unhashed_df.select(hashed_df.columns))
