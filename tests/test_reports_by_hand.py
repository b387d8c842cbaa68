"""Test reports against hand-calculated results on small synthetic datasets."""

from datetime import date, datetime
from math import sqrt

import pytest
from pyspark.sql.functions import explode, lit, sequence

from starsift import FREQUENCY, train
from starsift.operators import drift, evaluation, landing, segments, venues, vocabulary
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("times", [1, 1500])
def test_trending_words_detects_new_words_and_ignores_small_increases_at_any_scale(
    spark, times
):
    review_counts = [
        (2021, 4, "soup", 100),
        (2021, 0, "the", 100),
        (2022, 4, "soup", 101),
        (2022, 0, None, 59),
        (2022, 4, "wicked", 15),
        (2022, 0, "wicked wicked", 5),
        (2022, 2, "meh", 10),
        (2022, None, "meh", 10),
    ]
    rows = [
        (datetime(year, 6, 1), label, text, n * times)
        for year, label, text, n in review_counts
    ]
    counts_df = create_df(
        spark, rows, "posted_at timestamp_ntz, label int, text string, n int"
    )
    reviews_df = counts_df.withColumn("copy", explode(sequence(lit(1), "n")))
    z_score = 0.1 / sqrt(0.05 * 0.95 * 2 / (200 * times))
    expected = [
        ("wicked", 2022, 0, 20 * times, 0.75, z_score),
        ("meh", 2022, 0, 20 * times, None, z_score),
    ]
    assert_same_rows(vocabulary.trending_words(reviews_df, min_z=3.5), expected)


def test_file_quality_deduplicates_records(spark):
    valid_row = (1, "a", '{"label": 4}')
    unlabelled_row = (3, "b", "{}")
    rows = [
        valid_row,
        valid_row,
        valid_row,
        (2, "a", "{"),
        unlabelled_row,
        (4, "b", '{"label": 9}'),
    ]
    report_df = landing.summarize_file_quality(create_df(spark, rows, "review_landing"))
    assert_same_rows(report_df, [("a", 2, 2, 1, 1, 0, 0), ("b", 2, 0, 0, 0, 1, 1)])


def test_confusion_matrix_normalizes_by_actual_label(spark):
    pairs = [(0, 0), (0, 0), (0, 0), (0, 1), (3, 4)]
    predictions_df = create_df(spark, pairs, "actual_score int, predicted_score int")
    matrix_df = evaluation.confusion_matrix(predictions_df)
    assert_same_rows(matrix_df, [(0, 0, 3, 0.75), (0, 1, 1, 0.25), (3, 4, 1, 1.0)])


def test_market_model_beats_pooled_model_when_word_polarity_is_reversed(spark):
    rows = [("train", 4, "hot", "north"), ("train", 0, "cold", "north")] * 3
    rows += [("train", 0, "hot", "south"), ("train", 4, "cold", "south")]
    rows += [
        ("test", 4, "hot", "north"),
        ("test", 0, "hot", "south"),
        ("test", 0, "cold", "new"),
    ]
    report_df = segments.compare_with_pooled_model(
        create_df(spark, rows, "tagged_reviews"), "market"
    )
    expected = [
        ("north", 1, 100.0, 100.0),
        ("south", 1, 100.0, 0.0),
        ("new", 1, None, 100.0),
    ]
    assert_same_rows(report_df, expected)


def test_word_drift_covers_identical_overlapping_and_disjoint_vocabularies(spark):
    texts = enumerate(["Good, bad", "fresh", "good fresh", "the"], 1)
    feed = [
        (day, 1, False, None, text, None, None, datetime(2025, 1, day))
        for day, text in texts
    ]
    train_df = create_df(spark, [(1, 0, "bad"), (2, 4, "good"), (3, 2, "fresh")])
    report_df = drift.daily_word_drift(
        train_df, create_df(spark, feed * 2, "review_feed")
    )
    expected = [(1, 2, 0.0), (2, 1, 1.0), (3, 2, 0.5), (4, 0, None)]
    assert_same_rows(
        report_df, [(date(2025, 1, day), 1, *metrics) for day, *metrics in expected]
    )


def test_sentence_sentiment_is_attributed_to_mentioned_aspects(spark):
    model = train(create_df(spark, [(1, 0, "bad"), (2, 4, "good")]), FREQUENCY)
    rows = [(1, None, "Good FOOD, good food! Bad food and price\nprices good", None)]
    report_df = venues.aspect_sentiment(create_df(spark, rows, "review_test"), model)
    assert_same_rows(report_df, [(None, "food", 1, 1, 1), (None, "price", 1, 1, 0)])
