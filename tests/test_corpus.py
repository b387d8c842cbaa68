"""Tests for corpus preparation and profiling with nondeterministic or approximate results."""

from collections import Counter

import pytest

from starsift.plans import loading, words
from starsift.plans.words_sql import EXACT_VOCABULARY_GROWTH
from tests import awkward
from tests.support import assert_same_rows, query_duckdb


def test_prepared_reviews_are_numbered_from_one_within_each_mode(spark, awkward_folder):
    valid_rows = [
        (mode, review, label)
        for mode, label, review, _ in awkward.tables()["tagged_reviews"]
        if mode in ("train", "test") and label in (0, 4)
    ]
    prepared_df = loading.reviews_prepare(spark, awkward_folder)
    assert_same_rows(prepared_df.drop("review_id"), valid_rows)
    counts_by_mode = Counter(mode for mode, _, _ in valid_rows)
    expected_ids = [
        (mode, i + 1) for mode, count in counts_by_mode.items() for i in range(count)
    ]
    assert_same_rows(prepared_df.select("data_mode", "review_id"), expected_ids)
    assert_same_rows(
        prepared_df.filter("score = 4"),
        [r for r in prepared_df.collect() if r.score == 4],
    )


def test_prepare_and_preview_return_no_rows_without_valid_input(spark, barren_folder):
    assert loading.reviews_prepare(spark, barren_folder).collect() == []
    assert loading.landing_preview(spark, barren_folder).collect() == []


def test_preview_returns_five_unchanged_rows(spark, awkward_folder):
    preview_counts = Counter(
        map(tuple, loading.landing_preview(spark, awkward_folder).collect())
    )
    assert preview_counts.total() == 5 and preview_counts <= Counter(
        awkward.tables()["review_landing"]
    )


@pytest.mark.parametrize("folder", ["typical_folder", "awkward_folder"])
def test_vocabulary_growth_approximates_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    estimated = sorted(words.vocabulary_growth(spark, folder).collect())
    exact = sorted(query_duckdb(folder, EXACT_VOCABULARY_GROWTH))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)
