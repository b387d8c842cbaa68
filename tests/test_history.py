"""Test sentiment history against an in-memory replay of a synthetic review feed."""

import random
from datetime import datetime

import pytest

from starsift import FREQUENCY, TableStore, train
from starsift.jobs.history import merge_history, sentiment_as_of, sentiment_history
from starsift.operators import periods
from tests.support import Stopped, assert_same_rows, create_df, stop_at_commit

PREDICTIONS_BY_TEXT = {"good": 4, "bad": 0, None: None}


def generate_random_feed():
    """Generate a feed with out-of-order revisions, tied timestamps and one skewed key."""
    rng, feed = random.Random(7), []
    for key, num_revisions in enumerate([120, *[5] * 30]):
        for revision in range(1, num_revisions + 1):
            text = rng.choice(list(PREDICTIONS_BY_TEXT))
            day = 1 + 20 * revision // num_revisions + rng.randrange(8)
            feed.append(
                (
                    key,
                    revision,
                    not text,
                    None,
                    text,
                    None,
                    None,
                    datetime(2025, 1, day),
                )
            )
    return rng.sample(feed, len(feed))


def build_expected_history(feed):
    current_by_key, history = {}, []
    for key, revision, *_, text, _, _, arrived_at in sorted(
        feed, key=lambda row: (row[-1], -row[1])
    ):
        previous = current_by_key.get(key, [key, 0, None, None, None])
        if revision > previous[1]:
            previous[3] = arrived_at
            current_by_key[key] = [
                key,
                revision,
                arrived_at,
                None,
                PREDICTIONS_BY_TEXT[text],
                previous[4],
            ]
            history.append(current_by_key[key])
    return [period for period in history if period[4] is not None]


@pytest.fixture(scope="module")
def model(spark):
    return train(create_df(spark, [(1, 0, "bad"), (2, 4, "good")]), FREQUENCY)


def test_overlapping_out_of_order_batches_match_replay(
    spark, store, model, monkeypatch
):
    monkeypatch.setattr(periods, "STRETCH_BITS", 2)
    feed = generate_random_feed()
    for batch in (feed[:100], feed[80:200] * 2, feed[200:]):
        merge_history(store, model, create_df(spark, batch, "review_feed"))
    assert_same_rows(sentiment_history(store), build_expected_history(feed))
    merge_history(store, model, create_df(spark, feed[:100], "review_feed"))
    assert_same_rows(sentiment_history(store), build_expected_history(feed))

    as_of = datetime(2025, 1, 15)
    history = build_expected_history([row for row in feed if row[-1] <= as_of])
    expected = [
        (key, revision, prediction)
        for key, revision, _, end, prediction, _ in history
        if not end
    ]
    assert_same_rows(sentiment_as_of(store, as_of), expected)


def test_merge_is_atomic_and_rejects_different_model(spark, store, model):
    first_df, second_df = (
        create_df(spark, generate_random_feed()[:end], "review_feed")
        for end in (9, None)
    )
    merge_history(store, model, first_df)
    with stop_at_commit(1), pytest.raises(Stopped):
        merge_history(store, model, second_df)
    reopened_store = TableStore(spark, store.root.path)
    assert_same_rows(
        sentiment_history(reopened_store),
        build_expected_history(generate_random_feed()[:9]),
    )
    other_model = train(create_df(spark, [(1, 0, "good"), (2, 4, "bad")]), FREQUENCY)
    with pytest.raises(ValueError, match="another model"):
        merge_history(reopened_store, other_model, second_df)
