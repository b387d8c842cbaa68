"""Tests for batch jobs that apply a change feed of updates and deletes. Reviews are synthetic."""

from pathlib import Path

import pytest

from starsift import FREQUENCY, PRESENCE, train
from starsift.jobs import model_merge
from starsift.jobs.upsert import current_predictions, upsert_predictions
from starsift.sources.id_ranges import WIDTH_SETTING
from tests.support import assert_same_rows, create_df

TRAIN_REVIEWS = [(1, 0, "bad slow"), (2, 4, "good")]

BATCHES = [
    [
        (1, 1, False, 4, "fleeting good"),
        (2, 2, False, 0, "cold"),
        (3, 1, False, 0, "doomed"),
    ],
    [(1, 2, False, 0, "bad bad"), (2, 1, False, 4, "stale"), (3, 2, True, 0, "doomed")]
    * 2,
    [
        (4, 1, False, 4, "unrated later"),
        (4, 2, False, None, "unrated"),
        (5, 1, False, 4, "the"),
    ],
]
CURRENT_REVIEWS = [(1, 0, "bad bad"), (2, 0, "cold")]


@pytest.mark.parametrize("order", [(0, 1, 1, 2), (2, 1, 0)])
def test_merged_model_matches_retrained_model_in_any_batch_order(spark, store, order):
    model_merge.initialize_model(store, create_df(spark, TRAIN_REVIEWS))
    for index in order:
        model_merge.merge_feed(store, create_df(spark, BATCHES[index], "review_feed"))
    retrained = train(create_df(spark, TRAIN_REVIEWS + CURRENT_REVIEWS), PRESENCE)
    merged = model_merge.load_merged_model(store)
    assert_same_rows(merged.word_likelihoods(), retrained.word_likelihoods())
    assert_same_rows(store.read("priors"), retrained.priors())
    assert_same_rows(store.read("class_word_totals"), [(0, 5), (4, 1)])
    assert_same_rows(store.read("vocabulary_size"), [(4,)])


def test_reinitializing_model_resets_feed_state(spark, store):
    for _ in range(2):
        model_merge.initialize_model(store, create_df(spark, TRAIN_REVIEWS))
        model_merge.merge_feed(store, create_df(spark, BATCHES[0], "review_feed"))
        assert_same_rows(store.read("class_word_totals"), [(0, 4), (4, 3)])


def test_upsert_inserts_updates_deletes_and_ignores_stale_revisions(spark, store):
    model = train(create_df(spark, TRAIN_REVIEWS), FREQUENCY)

    def upsert_batch(*changes):
        rows = [
            (review_id, revision, text is None, None, text)
            for review_id, revision, text in changes
        ]
        upsert_predictions(store, model, create_df(spark, rows, "review_feed"))
        return current_predictions(store)

    initial_df = upsert_batch(
        (1, 1, "good"), (2, 2, "good"), (3, 1, "bad"), (4, 2, None), (5, 1, None)
    )
    assert_same_rows(
        initial_df,
        [(1, 1, 4, "inserted"), (2, 2, 4, "inserted"), (3, 1, 0, "inserted")],
    )

    second_batch = [
        (1, 2, "bad"),
        (2, 1, "bad"),
        (3, 2, None),
        (4, 1, "x"),
        (5, 2, "good"),
    ] * 2
    expected = [(1, 2, 0, "updated"), (2, 2, 4, "kept"), (5, 2, 4, "inserted")]
    assert_same_rows(upsert_batch(*second_batch), expected)
    paths_before = store.paths("predictions")
    assert_same_rows(upsert_batch(*reversed(second_batch[:5])), expected)
    assert store.paths("predictions") == paths_before
    assert_same_rows(
        upsert_batch(*second_batch, (3, 1, "bad")),
        [(*row[:3], "kept") for row in expected],
    )
    with pytest.raises(ValueError, match="another model"):
        retrained = train(create_df(spark, TRAIN_REVIEWS + CURRENT_REVIEWS), FREQUENCY)
        upsert_predictions(store, retrained, create_df(spark, [], "review_feed"))


@pytest.mark.parametrize("table", ["predictions", "versions"])
def test_incremental_load_reads_and_rewrites_only_affected_id_ranges(
    spark, store, configure, table
):
    configure({WIDTH_SETTING: 20})
    model = train(create_df(spark, TRAIN_REVIEWS), FREQUENCY)
    model_merge.initialize_model(store, create_df(spark, TRAIN_REVIEWS))

    def load_batch(revision, keys):
        feed_df = create_df(
            spark, [(key, revision, False, 4, "good") for key in keys], "review_feed"
        )
        if table == "predictions":
            upsert_predictions(store, model, feed_df)
        else:
            model_merge.merge_feed(store, feed_df)

    load_batch(1, range(0, 100, 2))
    paths_before = store.paths(table)
    unaffected_files = [
        file for path in paths_before[::2] for file in Path(path).glob("*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    assert len(paths_before) == 5 and len(original_contents) == 3
    # Corrupt the unaffected ranges so that any attempt to read them fails.
    for path in original_contents:
        path.write_bytes(b"unreadable")
    load_batch(2, [22, 61])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert set(store.paths(table)) & set(paths_before) == set(paths_before[::2])
    expected = {**dict.fromkeys(range(0, 100, 2), 1), 22: 2, 61: 2}
    assert_same_rows(
        store.read(table).select("review_id", "revision"), expected.items()
    )
