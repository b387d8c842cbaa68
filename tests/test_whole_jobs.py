"""Tests for the model release and load audit jobs, using synthetic reviews."""

import pytest

from starsift import FREQUENCY, TableStore, train
from starsift.jobs import release
from starsift.jobs.load_audit import run_load_audit
from starsift.sources.tables import MissingColumnError
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    stop_at_commit,
    write_parquet_file,
    write_data_folder,
)


def test_release_rejects_worse_model_and_preserves_predictions_on_failure(spark, store):
    test_df = create_df(spark, [(1, 4, "good")])
    reviews_df = create_df(spark, [(7, 2, False, None, "wicked")], "review_feed")

    def try_release(negative_text, positive_text):
        candidate = train(
            create_df(spark, [(1, 0, negative_text), (2, 4, positive_text)]), FREQUENCY
        )
        return release.release_model(store, candidate, test_df, reviews_df)

    assert try_release("wicked", "good") and not try_release("good", "wicked")
    with stop_at_commit(2), pytest.raises(Stopped):
        try_release("bad", "good wicked")
    assert_same_rows(
        TableStore(spark, store.root.path).read("predictions"), [(7, 2, 1, 0, 0)]
    )
    assert try_release("bad", "good wicked")
    assert_same_rows(store.read("predictions"), [(7, 2, 3, 4, 0)])
    expected_decisions = [
        (1, 1, None, None, True),
        (2, 0, 1, 1, False),
        (3, 1, 1, 1, True),
    ]
    assert_same_rows(store.read("decisions"), expected_decisions)


def test_load_audit_error_includes_missing_column_name(spark, tmp_path):
    write_data_folder(tmp_path, {})
    write_parquet_file(tmp_path / "region.parquet", [], "r_regionkey int")
    with pytest.raises(MissingColumnError, match="r_name"):
        run_load_audit(spark, str(tmp_path), str(tmp_path / "out"))
