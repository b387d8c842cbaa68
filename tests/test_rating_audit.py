"""Test leave-one-out scores against retrained models, using synthetic reviews."""

from dataclasses import replace

import pytest

from starsift import FREQUENCY, PRESENCE, train
from starsift.jobs.rating_audit import SUSPECT_REVIEWS_TABLE, run_rating_audit
from starsift.operators.leave_one_out import leave_one_out_scores
from starsift.sources.publish import read_published
from tests.support import (
    REVIEWS_SCHEMA,
    assert_same_rows,
    create_df,
    write_parquet_file,
)

ROWS = [
    (1, 4, "good good food"),
    (2, 4, "good good food"),
    (3, 4, "Good, zesty zesty herself"),
    (4, 0, "bad food"),
    (5, 0, "bad bad cold"),
    (6, 0, "good good good"),
    (7, 4, None),
    (8, 0, "the"),
    (9, 2, "fine food"),
    (10, None, "good"),
]


@pytest.mark.parametrize(
    "profile", [FREQUENCY, PRESENCE, replace(FREQUENCY, classes=(0, 2, 4))]
)
def test_leave_one_out_scores_match_retrained_model(spark, profile):
    schema = f"{REVIEWS_SCHEMA}, left_out bigint"
    train_rows = [(*row, key) for row in ROWS for key, *_ in ROWS if key != row[0]]
    held_out_df = create_df(spark, [(*row, row[0]) for row in ROWS], schema)
    scores_df = leave_one_out_scores(create_df(spark, ROWS), profile)
    expected_df = train(
        create_df(spark, train_rows, schema), profile, by=["left_out"]
    ).predict_labelled(held_out_df)
    assert_same_rows(scores_df, expected_df.select(scores_df.columns))
    assert scores_df.count() == 6 + 2 * profile.keep_wordless


def test_rerun_overwrites_suspect_reviews(spark, tmp_path):
    input_path = write_parquet_file(tmp_path / "reviews.parquet", ROWS)
    output_dir = str(tmp_path / "audit")
    audited_df = run_rating_audit(spark, input_path, output_dir)
    assert [row.review_id for row in audited_df.filter("is_suspect").collect()] == [6]
    [suspect_row] = read_published(spark, output_dir, SUSPECT_REVIEWS_TABLE).collect()
    assert suspect_row[:3] == ROWS[5] and suspect_row[4] - suspect_row[3] > 60
    run_rating_audit(spark, input_path, output_dir, threshold=100)
    assert read_published(spark, output_dir, SUSPECT_REVIEWS_TABLE).collect() == []
