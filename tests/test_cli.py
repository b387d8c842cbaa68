"""Tests for the command-line interface."""

import re

import pytest

from starsift import TableStore
from starsift.cli import main
from starsift.plans import streams_sql
from starsift.plans.inputs import get_review_paths
from tests import awkward
from tests.support import assert_matches_sql, write_parquet_file

pytestmark = pytest.mark.usefixtures("spark")


def test_train_then_score_then_show(tiny_folder, tmp_path, capsys):
    train_path, test_path = get_review_paths(tiny_folder)
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "scored")
    assert main(["train", train_path, model_path, "--profile", "frequency"]) == 0
    assert "prob_of_score" in capsys.readouterr().out
    assert main(["score", model_path, test_path, output_path]) == 0
    capsys.readouterr()
    assert main(["--rows", "2", "show", output_path, "predictions"]) == 0
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_listed_query_writes_parquet_output(spark, tiny_folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "tpch.large_orders " in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "tpch.large_orders",
                tiny_folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_missing_model_exits_with_error_message(tiny_folder, tmp_path, capsys):
    assert (
        main(
            [
                "score",
                str(tmp_path),
                get_review_paths(tiny_folder)[1],
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "no table 'priors'" in capsys.readouterr().err


def test_stream_venues_and_upsert_score_feed_with_saved_model(
    spark, awkward_folder, tmp_path
):
    model_path, feed_path, venues_path, table_path = (
        str(tmp_path / name) for name in ("m", "in", "venues", "table")
    )
    write_parquet_file(
        tmp_path / "in" / "1.parquet", awkward.tables()["review_feed"], "review_feed"
    )
    assert (
        main(
            [
                "train",
                get_review_paths(awkward_folder)[0],
                model_path,
                "--profile",
                "frequency",
            ]
        )
        == 0
    )
    assert main(["stream-venues", model_path, feed_path, venues_path]) == 0
    assert main(["upsert", model_path, feed_path, table_path]) == 0
    totals_df = TableStore(spark, venues_path).read("venue_sentiment")
    assert_matches_sql(totals_df, awkward_folder, streams_sql.VENUE_SENTIMENT)
    review_count = sum(
        row.negative_reviews + row.positive_reviews for row in totals_df.collect()
    )
    assert TableStore(spark, table_path).read("predictions").count() == review_count


def test_history_supports_point_in_time_queries(awkward_folder, tmp_path, capsys):
    model_path = str(tmp_path / "model")
    history_path = str(tmp_path / "history")
    assert (
        main(
            [
                "train",
                get_review_paths(awkward_folder)[0],
                model_path,
                "--profile",
                "frequency",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "history",
                model_path,
                f"{awkward_folder}/review_feed.parquet",
                history_path,
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert main(["as-of", history_path, "1600-01-01T12:00"]) == 0
    assert sorted(re.findall(r"(?m)^\| *(-?\d+)\|", capsys.readouterr().out)) == [
        "-1",
        "-1582",
    ]


def test_refresh_and_suspects_commands_publish_tables(tiny_folder, tmp_path, capsys):
    input_paths = *get_review_paths(tiny_folder), f"{tiny_folder}/review_feed.parquet"
    assert (
        main(
            [
                "refresh",
                *input_paths,
                str(tmp_path / "daily"),
                "--cut-off",
                "2025-01-11",
            ]
        )
        == 0
    )
    assert "flipped_reviews" in capsys.readouterr().out
    assert (
        main(["suspects", input_paths[0], str(tmp_path / "audit"), "--threshold", "2"])
        == 0
    )
    published_tables = {path.name for path in tmp_path.glob("*/current/*")}
    assert published_tables >= {
        "word_likelihoods",
        "feed_predictions",
        "suspect_reviews",
    }
