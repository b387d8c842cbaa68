"""Test publishing across repeated and interrupted runs, using synthetic reviews."""

import itertools
from datetime import date, datetime
from unittest import mock

import duckdb
import pytest

from starsift.jobs.publishing import control_totals, publish_sentiment_tables
from starsift.jobs.refresh import refresh_report, run_refresh
from starsift.sources import publish
from starsift.sources.filesystem import Location
from starsift.sources.publish import Publisher
from tests.support import Stopped, assert_same_rows, create_df, write_parquet_file


def read_published_rows(output_dir, table_name, columns="*"):
    """Return the sorted rows of a published table, read by name with DuckDB instead of Spark."""
    relation = duckdb.connect().read_parquet(
        f"{output_dir}/current/{table_name}/*.parquet"
    )
    return sorted(relation.select(columns).fetchall())


def get_files_by_inode(directory):
    """Return the inodes of all files under a directory. Inodes are stable across renames."""
    return {path.stat().st_ino for path in directory.rglob("*") if path.is_file()}


def fail_on_rename(directory, call_number):
    original_move_to = Location.move_to
    call_counter = itertools.count(1)

    def move_or_fail(source, target):
        if (
            source.path.rpartition("/")[0] == str(directory)
            and next(call_counter) == call_number
        ):
            raise Stopped
        original_move_to(source, target)

    return mock.patch.object(Location, "move_to", move_or_fail)


def test_repeated_runs_reuse_two_file_sets_without_deleting_files(spark, tmp_path):
    output_dir = tmp_path / "my tables"
    inodes_per_run = []
    for num_rows, num_partitions in ((9, 3), (8, 3), (0, 1), (5, 2), (7, 3)):
        Publisher(spark, str(output_dir)).publish(
            {"t": spark.range(num_rows, numPartitions=num_partitions)}
        )
        assert read_published_rows(output_dir, "t") == list(zip(range(num_rows)))
        inodes_per_run.append(get_files_by_inode(output_dir))
    assert all(inodes == inodes_per_run[1] for inodes in inodes_per_run[2:])


@pytest.mark.parametrize(("rename", "shown"), [(1, 2), (2, 3), (3, 3)])
def test_failure_at_any_rename_keeps_table_versions_consistent(
    spark, tmp_path, rename, shown
):
    def publish_version(version):
        df = spark.range(version, version + 1)
        Publisher(spark, str(tmp_path)).publish({"model": df, "predictions": df})

    def read_versions():
        return read_published_rows(tmp_path, "model") + read_published_rows(
            tmp_path, "predictions"
        )

    publish_version(1)
    publish_version(2)
    with fail_on_rename(tmp_path, rename), pytest.raises(Stopped):
        publish_version(3)
    assert not (tmp_path / "current").exists() or read_versions() == [(shown,)] * 2
    assert Publisher(spark, str(tmp_path)).get("model").collect() == [(shown,)]
    publish_version(4)
    assert read_versions() == [(4,)] * 2 and len(list(tmp_path.iterdir())) == 2


def test_rejects_unmanaged_files_and_missing_tables(spark, tmp_path):
    write_parquet_file(
        tmp_path / "theirs" / "current" / "t" / "part-000000.parquet", [(1, 4, "keep")]
    )
    with pytest.raises(FileExistsError):
        Publisher(spark, str(tmp_path / "theirs"))

    publisher = Publisher(spark, str(tmp_path))
    publisher.publish({"t": spark.range(1)})
    with pytest.raises(ValueError, match="must be replaced too"):
        publisher.publish({"other": spark.range(1)})
    write_parquet_file(tmp_path / "_standby" / "t" / "mine.parquet", [(1, 4, "keep")])
    with pytest.raises(FileExistsError, match="mine.parquet"):
        publisher.publish({"t": spark.range(2)})
    assert read_published_rows(tmp_path, "t") == [(0,)]


def test_all_tables_reflect_latest_training_set_after_three_runs(spark, tmp_path):
    test_path = write_parquet_file(
        tmp_path / "test.parquet", [(1, 4, "wicked good"), (2, 0, "bad")]
    )
    batches = [
        [(1, 1, False, None, "wicked")],
        [(2, 2, True)],
        [(2, 1, False), (3, 1, False)],
    ]

    def publish_and_count_files(run_number, output_dir, rows):
        train_rows = [
            (1, 0, "bad"),
            (2, 4, "good"),
            (3, 4 * (run_number == 3), "wicked " * run_number),
        ]
        train_path = write_parquet_file(
            tmp_path / f"train{run_number}.parquet", train_rows
        )
        batch_df = create_df(spark, rows, "review_feed")
        publish_sentiment_tables(
            spark, train_path, test_path, str(output_dir), [batch_df]
        )
        return len(get_files_by_inode(output_dir))

    reused_dir = tmp_path / "reused"
    fresh_dir = tmp_path / "fresh"
    file_counts = [
        publish_and_count_files(run_number, reused_dir, rows)
        for run_number, rows in enumerate(batches, 1)
    ]
    publish_and_count_files(3, fresh_dir, sum(batches, []))
    assert_same_rows(
        control_totals(spark, str(reused_dir)), control_totals(spark, str(fresh_dir))
    )
    assert read_published_rows(
        reused_dir, "feed_predictions", "review_id, predicted_score"
    ) == [(1, 4), (3, 4)]
    assert sorted(path.name for path in reused_dir.iterdir()) == ["_standby", "current"]
    assert file_counts[2] - file_counts[1] < file_counts[0] / 4


def test_interrupted_refresh_is_atomic_and_retry_reports_changed_predictions(
    spark, tmp_path
):
    def make_feed_row(key, revision, label, text, day):
        return key, revision, False, label, text, None, None, datetime(2025, 1, day)

    feed = [
        make_feed_row(1, 1, None, "wicked", 1),
        make_feed_row(2, 1, None, "wicked", 1),
    ]
    feed += [
        make_feed_row(2, 2, None, "wicked!", 5),
        make_feed_row(3, 1, 4, "wicked " * 9, 5),
    ]
    paths = (
        write_parquet_file(
            tmp_path / "train.parquet", [(1, 0, "bad wicked"), (2, 4, "good")]
        ),
        write_parquet_file(tmp_path / "test.parquet", [(1, 4, "wicked")]),
        write_parquet_file(tmp_path / "feed.parquet", feed * 2, "review_feed"),
        output_dir := str(tmp_path / "out"),
    )
    first_report_df = run_refresh(spark, *paths, cut_off=date(2025, 1, 5))
    original_copy = publish._copy_in_tasks

    def copy_half_then_fail(spark, pairs):
        original_copy(spark, pairs[::2])
        raise Stopped

    with mock.patch.object(
        publish, "_copy_in_tasks", copy_half_then_fail
    ), pytest.raises(Stopped):
        run_refresh(spark, *paths)
    assert_same_rows(refresh_report(spark, output_dir), first_report_df)

    reports_df = first_report_df.union(run_refresh(spark, *paths)).drop(
        "feed_score_total"
    )
    assert_same_rows(reports_df, [(1, 3, 0.0, 2, 0), (2, 3, 100.0, 3, 1)])
    assert read_published_rows(output_dir, "feed_predictions") == [
        (1, 1, 4, 0),
        (2, 2, 4, None),
        (3, 1, 4, None),
    ]
    assert read_published_rows(output_dir, "runs", "run_number, day(cut_off)") == [
        (1, 5),
        (2, None),
    ]
