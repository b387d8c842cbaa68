"""Tests for the table store, scratch directory and readers."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, xxhash64

from starsift.operators.corpus import with_review_ids
from starsift.sources import scratch
from starsift.sources.id_ranges import COUNT_SETTING, WIDTH_SETTING, IdRanges
from starsift.sources.store import Append, MissingTableError, Replace, TableStore
from starsift.sources.tables import (
    MissingColumnError,
    fingerprint_files,
    read_reviews,
    stream_table,
)
from starsift.streaming.sink import start_stream
from tests.support import assert_same_rows, create_df, plan_of, write_parquet_file


def reopen_store(store):
    return TableStore(store.spark, store.root.path)


def ids(store, table):
    return sorted(row.id for row in reopen_store(store).read(table).collect())


def test_replace_does_not_affect_earlier_reads(spark, store):
    store.commit(Replace("t", spark.range(2)), notes={"kept": 1, "changed": 1})
    snapshot_df = store.read("t")
    store.commit(Replace("t", spark.range(5, 6)), notes={"changed": 2})
    assert ids(store, "t") == [5] and snapshot_df.count() == 2
    assert reopen_store(store).notes == {"kept": 1, "changed": 2}


def test_append_resolves_columns_by_name(spark, store):
    store.create({"t": "a bigint, b string"})
    assert store.read("t").collect() == [] and store.get("t") is None
    store.commit(Append("t", create_df(spark, [("x", 1)], "b string, a int")))
    store.commit(Append("t", create_df(spark, [(2, "y")], "a bigint, b string")))
    assert_same_rows(reopen_store(store).read("t"), [(1, "x"), (2, "y")])
    with pytest.raises(ValueError, match="cannot append"):
        store.commit(Append("t", spark.range(1)))


def test_appends_are_compacted_periodically(spark, store, monkeypatch):
    monkeypatch.setattr("starsift.sources.store.PACK_EVERY", 3)
    path_counts = []
    for i in range(10):
        reopen_store(store).commit(Append("t", spark.range(i, i + 1)))
        path_counts.append(len(reopen_store(store).paths("t")))
    assert path_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert ids(store, "t") == list(range(10))


def test_subsequent_write_clears_source_lineage(spark, store):
    for write_op in (Append, Replace):
        store.commit(Replace("t", spark.range(1), source="first input"))
        assert store.made_from("first input", "t") and not store.made_from(
            "first input", "t", "u"
        )
        store.commit(write_op("t", spark.range(1)))
        assert not reopen_store(store).made_from("first input", "t")


def test_failed_write_aborts_entire_commit(spark, store):
    store.commit(Replace("a", spark.range(1)), notes={"step": 1})
    failing_df = spark.range(3).filter(assert_true(col("id") < 2).isNull())
    with pytest.raises(PySparkException):
        store.commit(
            Replace("a", spark.range(9)), Replace("b", failing_df), notes={"step": 2}
        )
    assert ids(store, "a") == [0] and "b" not in reopen_store(store)
    assert reopen_store(store).notes == {"step": 1}
    assert len(reopen_store(store).unused_paths()) == 1


def test_concurrent_writer_is_rejected(spark, store):
    concurrent_store = reopen_store(store)
    store.commit(Replace("t", spark.range(1)))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(Replace("t", spark.range(2)))
    assert ids(store, "t") == [0]


def test_store_deletes_only_replaced_files_it_wrote(spark, store):
    store.commit(Replace("t", spark.range(1)))
    [previous_run_path] = store.paths("t")
    current_store = TableStore(spark, store.root.path, retention_seconds=0)
    current_store.commit(Replace("t", spark.range(2)))
    [current_run_path] = current_store.paths("t")
    current_store.commit(Replace("t", spark.range(3)))
    assert Path(previous_run_path).exists() and not Path(current_run_path).exists()
    assert current_store.unused_paths() == [previous_run_path]
    assert ids(store, "t") == [0, 1, 2]


def test_tables_can_be_queried_in_sql(spark, store):
    store.commit(Replace("t", spark.range(4)))
    store.register_views("stored_")
    assert spark.sql("SELECT sum(id) FROM stored_t").first()[0] == 6


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="'absent'"):
        store.read("absent")


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_path.exists() and scoped_path.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not scoped_path.exists() and outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_read_reviews_accepts_bigint_labels_and_missing_id_column(spark, tmp_path):
    rows = [(4, "good"), (2**32, "huge")]
    path = write_parquet_file(tmp_path / "r.parquet", rows, "label bigint, text string")
    reviews_df = read_reviews(spark, path).select("label", "text")
    assert reviews_df.dtypes == [("label", "int"), ("text", "string")]
    assert_same_rows(reviews_df, [(4, "good"), (None, "huge")])


def test_generated_ids_follow_file_name_and_row_order(spark, tmp_path):
    for name, texts in (("b", "xyz"), ("a", "vw"), ("aa", ""), ("c", "z")):
        write_parquet_file(
            tmp_path / f"{name}.parquet", [(text,) for text in texts], "text string"
        )
    reviews_df = with_review_ids(read_reviews(spark, str(tmp_path), required=["text"]))
    assert_same_rows(
        reviews_df.select("review_id", "text"), enumerate("vwxyzz", start=1)
    )


def test_read_reviews_rejects_missing_text_column(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "r.parquet", [(4, "good")], "label int, body string"
    )
    with pytest.raises(MissingColumnError, match=r"r.parquet lacks \['text'\]"):
        read_reviews(spark, path)


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    write_parquet_file(tmp_path / "a.parquet", [(1, 4, "good")])
    first = fingerprint_files(spark, str(tmp_path))
    assert fingerprint_files(spark, str(tmp_path)) == first
    write_parquet_file(tmp_path / "a.parquet", [(1, 4, "rewritten")])
    second = fingerprint_files(spark, str(tmp_path))
    write_parquet_file(tmp_path / "day=2" / "b.parquet", [])
    assert len({first, second, fingerprint_files(spark, str(tmp_path))}) == 3


def test_multi_file_table_streams_each_row_once(spark, tmp_path, store):
    folder = tmp_path / "my tables"
    for key in (1, 2):
        write_parquet_file(
            folder / "supplier.parquet" / f"{key}.parquet", [(key, 0)], "supplier"
        )
    write_parquet_file(folder / "supplier.parquet.old", [(3, 0)], "supplier")
    stream = stream_table(spark, str(folder), "supplier")
    start_stream(
        stream, store, lambda batch_df: [Append("t", batch_df)]
    ).awaitTermination()
    assert_same_rows(store.read("t"), [(1, 0), (2, 0)])


@pytest.mark.parametrize(
    ("folder", "table"), [("plain", "nation"), ("batch [1]", "supplier")]
)
def test_stream_rejects_path_not_found_by_batch_read(spark, tmp_path, folder, table):
    write_parquet_file(tmp_path / folder / "supplier.parquet", [(1, 0)], "supplier")
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path / folder), table)


def test_partition_count_is_bounded_across_64_bit_id_range(spark, store, configure):
    configure({COUNT_SETTING: 5})
    boundary_ids_df = create_df(spark, [(-(2**63),), (2**63 - 1,)], "review_id bigint")
    sparse_ids_df = boundary_ids_df.union(spark.range(2000).select(xxhash64("id")))
    IdRanges.touched_by(sparse_ids_df, store).commit({"t": sparse_ids_df})
    assert len(store.paths("t")) == len(store.read("t").inputFiles()) == 5
    assert_same_rows(reopen_store(store).read("t").select("review_id"), sparse_ids_df)


def test_partition_pruning_uses_initial_layout_across_writes(spark, store, configure):
    def create_ids_df(*values):
        return create_df(spark, zip(values), "review_id bigint")

    configure({WIDTH_SETTING: 10, COUNT_SETTING: 4})
    IdRanges.touched_by(create_ids_df(1, 11, 21, 31), store).commit(
        {"t": create_ids_df(1, 11, 21, 31)}
    )
    configure({WIDTH_SETTING: 3})
    IdRanges.touched_by(create_ids_df(12, 25), store).commit(
        {"t": create_ids_df(12, 55)}
    )
    assert_same_rows(store.read("t"), [(1, 0), (12, 1), (55, 1), (31, 3)])

    ranges = IdRanges.touched_by(create_ids_df(19, 70), reopen_store(store))
    assert_same_rows(ranges.read("t"), [(12,), (31,), (55,)])
    assert re.search(
        r"PartitionFilters: \[id_range#\d+ IN \(1,3\)", plan_of(ranges.read("t"))
    )
    with pytest.raises(ValueError, match="not being replaced"):
        ranges.commit({"t": create_ids_df(1)})
    with pytest.raises(ValueError, match="cannot hold both"):
        store.commit(Append("t", store.read("t")))
