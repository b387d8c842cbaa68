"""Test that each stream matches its batch query after three micro-batches and two failures."""

import os
import random
import re
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starsift import FREQUENCY, PRESENCE, TableStore, load_model, save_model, train
from starsift.plans import streams_sql, tpch_sql
from starsift.plans.inputs import train_review_model, training_reviews
from starsift.plans.loading_sql import EXTRACTED_RECORDS
from starsift.sources.filesystem import Location
from starsift.sources.tables import read_table, stream_files, stream_parquet
from starsift.streaming import (
    backlog,
    ingest,
    learning,
    monitoring,
    orders,
    relay,
    scoring,
)
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    count_input_rows,
    stop_at_commit,
    write_parquet_file,
)


class FileStreamInput:
    """A streaming source directory where each new file becomes its own micro-batch."""

    def __init__(self, spark, folder, table):
        self.folder = folder / table
        self.table = table
        self.files = 0
        self.folder.mkdir()
        self.stream = stream_files(spark, str(self.folder), table, max_batch_bytes=1)

    def deliver(self, rows):
        self.files += 1
        staging_path = write_parquet_file(
            self.folder / f".{self.files}", rows, self.table
        )
        os.utime(staging_path, (1_700_000_000 + self.files,) * 2)
        os.link(staging_path, self.folder / f"{self.files}.parquet")


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def arrivals(spark, tmp_path):
    """Stream an edge-case table in three micro-batches, in random order unless given a sort key."""

    def create_stream(table, sort_key=None):
        rows = list(awkward.tables()[table])
        random.Random(3).shuffle(rows)
        if sort_key:
            rows.sort(key=sort_key)
        source = FileStreamInput(spark, tmp_path, table)
        for i in range(3):
            source.deliver(rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3])
        return source.stream

    return create_stream


@pytest.fixture(scope="module")
def model(spark, awkward_folder):
    return train_review_model(spark, awkward_folder, FREQUENCY)


@pytest.fixture
def run_relay_with_stops(monkeypatch):
    """Fail both chained queries twice. The upstream query emits its second micro-batch twice."""
    monkeypatch.setattr(
        relay, "stream_parquet", partial(stream_parquet, max_batch_bytes=1)
    )

    def run(store, start_query):
        failure_points = (2, False), (1, True), (3, False), (1, True)
        return run_with_failures(store, start_query, None, failure_points)

    return run


def read_state_schemas(spark, store):
    """Return the JSON schemas of a stream's checkpointed state stores as one string."""
    checkpoint_path = (store.root / "_progress").path
    state_stores = spark.read.format("state-metadata").load(checkpoint_path).collect()
    reader = spark.read.format("statestore")
    return " ".join(
        reader.load(
            checkpoint_path, operatorId=row.operatorId, storeName=row.stateStoreName
        ).schema.json()
        for row in state_stores
    )


def run_with_failures(
    store, start_query, batches=3, failure_points=((2, False), (1, True))
):
    """Inject failures (by default, just before and after a batch commit), then run to completion."""

    def run_query():
        start_query(TableStore(store.spark, store.root.path)).awaitTermination()

    for failure_point in failure_points:
        with stop_at_commit(*failure_point), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_query()
    run_query()
    final_store = TableStore(store.spark, store.root.path)
    relay_file_count = len(list(Path(store.root.path).glob("_relay/rows/*.parquet")))
    assert final_store.notes["last_batch"] == (batches or relay_file_count) - 1 >= 2
    return final_store


def test_ingest(arrivals, store, awkward_folder):
    raw_df = arrivals("review_landing")
    store = run_with_failures(store, lambda store: ingest.ingest_records(raw_df, store))
    assert_matches_sql(
        store.read("tagged_reviews"), awkward_folder, streams_sql.TAGGED_RECORDS
    )
    invalid_records_sql = (
        f"SELECT record_id, status FROM ({EXTRACTED_RECORDS}) WHERE status != 'ok'"
    )
    quarantine_df = store.read("quarantine").select("record_id", "status")
    assert_matches_sql(quarantine_df, awkward_folder, invalid_records_sql)


def test_scoring(spark, arrivals, store, awkward_folder):
    feed_df = arrivals("review_feed")
    model = train_review_model(spark, awkward_folder, PRESENCE)
    store = run_with_failures(
        store, lambda store: scoring.score_versions(feed_df, model, store)
    )
    assert_matches_sql(
        store.read("predictions"), awkward_folder, streams_sql.VERSION_SCORES
    )


def test_hourly_sentiment(arrivals, model, store, awkward_folder):
    feed_df = arrivals("review_feed")
    store = run_with_failures(
        store, lambda store: scoring.track_hourly_sentiment(feed_df, model, store)
    )
    assert_matches_sql(
        store.read("hourly_sentiment"), awkward_folder, streams_sql.HOURLY_SENTIMENT
    )
    excluded_records_sql = """
        SELECT DISTINCT *, if(changed_at IS NULL, 'undated', 'overdue') AS reason FROM review_feed
        WHERE changed_at IS NULL OR received_at > changed_at + INTERVAL 24 HOUR"""
    assert (
        assert_matches_sql(
            store.read("set_aside"), awkward_folder, excluded_records_sql
        )
        > 0
    )


def test_venue_sentiment(arrivals, model, store, awkward_folder, run_relay_with_stops):
    feed_df = arrivals("review_feed")
    store = run_relay_with_stops(
        store, partial(scoring.track_venue_sentiment, feed_df, model)
    )
    assert_matches_sql(
        store.read("venue_sentiment"), awkward_folder, streams_sql.VENUE_SENTIMENT
    )


def test_rating_accuracy(
    spark, arrivals, model, store, awkward_folder, run_relay_with_stops
):
    feed_df = arrivals("review_feed")
    ratings_df = arrivals("late_ratings")
    start_query = partial(monitoring.track_rating_accuracy, feed_df, ratings_df, model)
    store = run_relay_with_stops(store, start_query)
    daily_accuracy_df = store.read("daily_accuracy").drop("correct")
    assert_matches_sql(
        daily_accuracy_df, awkward_folder, streams_sql.DAILY_RATING_ACCURACY
    )
    schema_matches = re.findall(
        "predicted_score|string", read_state_schemas(spark, store)
    )
    assert set(schema_matches) == {"predicted_score"}


def test_chained_query_processes_new_data_and_propagates_upstream_failure(
    spark, tmp_path, model, store
):
    source = FileStreamInput(spark, tmp_path, "review_feed")
    chained_query = scoring.track_venue_sentiment(
        source.stream, model, store, "100 milliseconds"
    )
    try:
        source.deliver(
            [(key << 40, 1, False, None, "great tasty", 7) for key in range(5000)]
        )
        chained_query.processAllAvailable()
        assert_same_rows(store.read("venue_sentiment"), [(7, 0, 5000)])
        intermediate_df = spark.read.parquet(f"{store.root.path}/_relay/rows")
        assert "string" not in dict(intermediate_df.dtypes).values()
        with stop_at_commit(1), pytest.raises(StreamingQueryException, match="Stopped"):
            source.deliver([(1, 1, True)])
            chained_query.awaitTermination()
        assert not any(query.isActive for query in chained_query)
    finally:
        chained_query.stop()


def test_model_training(arrivals, store, awkward_folder, monkeypatch):
    monkeypatch.setattr(learning, "FOLD_EVERY", 2)
    reviews_df = arrivals("review_train")
    store = run_with_failures(
        store, lambda store: learning.track_word_counts(reviews_df, store)
    )
    assert len(store.paths("counts")) <= 2
    model = learning.current_model(store)
    model_params_df = model.word_likelihoods().join(
        model.priors().drop("reviews"), "score"
    )
    assert_matches_sql(
        model_params_df, awkward_folder, streams_sql.LIKELIHOODS_WITH_PRIORS
    )
    with pytest.raises(ValueError, match="another profile"):
        learning.track_word_counts(reviews_df, store, FREQUENCY)


def test_online_learning_with_days_split_across_batches(
    spark, arrivals, store, awkward_folder
):
    feed_df = arrivals("review_feed", sort_key=lambda row: row[-1])
    learning.seed_online_model(store, training_reviews(spark, awkward_folder))
    store = run_with_failures(
        store, lambda store: learning.score_then_learn(feed_df, store)
    )
    assert_matches_sql(
        store.read("predictions"), awkward_folder, streams_sql.ONLINE_SCORES
    )

    tables = awkward.tables()
    first_versions = {
        (r[0], r[3], r[4]) for r in tables["review_feed"] if r[1:3] == (1, False)
    }
    batch_model = train(
        create_df(spark, [*tables["review_train"], *first_versions]), FREQUENCY
    )
    assert_same_rows(
        learning.current_model(store).word_likelihoods(), batch_model.word_likelihoods()
    )


def test_online_learning_skips_duplicates_and_records_late_arrivals(
    spark, tmp_path, store
):
    def make_feed_row(key, label, text, day):
        return key, 1, False, label, text, None, None, datetime(2025, 1, day)

    learning.seed_online_model(store, create_df(spark, [(1, 0, "bad"), (2, 4, "good")]))
    source = FileStreamInput(spark, tmp_path, "review_feed")
    source.deliver(
        [make_feed_row(1, 4, "zesty", 1), make_feed_row(2, 0, "grim grim", 3)]
    )
    source.deliver([make_feed_row(1, 4, "zesty", 1), make_feed_row(3, None, "grim", 2)])
    source.deliver([make_feed_row(4, None, "grim", 4)])
    learning.score_then_learn(source.stream, store).awaitTermination()
    predictions_df = store.read("predictions").select("review_id", "predicted_score")
    assert_same_rows(predictions_df, [(1, 0), (2, 4), (3, 4), (4, 0)])
    assert_same_rows(learning.current_model(store).priors(), [(0, 2, 0.5), (4, 2, 0.5)])
    assert_same_rows(
        store.read("stragglers"), [(3, date(2025, 1, 2), date(2025, 1, 3))]
    )


def test_online_learning_from_unordered_backlog_in_small_batches(
    spark, store, awkward_folder
):
    learning.seed_online_model(store, training_reviews(spark, awkward_folder))
    unordered_df = read_table(spark, awkward_folder, "review_feed")
    backlog.stream_by_day(unordered_df, store, max_batch_bytes=15_000)
    file_count = len(
        spark.read.parquet((store.root / store.notes["inbox"]).path).inputFiles()
    )

    def start_query(store):
        return learning.score_then_learn(
            backlog.stream_by_day(unordered_df, store, 1), store
        )

    store = run_with_failures(store, start_query, batches=file_count)
    assert_matches_sql(
        store.read("predictions"), awkward_folder, streams_sql.ONLINE_SCORES
    )
    assert file_count > 2 and store.read("stragglers").isEmpty()


def test_backlog_files_stay_ordered_with_one_second_mtime_resolution(
    spark, store, monkeypatch
):
    original_modified = Location.modified
    monkeypatch.setattr(
        Location, "modified", lambda file: original_modified(file) // 1000
    )
    rows = [
        (day, 1, False, 4, "good", 7, None, datetime(2025, 1, day))
        for day in (3, 1, 4, 2)
    ]
    backlog.stream_by_day(
        create_df(spark, rows, "review_feed"), store, max_batch_bytes=1
    )
    staged_df = spark.read.parquet((store.root / store.notes["inbox"]).path).orderBy(
        "received_at"
    )
    mtimes = staged_df.selectExpr(
        "unix_seconds(_metadata.file_modification_time)"
    ).collect()
    assert len(mtimes) == 4 and mtimes == sorted(set(mtimes))


@pytest.mark.parametrize(
    "job", ["ingest", "score", "hours", "venues", "accuracy", "learn"]
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, model, store, job
):
    feed, records, ratings = (
        FileStreamInput(spark, tmp_path, name)
        for name in ("review_feed", "review_landing", "late_ratings")
    )
    learning.seed_online_model(store, create_df(spark, [(1, 0, "bad"), (2, 4, "good")]))
    start_query = {
        "ingest": partial(ingest.ingest_records, records.stream),
        "score": partial(scoring.score_versions, feed.stream, model),
        "hours": partial(scoring.track_hourly_sentiment, feed.stream, model),
        "venues": partial(scoring.track_venue_sentiment, feed.stream, model),
        "accuracy": partial(
            monitoring.track_rating_accuracy, feed.stream, ratings.stream, model
        ),
        "learn": partial(learning.score_then_learn, feed.stream),
    }[job]

    def run_batch(keys):
        now = datetime(2025, 1, 1)
        feed.deliver([(key, 1, False, None, "good", 7, now, now) for key in keys])
        records.deliver([(key, "train_data/a", '{"label": 4}') for key in keys])
        ratings.deliver([(key, key, 4, now, now) for key in keys])
        query = start_query(store)
        query.awaitTermination()
        queries = query if isinstance(query, relay.ChainedQuery) else [query]
        return sum(count_input_rows(spark, q.runId) for q in queries)

    run_batch([*range(100), *range(1000, 1100)])
    baseline_rows_read = run_batch([1, 500, 1099])
    run_batch(range(2000, 3800))
    assert 0 < run_batch([2, 501, 3799]) < baseline_rows_read + 20


def test_restart_with_different_model_is_rejected(spark, tmp_path, model, store):
    source = FileStreamInput(spark, tmp_path, "review_feed")
    model_store = TableStore.temporary(spark)
    source.deliver([(1, 1, False, None, "good")])
    scoring.score_versions(source.stream, model, store).awaitTermination()
    save_model(model, model_store)
    assert load_model(model_store).stamp == model.stamp
    other_model = train(create_df(spark, [(1, 0, "bad"), (2, 4, "good")]), FREQUENCY)
    with pytest.raises(ValueError, match="was built with"):
        scoring.score_versions(source.stream, other_model, store)


def test_pricing_summary(arrivals, store, awkward_folder):
    lineitem_df = arrivals("lineitem")
    store = run_with_failures(
        store, lambda store: orders.track_pricing_summary(lineitem_df, store)
    )
    assert_matches_sql(
        store.read("pricing_summary"), awkward_folder, tpch_sql.PRICING_SUMMARY
    )


def test_large_orders(spark, arrivals, store, awkward_folder):
    lineitem_df = arrivals("lineitem")
    store = run_with_failures(
        store, lambda store: orders.track_large_orders(lineitem_df, store)
    )
    large_orders_df = store.read("large_orders")
    assert_matches_sql(
        large_orders_df, awkward_folder, streams_sql.LARGE_ORDER_QUANTITIES
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_large_orders_includes_order_only_while_above_threshold(spark, tmp_path, store):
    source = FileStreamInput(spark, tmp_path, "lineitem")
    query = orders.track_large_orders(source.stream, store, interval="100 milliseconds")
    try:
        for quantity, expected in ((300.0, []), (1.0, [(7, 301.0, 2)]), (-1.0, [])):
            source.deliver([(7, 1, quantity)])
            query.processAllAvailable()
            assert_same_rows(store.read("large_orders"), expected)
    finally:
        query.stop()


def test_venue_is_removed_when_no_reviews_remain(spark, tmp_path, model, store):
    source = FileStreamInput(spark, tmp_path, "review_feed")
    for feed_row, expected in (
        ((1, 1, False, None, "great tasty", 7), [(7, 0, 1)]),
        ((1, 3, False, None, "awful cold", None), [(None, 1, 0)]),
        ((1, 4, True), []),
        ((1, 2, False, None, "great", 7), []),
    ):
        source.deliver([feed_row])
        scoring.track_venue_sentiment(source.stream, model, store).awaitTermination()
        assert_same_rows(store.read("venue_sentiment"), expected)


def test_restart_with_missing_checkpoint_is_rejected(spark, tmp_path, store):
    store.commit(notes={"last_batch": 5})
    with pytest.raises(RuntimeError, match="cannot tell where to go on"):
        orders.track_pricing_summary(
            FileStreamInput(spark, tmp_path, "lineitem").stream, store
        )
