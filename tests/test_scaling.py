"""Test the query plan properties required to scale to a very large corpus."""

import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import concat_ws, lit, spark_partition_id

from starsift import FREQUENCY, PRESENCE, bag_of_words, train
from starsift.operators import slices
from starsift.operators.counting import count_words
from starsift.operators.key_filter import build_key_filter
from starsift.operators.lookup import BROADCAST_SETTING, broadcast_if_small, look_up
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table, repartition_small_scan
from tests.support import assert_same_rows, create_df, plan_of

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Disable AQE and broadcasts so only the library handles skew and each partition gets its own task.
STATIC_SHUFFLE_SETTINGS = {
    **NO_AUTOMATIC_BROADCAST,
    BROADCAST_SETTING: 0,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def reviews(spark, tiny_folder):
    return read_table(spark, tiny_folder, "review_train")


def largest_task_share(df):
    partition_counts = Counter(
        row[-1] for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_training_uses_single_scan_pruned_to_label_and_text(reviews):
    plan = plan_of(count_words(reviews, PRESENCE))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert "In(label, [0,4])" in plan and "struct<label:int,text:string>" in plan


def test_scoring_with_small_model_shuffles_only_one_row_per_review(configure, reviews):
    configure(NO_AUTOMATIC_BROADCAST)
    plan = plan_of(train(reviews, PRESENCE).predict(reviews))
    assert plan.count("regexp_extract_all") == plan.count("BroadcastHashJoin") == 1
    assert (
        plan.count("hashpartitioning") == plan.count("hashpartitioning(review_id") == 1
    )


@pytest.mark.parametrize("limit", [0, 5000, 50_000])
def test_scores_are_unchanged_when_model_exceeds_broadcast_threshold(
    configure, reviews, limit
):
    # Append a synthetic out-of-vocabulary word to every review being scored.
    input_df = reviews.withColumn("text", concat_ws(" ", "text", lit("zzqq")))
    expected = train(reviews, FREQUENCY).predict(input_df).collect()
    configure({**STATIC_SHUFFLE_SETTINGS, BROADCAST_SETTING: limit})
    assert_same_rows(train(reviews, FREQUENCY).predict(input_df), expected)


@pytest.mark.parametrize("role", ["on", "by"])
def test_large_lookup_table_is_shuffled_once_to_target_partition_size(
    spark, configure, monkeypatch, role
):
    configure({**NO_AUTOMATIC_BROADCAST, BROADCAST_SETTING: 50_000})
    monkeypatch.setattr("starsift.operators.lookup.PARTITION_BYTES", 5000)
    lookup_df = spark.range(1000).selectExpr("id", "-id")
    joined_df = look_up(spark.range(5000), lookup_df, size=100_000, **{role: ["id"]})
    plan = plan_of(joined_df)
    assert plan.count("hashpartitioning") == plan.count(", 20), REPARTITION") == 2
    assert "ShuffledHashJoin" in plan and "_lane" not in plan
    assert_same_rows(
        joined_df, [(key, -key if key < 1000 else None) for key in range(5000)]
    )


def test_small_input_joins_large_lookup_table_without_shuffle(spark, configure):
    configure({**NO_AUTOMATIC_BROADCAST, BROADCAST_SETTING: 1000})
    joined_df = look_up(
        spark.range(-1, 2), spark.range(5000).selectExpr("id", "id + 7"), ["id"]
    )
    assert_same_rows(joined_df, [(-1, None), (0, 7), (1, 8)])
    assert "hashpartitioning" not in plan_of(joined_df)
    assert look_up(spark.range(0), spark.range(5000), ["id"]).collect() == []


@pytest.mark.parametrize(
    ("hot", "role"), [("7", "on"), ("-1", "on"), ("NULL", "on"), ("NULL", "by")]
)
def test_skewed_join_key_is_distributed_across_partitions(spark, configure, hot, role):
    skewed_df = spark.range(0, 30_000, 1, 32).selectExpr(
        "id", f"IF(id % 3 = 0, {hot}, id % 999) AS key"
    )
    lookup_df = spark.range(900).selectExpr("int(nullif(id, 1)) AS key", "-id AS value")
    expected = look_up(skewed_df, lookup_df, **{role: ["key"]}).collect()
    configure(STATIC_SHUFFLE_SETTINGS)
    joined_df = look_up(skewed_df, lookup_df, **{role: ["key"]})
    assert_same_rows(joined_df, expected)
    assert largest_task_share(joined_df) < 0.1


def test_table_is_broadcast_only_within_threshold(spark, configure):
    configure({BROADCAST_SETTING: 5000, **NO_AUTOMATIC_BROADCAST})
    df = create_df(spark, [("x",)], "word string")
    for word, is_small in (("x", True), ("x" * 5000, False)):
        lookup_df = broadcast_if_small(create_df(spark, [(word,)], "word string"))
        assert ("Broadcast" in plan_of(df.join(lookup_df, "word"))) == is_small


def test_bag_of_words_does_not_shuffle(reviews):
    plan = plan_of(bag_of_words(reviews))
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_scan_with_enough_parallelism_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_shuffle_files_are_cleaned_up_between_slices(spark, configure):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(directory.getPath()) for directory in disk_block_manager.localDirs()
    ]

    def get_shuffle_files():
        return {
            file
            for directory in local_dirs
            for file in directory.glob("*/shuffle_*.data")
        }

    def check_cleanup_and_count(slice_df):
        # Spark deletes shuffle files asynchronously, so poll until they are gone.
        deadline = time.monotonic() + 10
        while get_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not get_shuffle_files() - existing_files
        return slice_df.groupBy("key").count()

    existing_files = get_shuffle_files()
    df = spark.range(300).selectExpr("nullif(id % 30, 0) AS key")
    configure({slices.SHUFFLE_SETTING: 800})
    counts_df = slices.group_in_slices(df, "key", check_cleanup_and_count)
    assert_same_rows(counts_df, [(key or None, 10) for key in range(30)])


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-2500, 2500).selectExpr("int(id) AS id")
    matched_rows = (
        build_key_filter(keys_df, 5000 * 112)
        .passing(spark.range(-2500, 50_000))
        .collect()
    )
    assert (
        set(range(-2500, 2500)) <= {row.id for row in matched_rows}
        and len(matched_rows) < 7500
    )
