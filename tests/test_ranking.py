"""Test row numbering, running totals and top-N per group across multiple partitions."""

import pytest
from pyspark.sql.functions import col, desc

from starsift.operators.ranking import top_n_per_group, number_rows, with_running_totals
from tests.support import assert_same_rows, create_df, plan_of


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_row_numbers_are_consecutive_with_uneven_or_empty_partitions(spark):
    df = spark.range(0, 1000, 1, 10).filter("id BETWEEN 250 AND 420 OR id > 990")
    numbered_df = number_rows(df, "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 181))
    assert "Exchange" not in plan_of(numbered_df)


def test_row_numbers_follow_given_sort_order(spark):
    df = spark.range(0, 1009, 1, 7).select((col("id") * 389 % 1009).alias("value"))
    assert_same_rows(number_rows(df, "n", ["value"]), [(i, i + 1) for i in range(1009)])


def test_running_totals_span_partitions_and_include_ties(spark):
    rows = [(key % 37, key % 5) for key in range(300)]
    totals_df = with_running_totals(
        create_df(spark, rows, "step int, n bigint"), desc("step"), ["n"]
    )
    expected = [
        (step, n, sum(m for other_step, m in rows if other_step >= step))
        for step, n in rows
    ]
    assert_same_rows(totals_df, expected)
    assert "SinglePartition" not in plan_of(totals_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("side", col("id") % 2)
    top_df = top_n_per_group(df, ["side"], [desc("id")], 2, "place")
    assert_same_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "Partial" in plan_of(top_df).split("Exchange")[1]
