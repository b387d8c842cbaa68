"""Tests for TPC-H query edge cases and related jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from starsift.jobs.pricing_refresh import refresh_pricing_summary
from tests.support import create_df


def test_refresh_is_incremental_and_cutoff_never_decreases(spark, store):
    def create_lineitem_df(*days):
        rows = [
            (1, 1, 2.0, 1.0, 0.0, 0.0, "A", "F", datetime(1998, 1, day, 12))
            for day in days
        ]
        return create_df(spark, rows, "lineitem")

    def refresh(lineitem_df, cutoff_day):
        summary_df = refresh_pricing_summary(
            store, lineitem_df, date(1998, 1, cutoff_day)
        )
        return summary_df.select(
            F.day("cutoff_day"), "sum_qty", "avg_qty", "count_order"
        ).first()

    assert refresh(create_lineitem_df(1, 2, 3), 2) == (2, 4.0, 2.0, 2)
    assert refresh(create_lineitem_df(2, 2, 2, 3, 4), 3) == (3, 6.0, 2.0, 3)
    assert (
        refresh(create_lineitem_df(1, 2, 3, 4), 3)
        == refresh(create_lineitem_df(1), 1)
        == (3, 6.0, 2.0, 3)
    )
