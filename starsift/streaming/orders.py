"""TPC-H reports maintained incrementally from a stream of line items.

Line items may arrive arbitrarily late, so these aggregations have no watermark. Spark partially
aggregates each batch within its tasks before updating the state.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from starsift.operators import tpch
from starsift.operators.lookup import broadcast_if_small
from starsift.operators.totals import sum_by_keys
from starsift.sources.scratch import materialize
from starsift.sources.store import Replace, TableStore, Write
from starsift.streaming.sink import start_stream


def track_pricing_summary(
    lineitem: DataFrame,
    store: TableStore,
    shipped_by: date = tpch.SHIPPED_BY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``pricing_summary`` as TPC-H Q1 over the line items received so far."""
    report_df = tpch.pricing_report(
        tpch.pricing_totals(tpch.shipped(lineitem, shipped_by))
    )
    store.ensure({"pricing_summary": report_df.schema})

    def build_writes(full_report_df: DataFrame) -> list[Write]:
        return [Replace("pricing_summary", full_report_df)]

    return start_stream(
        report_df, store, build_writes, interval, "complete", rules=shipped_by
    )


def track_local_supplier_volume(
    lineitem: DataFrame,
    tables: Mapping[str, DataFrame],
    store: TableStore,
    region: str = tpch.REGION,
    start: date = tpch.YEAR_START,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``local_supplier_volume`` as TPC-H Q5 over the line items received so far.

    Orders are joined to customers once, before the stream starts. A static side that is too large
    to broadcast is bucketed, so that a micro-batch shuffles only its own line items.
    """
    lookups = tpch.local_trade(tables, region, start).for_repeated_use()
    store.ensure({"local_supplier_volume": "n_name string, revenue double"})

    def build_writes(batch_df: DataFrame) -> list[Write]:
        totals_df = sum_by_keys(
            store.read("local_supplier_volume"),
            lookups.revenue(batch_df),
            keys=["n_name"],
        )
        return [Replace("local_supplier_volume", totals_df)]

    line_items_df = lineitem.select(
        "l_orderkey", "l_suppkey", "l_extendedprice", "l_discount"
    )
    return start_stream(
        line_items_df, store, build_writes, interval, rules=(region, start)
    )


def track_large_orders(
    lineitem: DataFrame,
    store: TableStore,
    quantity: float = tpch.LARGE_QUANTITY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``large_orders`` as the orders whose total quantity so far exceeds ``quantity``.

    Any order may still receive line items, so state is kept for all orders, off-heap in RocksDB.
    """
    # An order can qualify, now or previously, only if its positive quantities exceed the threshold.
    candidates_df = (
        lineitem.groupBy("l_orderkey")
        .agg(
            F.sum("l_quantity").alias("sum_quantity"),
            count("*").alias("line_count"),
            expr("sum(greatest(l_quantity, 0))").alias("ceiling"),
        )
        .filter(col("ceiling") > quantity)
        .drop("ceiling")
    )
    store.ensure({"large_orders": candidates_df.schema})

    def build_writes(batch_df: DataFrame) -> list[Write]:
        updates_df = materialize(batch_df)
        updated_keys_df = broadcast_if_small(updates_df.select("l_orderkey"))
        unchanged_df = store.read("large_orders").join(
            updated_keys_df, "l_orderkey", "anti"
        )
        upserts_df = updates_df.filter(col("sum_quantity") > quantity)
        return [Replace("large_orders", unchanged_df.unionByName(upserts_df))]

    return start_stream(
        candidates_df, store, build_writes, interval, "update", rules=quantity
    )
