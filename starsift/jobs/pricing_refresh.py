"""Incrementally refresh a stored pricing summary without reprocessing old line items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.operators import tpch
from starsift.operators.totals import sum_by_keys
from starsift.sources.store import Replace, TableStore


def refresh_pricing_summary(
    store: TableStore, lineitem: DataFrame, cutoff: date
) -> DataFrame:
    """Refresh the summary through ``cutoff`` and return it with its watermark as ``cutoff_day``.

    The table stores sums and counts rather than averages, so line items shipped after the stored
    watermark can simply be added. The watermark is committed with the table, which makes the
    refresh idempotent.
    """
    stored_cutoff = store.notes.get("cutoff_day")
    watermark = date.fromisoformat(stored_cutoff) if stored_cutoff else None
    if watermark is None or cutoff > watermark:
        new_totals = tpch.pricing_totals(
            tpch.shipped(lineitem, by=cutoff, after=watermark)
        )
        totals = sum_by_keys(
            store.get("pricing_totals"), new_totals, keys=tpch.PRICING_KEYS
        )
        store.commit(
            Replace("pricing_totals", totals), notes={"cutoff_day": cutoff.isoformat()}
        )
        watermark = cutoff
    report = tpch.pricing_report(store.read("pricing_totals"))
    return report.select(lit(watermark).alias("cutoff_day"), "*")
