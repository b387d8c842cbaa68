"""SCD Type 2 history of each review's predicted sentiment.

Supports reproducing past reports and identifying the edits that changed a prediction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from starsift.operators.changes import (
    VERSION_KEY,
    filter_by_batch_keys,
    deduplicate_new_rows,
)
from starsift.operators.lookup import look_up
from starsift.operators.naive_bayes import Model
from starsift.operators.periods import build_validity_periods
from starsift.sources.id_ranges import RANGE_COLUMN, IdRanges
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.store import TableStore

_PERIOD_SCHEMA = (
    "review_id bigint, revision int, valid_from timestamp_ntz, valid_to timestamp_ntz"
)

SCHEMAS = {
    "history": f"{_PERIOD_SCHEMA}, predicted_score int, previous_score int",
    "absences": _PERIOD_SCHEMA,
}


def merge_history(store: TableStore, model: Model, batch: DataFrame) -> None:
    """Merge feed rows into ``history``, closing or correcting the affected validity periods.

    A version is valid from its ``received_at`` until that of any higher revision. Periods in which
    a review was deleted, or could not be scored, are stored in ``absences``. Batches may overlap,
    be replayed or arrive out of order. Only new versions are scored, and only their id ranges are
    read and rewritten. Raises ``ValueError`` if the table was built with a different model.
    """
    if store.notes.get("model", model.stamp) != model.stamp:
        raise ValueError(f"the history in {store.root.path} was made by another model")
    store.ensure(SCHEMAS)
    ranges = IdRanges.touched_by(batch, store)
    tables = {name: ranges.read(name) for name in SCHEMAS}
    existing_periods = tables["history"].unionByName(
        tables["absences"], allowMissingColumns=True
    )
    versions = batch.selectExpr(
        *VERSION_KEY, "received_at AS valid_from", "is_deleted", "text"
    )
    with scratch_scope(store.spark):
        new_versions = deduplicate_new_rows(versions, VERSION_KEY, existing_periods)
        version_columns = [*VERSION_KEY, "valid_from"]
        changed_ids = materialize(new_versions.select("review_id").distinct())
        if changed_ids.isEmpty():
            return
        predictions = model.predict(
            new_versions.filter("NOT is_deleted"), version_columns
        ).select(*version_columns, "predicted_score")
        deletions = new_versions.filter("is_deleted").select(
            *version_columns, lit(None)
        )
        existing_versions = filter_by_batch_keys(
            existing_periods, changed_ids, ["review_id"]
        ).select(predictions.columns)
        periods = build_validity_periods(
            materialize(predictions.union(deletions).union(existing_versions))
        )

        has_prediction = isnotnull("predicted_score")
        for (name, df), condition in zip(
            tables.items(), (has_prediction, ~has_prediction)
        ):
            unchanged_df = look_up(df, changed_ids, ["review_id"], how="anti")
            tables[name] = unchanged_df.union(
                periods.filter(condition).select(df.columns)
            )
        ranges.commit(tables, model=model.stamp)


def sentiment_history(store: TableStore) -> DataFrame:
    """Return each review's validity periods with ``predicted_score`` and ``previous_score``.

    ``valid_to`` is exclusive, and null for the current version.
    """
    return store.read("history").drop(RANGE_COLUMN)


def sentiment_as_of(store: TableStore, timestamp: datetime) -> DataFrame:
    """Return ``review_id``, ``revision`` and ``predicted_score`` as of ``timestamp``."""
    timestamp_literal = f"TIMESTAMP_NTZ '{timestamp}'"
    is_active = f"valid_from <= {timestamp_literal} AND (valid_to IS NULL OR valid_to > {timestamp_literal})"
    return (
        sentiment_history(store)
        .filter(is_active)
        .select(*VERSION_KEY, "predicted_score")
    )
