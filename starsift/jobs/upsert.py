"""Maintain the current prediction for each review by upserting batches from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnotnull, lit, xxhash64

from starsift.operators.changes import (
    VERSION_KEY,
    detect_revision_changes,
    apply_changes,
)
from starsift.operators.naive_bayes import Model
from starsift.sources.id_ranges import IdRanges
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.store import Append, TableStore
from starsift.sources.tables import create_literal_df

SCHEMAS = {
    "predictions": "review_id bigint, revision int, predicted_score int, action string, load int",
    "withdrawn": "review_id bigint, revision int",
    "loads": "load int, digest string",
}


def upsert_predictions(store: TableStore, model: Model, batch_df: DataFrame) -> None:
    """Merge feed rows into ``predictions``: insert new, update edited and remove deleted reviews.

    Only changed reviews are scored, and only the id ranges affected by the batch are read and
    rewritten. ``withdrawn`` stores a tombstone revision for each review without a prediction, so a
    late-arriving older revision cannot reinsert it. A batch with the same version keys as an
    earlier one is skipped. Raises ``ValueError`` if the table was built with a different model.
    """
    if store.notes.get("model", model.stamp) != model.stamp:
        raise ValueError(
            f"the predictions in {store.root.path} were made by another model"
        )
    store.ensure(SCHEMAS)
    with scratch_scope(store.spark):
        keys = materialize(batch_df.select(*VERSION_KEY).distinct())
        log_entry = {
            "load": store.notes.get("last_load", 0) + 1,
            "digest": _digest(keys),
        }
        if (
            not store.read("loads")
            .filter(col("digest") == log_entry["digest"])
            .isEmpty()
        ):
            return
        ranges = IdRanges.touched_by(keys, store)
        predictions = ranges.read("predictions")
        tombstones = ranges.read("withdrawn")
        history = predictions.selectExpr(
            *VERSION_KEY, "'updated' AS action"
        ).unionByName(tombstones, allowMissingColumns=True)
        versions = batch_df.select(*VERSION_KEY, "is_deleted", "text")
        accepted_df, superseded_df = detect_revision_changes(versions, history)
        scored_df = model.predict(accepted_df.filter("NOT is_deleted"))
        changes = materialize(
            accepted_df.select(*VERSION_KEY, lit(log_entry["load"]).alias("load"))
            .join(scored_df.select("review_id", "predicted_score"), "review_id", "left")
            .join(superseded_df.select("review_id", "action"), "review_id", "left")
            .fillna("inserted", ["action"])
        )
        has_prediction = isnotnull("predicted_score")
        tables = {
            "predictions": apply_changes(predictions, changes, has_prediction),
            "withdrawn": apply_changes(tombstones, changes, ~has_prediction),
        }
        log_write = Append(
            "loads", create_literal_df(store.spark, [log_entry], SCHEMAS["loads"])
        )
        ranges.commit(tables, log_write, last_load=log_entry["load"], model=model.stamp)


def current_predictions(store: TableStore) -> DataFrame:
    """Return the predictions with the latest batch's action on each: inserted, updated or kept."""
    action_expr = (
        f"IF(load = {store.notes.get('last_load', 0)}, action, 'kept') AS last_action"
    )
    return store.read("predictions").selectExpr(
        *VERSION_KEY, "predicted_score", action_expr
    )


def _digest(versions: DataFrame) -> str:
    """Return a digest of the version keys that is independent of row order and file layout."""
    count, checksum = versions.agg(
        F.count("*"), bit_xor(xxhash64(*VERSION_KEY))
    ).first()
    return f"{count}:{checksum}"
