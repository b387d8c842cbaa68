"""Promote a retrained model only if its test accuracy is at least that of the active model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starsift.jobs.models import load_model, save_model
from starsift.operators.changes import VERSION_KEY
from starsift.operators.naive_bayes import Model
from starsift.sources.scratch import scratch_scope
from starsift.sources.store import Append, Replace, TableStore, Write
from starsift.sources.tables import create_literal_df

DECISIONS_SCHEMA = "model_version int, correct bigint, rival_version int, rival_correct bigint, released boolean"


def release_model(
    store: TableStore, candidate: Model, test_df: DataFrame, reviews: DataFrame
) -> bool:
    """Save ``candidate`` as the next model version and return whether it was promoted.

    The first version is always promoted. Later ones must make at least as many correct predictions
    on ``test_df`` as the active version. On promotion, all current ``reviews`` are rescored, and
    ``first_prediction`` preserves the prediction from version 1. The ``decisions`` entry, the
    active version and the ``predictions`` table are committed atomically, so readers never see an
    inconsistent state.
    """
    version = store.notes.get("last_version", 0) + 1
    baseline_version = store.notes.get("version_in_use")
    save_model(candidate, _model_store(store, version))
    with scratch_scope(store.spark):
        candidate_correct = _count_correct_predictions(candidate, test_df)
        baseline_correct = (
            None
            if baseline_version is None
            else _count_correct_predictions(load_active_model(store), test_df)
        )
        released = baseline_correct is None or candidate_correct >= baseline_correct
        decision = {
            "model_version": version,
            "correct": candidate_correct,
            "rival_version": baseline_version,
            "rival_correct": baseline_correct,
            "released": released,
        }
        decision_df = create_literal_df(store.spark, [decision], DECISIONS_SCHEMA)
        writes: list[Write] = [Append("decisions", decision_df)]
        if released:
            writes.append(
                Replace(
                    "predictions", _rescore_reviews(store, candidate, version, reviews)
                )
            )
        active_version = version if released else baseline_version
        store.commit(
            *writes, notes={"last_version": version, "version_in_use": active_version}
        )
    return released


def load_active_model(store: TableStore) -> Model:
    """Load the model that produced the stored predictions."""
    return load_model(_model_store(store, store.notes["version_in_use"]))


def _model_store(store: TableStore, version: int) -> TableStore:
    return TableStore(store.spark, f"{store.root.path}/models/{version}")


def _count_correct_predictions(model: Model, test_df: DataFrame) -> int:
    return (
        model.predict_labelled(test_df).filter("predicted_score = actual_score").count()
    )


def _rescore_reviews(
    store: TableStore, model: Model, version: int, reviews: DataFrame
) -> DataFrame:
    scored_df = model.predict(reviews, VERSION_KEY).select(
        *VERSION_KEY, lit(version).alias("model_version"), "predicted_score"
    )
    if version == 1:
        return scored_df.withColumn("first_prediction", col("predicted_score"))
    first_predictions = store.read("predictions").select(
        "review_id", "first_prediction"
    )
    return scored_df.join(first_predictions, "review_id", "left")
