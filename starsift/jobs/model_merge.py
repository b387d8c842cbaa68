"""Update a model incrementally from a feed of review inserts, updates and deletes."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starsift.operators.changes import (
    detect_revision_changes,
    to_signed_changes,
    apply_changes,
)
from starsift.operators.counting import class_counters, count_columns, count_words
from starsift.operators.naive_bayes import Model, fit
from starsift.operators.profiles import PRESENCE, Profile
from starsift.operators.totals import sum_by_keys
from starsift.sources.id_ranges import IdRanges
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.store import Truncate, Replace, TableStore, Write

_VERSIONS_SCHEMA = (
    "review_id bigint, revision int, is_deleted boolean, label int, text string"
)


def initialize_model(
    store: TableStore, reviews: DataFrame, profile: Profile = PRESENCE
) -> None:
    """Store the initial word counts and reset any feed state. The corpus is never read again."""
    with scratch_scope(store.spark):
        writes = _build_count_writes(count_words(reviews, profile), profile)
        store.commit(
            *writes,
            Truncate("versions", _VERSIONS_SCHEMA),
            notes={"profile": asdict(profile)},
        )


def merge_feed(store: TableStore, batch: DataFrame) -> None:
    """Add the word counts of a batch's newer versions and subtract those of superseded versions.

    The ``versions`` table stores each review's current version and its contribution; only the id
    ranges affected by the batch are read and rewritten. Only higher revisions are accepted, so
    batches may overlap, be replayed or arrive out of order.
    """
    profile = Profile(**store.notes["profile"])
    ranges = IdRanges.touched_by(batch, store)
    existing_versions = ranges.read("versions")
    is_training_row = col("label").isin(*profile.classes) & ~col("is_deleted")
    text = when(is_training_row, col("text")).alias("text")
    versions = batch.select("review_id", "revision", "is_deleted", "label", text)
    with scratch_scope(store.spark):
        accepted_df, superseded_df = detect_revision_changes(
            versions, existing_versions
        )
        if accepted_df.isEmpty():
            return
        counters = class_counters(profile, col("sign"))
        count_deltas = count_words(
            to_signed_changes(accepted_df, superseded_df), profile, counters=counters
        )
        has_occurrences = " + ".join(count_columns(profile)) + " > 0"
        counts = sum_by_keys(store.read("counts"), count_deltas, keys=["word"]).filter(
            has_occurrences
        )
        updated_tables = {"versions": apply_changes(existing_versions, accepted_df)}
        ranges.commit(updated_tables, *_build_count_writes(counts, profile))


def load_merged_model(store: TableStore) -> Model:
    """Fit a model from the latest counts. Likelihoods are not stored: any batch changes all."""
    return fit(store.read("counts"), Profile(**store.notes["profile"]))


def _build_count_writes(counts: DataFrame, profile: Profile) -> list[Write]:
    counts = materialize(counts)
    model = fit(counts, profile)
    return [
        Replace("counts", counts),
        Replace("priors", model.priors()),
        Replace("class_word_totals", model.class_word_totals()),
        Replace("vocabulary_size", model.vocabulary_size()),
    ]
