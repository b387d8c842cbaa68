"""Streaming ingestion of raw JSON records into tagged reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsift.operators import landing
from starsift.operators.counting import filter_labelled
from starsift.operators.profiles import FREQUENCY, Profile
from starsift.sources.scratch import materialize
from starsift.sources.store import Append, TableStore, Write
from starsift.streaming.sink import start_stream
from starsift.streaming.state import deduplicate_stream

SCHEMAS = {
    "tagged_reviews": "record_id bigint, data_mode string, label int, review string",
    "quarantine": (
        "record_id bigint, file_name string, data string, data_mode string, text string, "
        "status string"
    ),
}


def ingest_records(
    raw: DataFrame,
    store: TableStore,
    profile: Profile = FREQUENCY,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid records to ``tagged_reviews`` and invalid ones to ``quarantine``, deduplicated.

    Valid records are dropped if their label is not one of the profile's classes, or if they come
    from neither the training nor the test folder.
    """
    store.ensure(SCHEMAS)

    def build_writes(batch_df: DataFrame) -> list[Write]:
        validated_df = materialize(batch_df)
        reviews_df = filter_labelled(
            landing.get_valid_reviews(validated_df), profile
        ).filter("data_mode IS NOT NULL")
        return [
            Append("tagged_reviews", reviews_df.withColumnRenamed("text", "review")),
            Append("quarantine", landing.get_rejected_records(validated_df)),
        ]

    records_df = deduplicate_stream(landing.validate_records(raw), ["record_id"])
    return start_stream(records_df, store, build_writes, interval, rules=profile)
