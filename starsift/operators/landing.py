"""Validation of raw semi-structured records, and conversion to and from typed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    to_variant_object,
    try_variant_get,
    when,
)

from starsift.functions import records

REVIEW_FIELDS = {"review_id": "bigint", "label": "int", "text": "string"}

STATUSES = ("ok", "malformed", "no_label", "bad_label")


def to_variant_objects(df: DataFrame) -> DataFrame:
    """Pack each row into an object keyed by column name, in a single variant column ``data``."""
    return df.select(to_variant_object(struct("*")).alias("data"))


def from_variant_objects(df: DataFrame) -> DataFrame:
    """Extract ``review_id, label, text`` from variant ``data``; null if missing or not castable."""
    return df.select(
        *(
            try_variant_get("data", f"$.{c}", dtype).alias(c)
            for c, dtype in REVIEW_FIELDS.items()
        )
    )


def validate_records(raw_df: DataFrame) -> DataFrame:
    """Add ``data_mode, label, text, status`` to records with a ``file_name`` and JSON ``data``.

    The status is the first match among ``malformed`` (not exactly one JSON object), ``no_label``,
    ``bad_label`` (not a rating from 0 to 4) and ``ok``. Text is optional. The raw ``data`` is kept
    only for records that will be quarantined.
    """
    record = col("_record")
    raw_label = col("_label")
    status = (
        when(record.isNull(), "malformed")
        .when(raw_label.isNull(), "no_label")
        .when(isnull("label"), "bad_label")
        .otherwise("ok")
    )
    typed_cols = {
        "data_mode": records.data_mode(col("file_name")),
        "label": records.as_rating(raw_label),
        "text": records.as_text(col("_text")),
    }
    return (
        raw_df.withColumn("_record", records.parse_object(col("data")))
        .withColumns(
            {f"_{name}": records.field(record, name) for name in ("label", "text")}
        )
        .withColumns(typed_cols)
        .withColumn("status", status)
        .withColumn("data", expr("IF(status = 'ok', NULL, data)"))
        .drop("_record", "_label", "_text")
    )


def summarize_file_quality(raw_df: DataFrame) -> DataFrame:
    """Count duplicate rows and distinct records per status for each staged file.

    Records are validated before deduplication to avoid shuffling the raw data.
    """
    deduplicated_df = (
        validate_records(raw_df).groupBy("file_name", "record_id", "status").count()
    )
    return deduplicated_df.groupBy("file_name").agg(
        count("*").alias("records"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *(count_if(col("status") == status).alias(status) for status in STATUSES),
    )


def get_valid_reviews(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation as typed reviews."""
    return validated_df.filter("status = 'ok'").select(
        "record_id", "data_mode", "label", "text"
    )


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their raw data and the status as reason."""
    return validated_df.filter("status != 'ok'").drop("label")
