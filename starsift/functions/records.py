"""Extract review fields from raw JSON. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# A valid JSON rating: a number equal to 0, 1, 2, 3 or 4, or one of those digits in quotes.
_RATING_JSON = r'^(?:(?:-?0|[1-4])(?:\.0+)?|"[0-4]")$'

# The staging folder of each data mode.
MODE_FOLDERS = {"train": "train_data/", "test": "test_data/"}


def parse_object(raw_json: Column) -> Column:
    """Parse ``raw_json`` as a variant, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of an array whose second element is the text's own checksum.
    """
    checksum = xxhash64(raw_json)
    wrapped = concat(lit("["), raw_json, lit(","), checksum.cast("string"), lit("]"))

    def unwrap_if_valid(pair: Column) -> Column:
        checksum_matches = try_variant_get(pair, "$[1]", "bigint") == checksum
        return when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))

    # Bind the result to a lambda variable so the JSON is parsed once despite being used twice.
    parsed = transform(array(try_parse_json(wrapped)), unwrap_if_valid)[0]
    return when(raw_json.rlike(r"^\s*\{"), parsed)


def field(record: Column, name: str) -> Column:
    """Extract a top-level field as a variant, or null if missing or JSON null. Case-sensitive."""
    value = try_variant_get(record, f"$.{name}", "variant")
    return when(~is_variant_null(value), value)


def as_rating(value: Column) -> Column:
    """Convert a variant to a 0-4 rating, or null. A cast would accept ``3.5`` and ``true``."""
    json_value = to_json(value)
    return when(
        json_value.rlike(_RATING_JSON),
        regexp_extract(json_value, "[0-4]", 0).cast("int"),
    )


def as_text(value: Column) -> Column:
    """Return a variant's string value, or null if it is not a string."""
    is_string = schema_of_variant(value) == "STRING"
    return when(is_string, try_variant_get(value, "$", "string"))


def data_mode(file_name: Column) -> Column:
    """Derive ``train`` or ``test`` from a file's staging folder, or null if neither matches."""
    return coalesce(
        *(
            when(file_name.startswith(folder), mode)
            for mode, folder in MODE_FOLDERS.items()
        )
    )
