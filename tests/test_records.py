"""Test parsing and validation of synthetic raw JSON records, many intentionally invalid."""

from starsift.operators import landing
from tests.support import assert_same_rows, create_df, plan_of

RECORDS = {
    '{"label": 4, "text": "a \\"b\\"\\n\\u00e9"}': (4, 'a "b"\né', "ok"),
    ' \n{"text":"","label":0} ': (0, "", "ok"),
    '{"label": 4.0}': (4, None, "ok"),
    '{"label": 3e0, "text": null}': (3, None, "ok"),
    '{"label": -0.0, "text": 12}': (0, None, "ok"),
    '{"label": "2", "text": ["x"]}': (2, None, "ok"),
    '{"meta": {"label": 1, "text": "inner"}, "label": 4}': (4, None, "ok"),
    "{}": (None, None, "no_label"),
    '{"label": null, "text": "kept"}': (None, "kept", "no_label"),
    '{"Label": 4, "TEXT": "other case"}': (None, None, "no_label"),
    '{"label": 3.5}': (None, None, "bad_label"),
    '{"label": 4.00000000000000000001}': (None, None, "bad_label"),
    '{"label": 5}': (None, None, "bad_label"),
    '{"label": -1}': (None, None, "bad_label"),
    '{"label": 4294967300}': (None, None, "bad_label"),
    '{"label": true}': (None, None, "bad_label"),
    '{"label": "4.0"}': (None, None, "bad_label"),
    '{"label": "4\\n"}': (None, None, "bad_label"),
    '{"label": "null"}': (None, None, "bad_label"),
    '{"label": [4]}': (None, None, "bad_label"),
    None: (None, None, "malformed"),
    "": (None, None, "malformed"),
    "null": (None, None, "malformed"),
    '[{"label": 4}]': (None, None, "malformed"),
    '{"label": 4, "text": "cut': (None, None, "malformed"),
    '{"label": 4,}': (None, None, "malformed"),
    "{'label': 4}": (None, None, "malformed"),
    '{"label": NaN}': (None, None, "malformed"),
    '{"label": 4} trailing': (None, None, "malformed"),
    '{"label": 4}{"label": 0}': (None, None, "malformed"),
    '{"label": 4}, 1': (None, None, "malformed"),
    '{"label": 4}]': (None, None, "malformed"),
    '{"a":' * 5000: (None, None, "malformed"),
}


def test_validation_extracts_fields_and_assigns_status(spark):
    raw_df = create_df(
        spark, [(key, "a", data) for key, data in enumerate(RECORDS)], "review_landing"
    )
    validated_df = landing.validate_records(raw_df)
    expected = [(key, *fields) for key, fields in enumerate(RECORDS.values())]
    assert_same_rows(
        validated_df.select("record_id", "label", "text", "status"), expected
    )
    expected_rejected = [
        (data, status) for data, (_, _, status) in RECORDS.items() if status != "ok"
    ]
    assert_same_rows(
        landing.get_rejected_records(validated_df).select("data", "status"),
        expected_rejected,
    )


def test_data_mode_is_derived_from_file_name_prefix(spark):
    modes = {"train_data/a": "train", "test_data/a": "test"}
    modes |= dict.fromkeys(["x/test_data/", "trainXdata/"])
    raw_df = create_df(
        spark, [(1, file_name, "{}") for file_name in modes], "review_landing"
    )
    assert_same_rows(
        landing.validate_records(raw_df).select("file_name", "data_mode"), modes.items()
    )


def test_each_record_is_parsed_once(spark, awkward_folder):
    raw_df = spark.read.parquet(f"{awkward_folder}/review_landing.parquet")
    assert plan_of(landing.validate_records(raw_df)).count("parseJson") == 1


def test_variant_round_trip_is_lossless(spark):
    rows = [(2**62, -1, ' "A\\b"\t😀 '), (1, None, ""), (2, 4, None), (3, 0, "null")]
    assert_same_rows(
        landing.from_variant_objects(
            landing.to_variant_objects(create_df(spark, rows))
        ),
        rows,
    )
