"""Declared schemas of the input tables. Only columns read by at least one job are listed."""

SCHEMAS = {
    "review_train": (
        "review_id bigint, label int, text string, venue_id bigint, posted_at timestamp_ntz"
    ),
    "review_test": (
        "review_id bigint, label int, text string, venue_id bigint, posted_at timestamp_ntz"
    ),
    "tagged_reviews": "data_mode string, label int, review string, market string",
    "review_landing": "record_id bigint, file_name string, data string",
    "review_feed": (
        "review_id bigint, revision int, is_deleted boolean, label int, text string, "
        "venue_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "late_ratings": (
        "rating_id bigint, review_id bigint, label int, rated_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "lineitem": (
        "l_orderkey bigint, l_suppkey bigint, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
        "l_shipdate timestamp_ntz"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "customer": "c_custkey bigint, c_name string, c_nationkey int",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
}

# Column types for external review files, which do not need a key or a venue.
REVIEW_FILE_COLUMNS = {"review_id": "bigint", "label": "bigint", "text": "string"}
