"""DuckDB reference SQL for the ingestion queries."""

from starsift.plans.inputs_sql import CHECKED_RECORDS

LOADED_REVIEWS = """
    SELECT 'train' AS data_mode, review_id, label, text FROM review_train
    UNION ALL SELECT 'test', review_id, label, text FROM review_test"""

EXTRACTED_RECORDS = f"SELECT * FROM {CHECKED_RECORDS}"

LOADED_FILES = """
    SELECT file_name, sum(copies)::BIGINT AS rows_offered, count(*) AS records_loaded,
           min(record_id) AS first_record_id, max(record_id) AS last_record_id,
           coalesce(sum(strlen(data)), 0)::BIGINT AS data_bytes
    FROM (SELECT *, count(*) AS copies FROM review_landing GROUP BY ALL) GROUP BY file_name"""

FILE_QUALITY = f"""
    SELECT file_name, count(DISTINCT record_id) AS records, count(*) - records AS repeated_rows,
           count(DISTINCT record_id) FILTER (status = 'ok') AS ok,
           count(DISTINCT record_id) FILTER (status = 'malformed') AS malformed,
           count(DISTINCT record_id) FILTER (status = 'no_label') AS no_label,
           count(DISTINCT record_id) FILTER (status = 'bad_label') AS bad_label
    FROM review_landing JOIN {CHECKED_RECORDS} USING (record_id) GROUP BY file_name"""

COMBINED_REVIEWS = f"""
    SELECT data_mode, label, text AS review FROM ({LOADED_REVIEWS}) WHERE label IN (0, 4)"""
