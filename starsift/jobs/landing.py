"""Load staged raw JSON records into a landing table, extract typed reviews and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from starsift.jobs.models import save_model
from starsift.operators import landing, naive_bayes
from starsift.operators.changes import filter_by_batch_keys, deduplicate_new_rows
from starsift.operators.profiles import PRESENCE
from starsift.operators.ranking import number_rows
from starsift.sources.schemas import SCHEMAS
from starsift.sources.scratch import materialize, scratch_scope
from starsift.sources.store import Append, Replace, TableStore

LOAD_SCHEMAS = {
    "landing": SCHEMAS["review_landing"],
    "loaded_files": "file_name string, rows_offered bigint",
}


def load_staged_files(
    store: TableStore,
    staged_df: DataFrame,
    max_files: int | None = None,
    files_per_commit: int = 100_000,
) -> int:
    """Append staged records to ``landing``, deduplicated by ``record_id``. Return the file count.

    Files are identified by ``file_name`` and loaded in name order. Each batch is committed
    atomically with its ``loaded_files`` entries, so a run that is interrupted, or reaches
    ``max_files``, can be restarted safely: files already loaded are skipped.
    """
    store.ensure(LOAD_SCHEMAS)
    staged_files = staged_df.groupBy("file_name").agg(count("*").alias("rows_offered"))
    pending_files = staged_files.join(store.read("loaded_files"), "file_name", "anti")
    file_queue = number_rows(pending_files, "place", order_by=["file_name"])
    num_files = (
        file_queue.count() if max_files is None else min(file_queue.count(), max_files)
    )

    for offset in range(0, num_files, files_per_commit):
        batch_end = min(offset + files_per_commit, num_files)
        batch_files = file_queue.filter(
            col("place").between(offset + 1, batch_end)
        ).drop("place")
        with scratch_scope(store.spark):
            batch_df = filter_by_batch_keys(staged_df, batch_files, ["file_name"])
            new_records = deduplicate_new_rows(
                batch_df, ["record_id"], store.get("landing")
            )
            store.commit(
                Append("landing", new_records), Append("loaded_files", batch_files)
            )
    return num_files


def load_report(store: TableStore) -> DataFrame:
    """Report the source row count and landing table statistics for each loaded file."""
    landing_stats = (
        store.read("landing")
        .groupBy("file_name")
        .agg(
            count("*").alias("records_loaded"),
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            F.sum(octet_length("data")).alias("data_bytes"),
        )
    )
    report = store.read("loaded_files").join(landing_stats, "file_name", "left")
    return report.fillna(0, ["records_loaded", "data_bytes"])


def extract_reviews(store: TableStore, raw_df: DataFrame) -> None:
    """Deduplicate, then overwrite ``reviews`` with valid rows and ``quarantine`` with the rest."""
    with scratch_scope(store.spark):
        validated_df = materialize(
            landing.validate_records(raw_df.dropDuplicates(["record_id"]))
        )
        store.commit(
            Replace("reviews", landing.get_valid_reviews(validated_df)),
            Replace("quarantine", landing.get_rejected_records(validated_df)),
        )


def extraction_report(store: TableStore) -> DataFrame:
    """Return every extracted or quarantined record with its status."""
    valid_df = store.read("reviews").withColumn("status", lit("ok"))
    combined_df = valid_df.unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    return combined_df.select(*valid_df.columns)


def run_landing_job(spark: SparkSession, landing_path: str, output: str) -> DataFrame:
    """Extract, train and predict from raw records, overwriting every table. Return predictions."""
    store = TableStore(spark, output)
    extract_reviews(
        store, spark.read.schema(SCHEMAS["review_landing"]).parquet(landing_path)
    )
    reviews = store.read("reviews")
    model = naive_bayes.train(reviews.filter("data_mode = 'train'"), PRESENCE)
    save_model(model, store)
    predictions = model.predict_labelled(
        reviews.filter("data_mode = 'test'"), keep=["record_id"]
    )
    store.commit(
        Replace(
            "predictions",
            predictions.select("record_id", "actual_score", "predicted_score"),
        )
    )
    return store.read("predictions")
