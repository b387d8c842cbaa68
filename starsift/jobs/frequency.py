"""End-to-end sentiment job: ingest both files, tag and union them, then train and predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import landing
from starsift.operators.corpus import MODES, tag_reviews
from starsift.operators.evaluation import accuracy
from starsift.operators.segments import train_and_predict
from starsift.sources.store import Append, TableStore
from starsift.sources.tables import require_columns, repartition_small_scan

COMBINED_SCHEMA = "data_mode string, label int, review string"


def land_review_files(store: TableStore, train_path: str, test_path: str) -> None:
    """Load both Parquet inputs, unfiltered, into new landing tables with one variant per record."""
    paths = dict(zip(MODES, (train_path, test_path)))
    inputs = {mode: store.spark.read.parquet(path) for mode, path in paths.items()}
    for mode, df in inputs.items():
        require_columns(df, ["label", "text"], paths[mode])
    store.create({f"landing_{mode}": "data variant" for mode in MODES})
    store.commit(
        *(
            Append(
                f"landing_{m}", landing.to_variant_objects(repartition_small_scan(df))
            )
            for m, df in inputs.items()
        )
    )


def read_landed_reviews(store: TableStore) -> list[DataFrame]:
    """Read the train and test landing tables as typed columns."""
    return [
        landing.from_variant_objects(store.read(f"landing_{mode}")) for mode in MODES
    ]


def combine_reviews(
    store: TableStore, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Recreate the ``combined`` table, append both inputs tagged by data mode, and return it."""
    store.create({"combined": COMBINED_SCHEMA})
    for mode, reviews in zip(MODES, (train_df, test_df)):
        store.commit(Append("combined", tag_reviews(reviews, mode)))
    return store.read("combined")


def run_frequency_job(
    spark: SparkSession, train_path: str, test_path: str, output: str
) -> DataFrame:
    """Run the job end to end and return the accuracy report."""
    store = TableStore(spark, output)
    land_review_files(store, train_path, test_path)
    return accuracy(
        train_and_predict(combine_reviews(store, *read_landed_reviews(store)))
    )
