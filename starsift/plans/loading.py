"""Ingestion queries that land, extract, number and union reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import frequency, landing
from starsift.operators import corpus
from starsift.operators.landing import summarize_file_quality
from starsift.plans.inputs import get_review_paths
from starsift.sources.store import TableStore
from starsift.sources.tables import read_table, repartition_small_scan


def review_files_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land both review files as one object per record, then extract typed fields by name."""
    store = TableStore.temporary(spark)
    frequency.land_review_files(store, *get_review_paths(sf_dir))
    landed = corpus.union_train_test(*frequency.read_landed_reviews(store))
    return landed.select("data_mode", "review_id", "label", "text")


def landing_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five arbitrary raw records to spot-check a load."""
    return read_table(spark, sf_dir, "review_landing").limit(5)


def landing_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split raw records into typed reviews and quarantined rows, and report each one's status."""
    store = TableStore.temporary(spark)
    landing.extract_reviews(store, read_table(spark, sf_dir, "review_landing"))
    return landing.extraction_report(store)


def landing_file_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate and invalid records per staged file to trace bad data to its source."""
    return summarize_file_quality(
        repartition_small_scan(read_table(spark, sf_dir, "review_landing"))
    )


def landing_load_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load half of the staged files, resume in a second run, and return the per-file report."""
    staged = read_table(spark, sf_dir, "review_landing")
    initial_store = TableStore.temporary(spark)
    half_file_count = staged.select("file_name").distinct().count() // 2
    landing.load_staged_files(initial_store, staged, max_files=half_file_count)

    resumed_store = TableStore(spark, initial_store.root.path)
    landing.load_staged_files(resumed_store, staged)
    return landing.load_report(resumed_store)


def reviews_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lowest- and highest-rated tagged reviews, numbered from 1 within each split."""
    return corpus.prepare_tagged(read_table(spark, sf_dir, "tagged_reviews"))


def reviews_combine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union training and test reviews into one stored table, tagged by ``data_mode``."""
    train, test = (
        read_table(spark, sf_dir, name) for name in ("review_train", "review_test")
    )
    return frequency.combine_reviews(TableStore.temporary(spark), train, test)
