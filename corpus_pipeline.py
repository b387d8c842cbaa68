"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing the
``documents``, ``benchmark`` and ``labels`` tables. All stages but the last return rows of ``docs``
with the schema unchanged, regardless of column names. Each handles empty input, nulls,
duplicate rows and texts of any length.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift import build_session
from starsift.llm.decontamination import decontaminate
from starsift.llm.frames import materialize_with_cleanup
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.quality import filter_quality
from starsift.llm.queries import (
    fit_labelled_mixture,
    fit_labelled_references,
    read_corpus_table,
    token_checksums,
)
from starsift.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and null texts, and those dissimilar to the texts labelled clean."""
    return filter_quality(docs, fit_labelled_references(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the lowest id. Wordless texts are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with at least 5% benchmark overlap. Null texts are kept."""
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain mix. Identical rows are sampled identically."""
    return fit_labelled_mixture(docs, sf_dir).draw(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files and return each row's position, length and checksum in them."""
    return token_checksums(docs, folder)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("token_output", encode),
]


def select_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages but the last, materializing each result, and return the selected documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing token files to the scratch folder."""
    _, final_stage = STAGES[-1]
    return final_stage(spark, select_documents(spark, sf_dir), sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line, writing token files to the output folder."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args(argv)
    spark = build_session()
    docs = select_documents(spark, options.data_folder)
    checksums_df = encode(spark, docs, options.data_folder, options.output)
    checksums_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
