"""Queries that run each corpus operator on a full dataset table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    xxhash64,
    zip_with,
)

from starsift.llm import warc
from starsift.llm.alignment import align_tokenizers
from starsift.llm.decontamination import find_contamination
from starsift.llm.domains import train_domain_classifier
from starsift.llm.frames import materialize_with_cleanup, store
from starsift.llm.language_model import score_texts, train_language_model
from starsift.llm.mixing import Mixture, MixtureConfig, fit_mixture
from starsift.llm.near_duplicates import find_near_duplicates
from starsift.llm.personal_data import PATTERN_KINDS, find_personal_data
from starsift.llm.quality import References, fit_references, evaluate_quality
from starsift.llm.repeats import remove_repeats
from starsift.llm.tagger import train_tagger
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_files import read_token_files, write_token_files
from starsift.llm.url_filter import UrlRule, filter_urls
from starsift.llm.whitening import fit_whitening, is_valid_vector
from starsift.sources.filesystem import Location
from starsift.sources.scratch import scratch_path, scratch_scope
from starsift.sources.tables import table_path

# Default tokenizer file under TOKENIZER_DIR, and its end-of-document token ID.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# Second tokenizer (same directory) used for alignment, and the model's context length in tokens.
OTHER_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512

# Embedding quantization steps per unit (rounding down), and the number of whitened components.
GRID_STEPS = 256
COMPONENTS = 4

# Host and path rules that take precedence over the block list.
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Downsample English relative to a raw crawl, exclude toxic content and never repeat a document.
MIXTURE_CONFIG = MixtureConfig(
    {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11, "toxic": 0}, size=0.7, max_rate=1
)

# Below this many input bytes per core, Spark creates fewer tasks than there are cores.
_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table. Repartition small ones, as text processing costs more than the shuffle."""
    path = table_path(data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = Location(spark, path).size() < num_cores * _BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    """Resolve ``filename`` against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap and the benchmark items it matches."""
    benchmark_df = spark.read.parquet(table_path(sf_dir, "benchmark"))
    contamination_df = find_contamination(
        read_corpus_table(spark, sf_dir, "documents"), benchmark_df
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document quality metrics and verdicts, relative to documents labelled clean."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    return evaluate_quality(docs_df, fit_labelled_references(docs_df, sf_dir))


def fit_labelled_references(docs_df: DataFrame, sf_dir: str) -> References:
    """Fit language references on the documents with ``quality = 1`` in the ``labels`` table."""
    labels_df = docs_df.sparkSession.read.parquet(table_path(sf_dir, "labels"))
    clean_ids = store(labels_df.filter("quality = 1").select("doc_id"), 0)
    candidates_df = clean_ids.screen(docs_df.select("doc_id", "text", "lang"), "doc_id")
    return fit_references(clean_ids.joined_to(candidates_df, "doc_id", "semi"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find repeated passages of at least 50 words and remove all but the first occurrence."""
    return remove_repeats(read_corpus_table(spark, sf_dir, "documents"))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum, read back from token files."""
    return token_checksums(spark.read.parquet(table_path(sf_dir, "documents")))


def token_checksums(docs_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files (to scratch by default) and return their offsets, lengths and checksums."""
    spark = docs_df.sparkSession
    output_dir = output_dir or scratch_path(spark, "tokens")
    write_token_files(docs_df, output_dir, tokenizer_path(), END_ID)
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_corpus_table(spark, sf_dir, "documents"), tokenizer_path()
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizers and report each document's token groups and how common its links are."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    alignment = align_tokenizers(
        docs_df, tokenizer_path(), tokenizer_path(OTHER_TOKENIZER_FILE)
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return alignment.agreement().withColumn("groups_sha256", digest).drop("groups")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit whitening on deduplicated embeddings and return one row per embedding and component.

    Values are quantized first. ``deviation`` is the exact squared distance from the mean times
    ``n**2``, where ``n`` is the number of distinct vectors. It is null on 64-bit overflow.
    """
    vector = col("embedding")
    quantized = transform(vector, lambda x: floor(GRID_STEPS * x.cast("double")))
    digest = struct(*(xxhash64(lit(seed), vector) for seed in range(2))).alias("digest")
    embeddings_df = spark.read.parquet(table_path(sf_dir, "embeddings")).filter(
        is_valid_vector(vector)
    )
    embeddings_df = embeddings_df.select("vec_id", quantized.alias("embedding"))
    distinct_df = materialize_with_cleanup(spark, embeddings_df.select(vector).distinct)
    whitening = fit_whitening(distinct_df.select(digest, vector), components=COMPONENTS)

    fitted_df = distinct_df.filter(size(vector) == len(whitening.mean))
    sums = (
        fitted_df.select(posexplode(vector))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    n, sums = lit(whitening.count).cast("long"), lit([s for _, s in sorted(sums)])
    centered = zip_with(
        vector, sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        centered, 0 * n, lambda acc, x: try_add(acc, try_multiply(x, x))
    )

    # Compute results once per distinct vector, then join them back to the input rows.
    deviations_df = fitted_df.select(digest, deviation.alias("deviation"))
    lookup = store(
        whitening.fitted_rows().join(deviations_df, "digest"), 64 + 8 * COMPONENTS
    )
    joined_df = lookup.joined_to(embeddings_df.select("vec_id", digest), "digest")
    return joined_df.select("vec_id", "deviation", posexplode(vector)).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(whitening.explained)[col("pos")].alias("explained"),
        lit(whitening.identity_error()).alias("identity_error"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise the archives and read back each page's record."""
    archive_dir = scratch_path(spark, "archives")
    with scratch_scope(spark):
        pages_df = read_corpus_table(spark, sf_dir, "pages")
        report_df = warc.normalise_archives(
            warc.write_archives(pages_df, scratch_path(spark, "streams")), archive_dir
        )
        if num_corrupt := report_df.filter("damage IS NOT NULL").count():
            raise OSError(f"{num_corrupt} archives could not be read to their end")
    records_df = warc.read_records(warc.read_index(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on about 6/7 of the corpus."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs_df.filter(~is_held_out))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, its sampling rate and whether it is sampled."""
    return fit_labelled_mixture(
        read_corpus_table(spark, sf_dir, "documents"), sf_dir
    ).rates()


def fit_labelled_mixture(
    docs_df: DataFrame, sf_dir: str, config: MixtureConfig = MIXTURE_CONFIG
) -> Mixture:
    """Fit a mixture using a domain classifier (toxic or language) trained on labelled documents."""
    corpus_df, labels_df = (
        docs_df.sparkSession.read.parquet(table_path(sf_dir, name))
        for name in ("documents", "labels")
    )
    labelled_df = labels_df.select("doc_id", "toxic").dropna().distinct()
    labelled_df = labelled_df.join(
        corpus_df.select("doc_id", "lang").distinct(), "doc_id"
    )
    domains_df = labelled_df.selectExpr(
        "doc_id", "if(toxic = 1, 'toxic', lang) AS domain"
    )
    return fit_mixture(docs_df, train_domain_classifier(corpus_df, domains_df), config)


def url_report(pages_df: DataFrame, block_list_df: DataFrame) -> DataFrame:
    """Return each page's verdict from ``URL_RULES``, or from the block list if no rule matches."""
    return filter_urls(pages_df, block_list_df, URL_RULES)


def personal_data_report(docs_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Return PII counts and spans per document, using a tagger trained on ``examples_df``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_pattern_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(docs_df, train_tagger(examples_df)).select(
        "doc_id",
        *(count_pattern_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )
