"""Exact candidate bucketing by prefix filtering, for documents that share most of their content.

Order all shingles by ascending document frequency. The first shingle that two similar sets share
must appear early in both, or too few would remain to meet the similarity threshold (Xiao, Wang, Lin
and Yu, 2008). A document therefore only needs to be indexed by its rarest shingles, and boilerplate
shared by all documents generates no candidates.

Shingles that occur in exactly the same documents would produce duplicate buckets, so they are
grouped into one passage, weighted by its shingle count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, xxhash64

from starsift.llm.frames import store
from starsift.llm.minhash import MinHashConfig, list_shingles
from starsift.llm.workers import map_batches
from starsift.sources.scratch import materialize


def prefix_buckets(
    texts_df: DataFrame, docs_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return each row of ``docs_df`` once for every ``bucket`` it belongs to.

    Any two similar documents from different components share a bucket in which at least one is not
    ``passive``. A document is passive in a bucket if it can only match shorter documents there.

    Args:
        texts_df: The ``sketch_id``, ``component`` and ``text`` of each document.
        docs_df: The ``sketch_id``, ``n_shingles`` and any additional columns of each document.
    """
    frequency_window = Window.partitionBy("sketch_id").orderBy(desc("users"), "bucket")
    passages_df = _shared_passages(texts_df, config).join(docs_df, "sketch_id")
    passages_df = passages_df.withColumn(
        "remaining", F.sum("weight").over(frequency_window)
    )
    # If this is the first passage two documents share, their overlap is at most ``remaining``,
    # which meets the threshold only if the other document has at most ``reach`` shingles.
    max_match_size = expr(
        f"({100 + config.percent} * remaining) DIV {config.percent} - n_shingles"
    )
    prefix_df = passages_df.filter(
        100 * max_match_size >= config.percent * col("n_shingles")
    )
    index_df = materialize(
        prefix_df.select("bucket", max_match_size.alias("reach"), *docs_df.columns)
    )

    bounds_df = index_df.groupBy("bucket").agg(
        F.min("n_shingles").alias("shortest"), F.max("reach").alias("farthest")
    )
    candidates_df = store(bounds_df.filter("shortest <= farthest"), 0).joined_to(
        index_df, "bucket", "inner"
    )
    candidates_df = candidates_df.filter("reach >= shortest AND n_shingles <= farthest")
    return candidates_df.selectExpr(
        "bucket", "reach < n_shingles AS passive", *docs_df.columns
    )


def _shared_passages(texts_df: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each document's passages that also occur in another component.

    ``users`` is the passage's document frequency, and ``weight`` is its shingle count.
    """
    schema = "sketch_id bigint, component bigint, shingle bigint"
    occurrences_df = materialize(
        map_batches(texts_df, partial(list_shingles, config), schema)
    )
    shingle_stats_df = occurrences_df.groupBy("shingle").agg(
        count("*").alias("users"),
        bit_xor(xxhash64("sketch_id")).alias("user_digest"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    passages_df = shingle_stats_df.filter("is_shared").groupBy("users", "user_digest")
    passages_df = passages_df.agg(
        F.min("shingle").alias("bucket"), count("*").alias("weight")
    )
    doc_buckets_df = occurrences_df.select("sketch_id", col("shingle").alias("bucket"))
    return store(passages_df.drop("user_digest"), 0).joined_to(
        doc_buckets_df, "bucket", "inner"
    )
