"""Passage-level deduplication using a sparse suffix array over words.

Only suffixes at minimizer positions are sampled, about one in sixteen. Sampling is content-defined,
so every occurrence of a passage yields the same suffixes. Those with a duplicate prefix are sorted,
then adjacent suffixes are compared and their matches extended to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    ifnull,
    size,
    struct,
    when,
)

from starsift.llm import frames, suffixes
from starsift.llm import words as W
from starsift.llm.expressions import merge_spans, total_span_length
from starsift.llm.frames import KEY_SCHEMA, store
from starsift.llm.suffixes import SuffixSamplingConfig
from starsift.llm.workers import Batches, map_batches
from starsift.sources.scratch import materialize

# Target number of suffixes per sort block. More frequent prefixes are salted across several blocks.
BLOCK_SUFFIXES = 2048

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def remove_repeats(
    docs_df: DataFrame, rules: SuffixSamplingConfig = SuffixSamplingConfig()
) -> DataFrame:
    """Deduplicate long passages in ``docs_df`` (``doc_id``, ``text``), keeping first occurrences.

    Words are split on ASCII whitespace and compared without normalization. A word is repeated if
    it is part of ``min_words`` consecutive words that also occur elsewhere, in any document
    including its own. It is removed if they also occur earlier: in a document with a lower ID, or
    at an earlier position in the same text.

    Each output row has ``n_words``, ``n_repeated_words``, ``n_removed_words``, the repeated and
    removed spans (zero-based word indices, end exclusive), and its ``text`` without the removed
    words and their trailing whitespace.

    Null, empty and short texts are returned unchanged. Rows with the same ID and text count as one
    document and get the same result. Null IDs sort first, and ties on ID are broken by text hash.
    Other columns are ignored, and empty input produces an empty result.
    """
    texts = frames.keyed_texts(docs_df)
    spans = frames.materialize_with_cleanup(
        docs_df.sparkSession, partial(_spans_by_document, texts, rules)
    )
    spans = store(spans, 96 + 32 * (size("repeated") + size("removed")))
    span_cols = (
        ifnull(name, array()).alias(f"{name}_spans") for name in ("repeated", "removed")
    )
    deduplicated_df = map_batches(
        spans.joined_to(texts, "key").select("key.doc_id", "text", *span_cols),
        _remove_spans,
        f"doc_id bigint, n_words bigint, repeated_spans {_SPANS_SCHEMA}, removed_spans {_SPANS_SCHEMA}, "
        "text string",
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        total_span_length("repeated_spans").alias("n_repeated_words"),
        total_span_length("removed_spans").alias("n_removed_words"),
        *deduplicated_df.columns[2:],
    )


def _spans_by_document(texts: DataFrame, rules: SuffixSamplingConfig) -> DataFrame:
    compared_df = map_batches(
        _suffix_array(texts, rules),
        partial(suffixes.compare, rules),
        f"{KEY_SCHEMA}, start bigint, end bigint, later boolean, window bigint",
    )
    compared_df = materialize(compared_df)
    local_repeats_df = compared_df.filter("window IS NULL").drop("window")
    repeats_df = local_repeats_df.unionByName(
        _find_cross_bucket_repeats(compared_df.filter("window IS NOT NULL"))
    )
    span = struct("start", "end")
    return repeats_df.groupBy("key").agg(
        merge_spans(collect_set(span)).alias("repeated"),
        merge_spans(collect_set(when(col("later"), span))).alias("removed"),
    )


def _suffix_array(texts: DataFrame, rules: SuffixSamplingConfig) -> DataFrame:
    """Return sampled suffixes, partitioned by prefix hash and sorted by the words after the prefix.

    A suffix with a unique prefix cannot match any other, so its words are never shuffled.
    """
    schema = f"{KEY_SCHEMA}, prefix bigint, n bigint"
    prefix_counts_df = materialize(
        map_batches(texts, partial(suffixes.count_prefixes, rules), schema)
    )
    duplicate_prefixes_df = (
        prefix_counts_df.groupBy("prefix").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    bucket_counts = store(
        duplicate_prefixes_df.select(
            "prefix", ceil(col("n") / BLOCK_SUFFIXES).alias("lanes")
        ),
        0,
    )
    candidates_df = bucket_counts.joined_to(
        prefix_counts_df.select("key", "prefix"), "prefix", "inner"
    ).groupBy("key")
    candidates_df = candidates_df.agg(
        collect_set(struct("prefix", "lanes")).alias("shared")
    )
    candidates_df = candidates_df.selectExpr(
        "key", "shared.prefix AS prefixes", "shared.lanes AS lanes"
    )
    suffixes_df = map_batches(
        store(candidates_df, 96 + 16 * size("lanes")).joined_to(texts, "key", "inner"),
        partial(suffixes.spell, rules),
        f"block bigint, dealt_prefix bigint, {KEY_SCHEMA}, at bigint, least_left bigint, "
        "most_left bigint, left binary, right binary",
    )
    return suffixes_df.repartition("block").sortWithinPartitions("block", "right")


def _find_cross_bucket_repeats(first_occurrences_df: DataFrame) -> DataFrame:
    """Filter each salt bucket's first occurrences to windows that also occur in another bucket."""
    position = struct("key", "start")
    bounds = first_occurrences_df.groupBy("window").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    bounds = store(bounds.filter("first != last").drop("last"), 64).joined_to(
        first_occurrences_df, "window", "inner"
    )
    return bounds.select(
        "key", "start", "end", (position != col("first")).alias("later")
    )


def _remove_spans(batches: Batches) -> Iterator[Sequence]:
    for chunk in W.chunks(batches):
        words, spans = W.Words(chunk["text"]), chunk["removed_spans"]
        doc_idx = np.repeat(np.arange(len(chunk)), spans.value_lengths())
        start_word, end_word = (
            words.bounds[doc_idx] + bound.to_numpy()
            for bound in spans.flatten().flatten()
        )
        starts = words.starts[start_word]
        ends = np.minimum(
            np.append(words.starts, len(words.data))[end_word],
            words.offsets[doc_idx + 1],
        )
        data = np.delete(
            np.frombuffer(words.data, np.uint8), W.concat_ranges(starts, ends - starts)
        )
        bytes_removed = np.bincount(doc_idx, ends - starts, len(chunk)).astype(np.int64)
        texts = W.to_binary(
            data, words.offsets - W.counts_to_offsets(bytes_removed)
        ).cast(pa.string())
        texts = pc.if_else(chunk["text"].is_valid(), texts, None)
        yield chunk["doc_id"], words.counts, chunk["repeated_spans"], spans, texts
