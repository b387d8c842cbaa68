"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its k-gram with the minimum hash. Identical windows select
the same k-gram at the same offset, so joining on fingerprints and extending each hit word by word
finds every shared window using only a fraction of the k-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    expr,
    ifnull,
    inline,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from starsift.llm import frames
from starsift.llm import words as W
from starsift.llm.expressions import merge_spans, total_span_length
from starsift.llm.frames import MaterializedFrame, store
from starsift.llm.workers import Batches, map_batches
from starsift.sources.scratch import materialize

# A bitmap of benchmark fingerprints filters out nearly all non-matches before the join. Reaching
# this size cap raises the false positive rate but does not affect the results.
_MAX_BITMAP_WORDS = 2**22

_FINGERPRINTS_SCHEMA = (
    "fingerprints array<struct<fingerprint: bigint, at: bigint, "
    "before: array<binary>, gram: array<binary>, after: array<binary>>>"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Parameters for contamination detection.

    Attributes:
        window: Window size in words. Every match this long between a document and an item is found.
        gram: Number of words per fingerprint k-gram. Affects performance only.
        percent: Minimum percentage of matched words for a document to count as contaminated.
    """

    window: int = 13
    gram: int = 8
    percent: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find the passages of ``benchmark`` (``item_id``, ``text``) in each row of ``docs``.

    Words are runs of ASCII alphanumeric or non-ASCII characters, with ``A-Z`` lower-cased. An item
    shorter than the window must match in full. The result has ``doc_id``, ``n_words``, ``n_hit``,
    the matched words as ``spans`` (zero-based, end exclusive), the sorted ``item_ids``, and
    ``contaminated``.

    Null and empty texts have no words and never match. Each row is evaluated independently on its
    full text, even if its id is null or duplicated. Rows with the same ``item_id`` count as one
    item; an item with a null id can match but is omitted from ``item_ids``. Other columns are
    ignored, and either input may be empty.
    """
    return _build_report(docs, benchmark, rules).select("key.doc_id", "*").drop("key")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, keeping all columns."""
    flagged_keys = store(
        _build_report(docs, benchmark, rules)
        .filter("contaminated")
        .select("key")
        .distinct()
    )
    return flagged_keys.joined_in_place(frames.pack_rows(docs), "key", "anti").select(
        "row.*"
    )


def _build_report(
    docs: DataFrame, benchmark: DataFrame, rules: WinnowingConfig
) -> DataFrame:
    items = map_batches(
        benchmark.select("item_id", "text"),
        partial(_fingerprint_items, rules),
        f"item_id {dict(benchmark.dtypes)['item_id']}, length int, {_FINGERPRINTS_SCHEMA}",
    )
    items = items.select("item_id", "length", inline("fingerprints")).distinct()
    context = array_join(
        concat("before", "gram", "after").cast("array<string>"), " " * 16
    )
    index = store(items, 96 + octet_length(context))
    lengths = [row.length for row in index.rows.select("length").distinct().collect()]

    doc_fingerprints = map_batches(
        frames.keyed_texts(docs),
        partial(_fingerprint_documents, rules, lengths, _broadcast_bitmap(index)),
        f"{frames.KEY_SCHEMA}, n_words bigint, {_FINGERPRINTS_SCHEMA}",
    )
    doc_fingerprints = materialize(doc_fingerprints)
    hits = _join_and_extend_hits(
        doc_fingerprints.select("key", explode("fingerprints").alias("own")), index
    )
    hits_by_doc = hits.groupBy("key").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hits_by_doc = store(hits_by_doc, 64 + 32 * (size("spans") + size("item_ids")))

    spans, item_ids = (ifnull(name, array()) for name in ("spans", "item_ids"))
    n_hit = total_span_length(spans)
    return hits_by_doc.joined_to(
        doc_fingerprints.select("key", "n_words"), "key"
    ).select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rules.percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _join_and_extend_hits(
    fingerprints: DataFrame, index: MaterializedFrame
) -> DataFrame:
    """Join on fingerprint, extend each hit in both directions, and keep full-window matches."""

    def match_length(side: str) -> Column:
        is_equal = zip_with(
            f"own.{side}", side, lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(is_equal, False), False) - 1

    keyed = fingerprints.withColumn("fingerprint", col("own.fingerprint"))
    hits = index.joined_to(keyed, "fingerprint", "inner").select(
        "key",
        "item_id",
        when(col("own.gram") == col("gram"), col("length")).alias("needed"),
        (col("own.at") - match_length("before")).alias("start"),
        (col("own.at") + size("gram") + match_length("after")).alias("end"),
    )
    return hits.filter(col("end") - col("start") >= col("needed"))


def _broadcast_bitmap(index: MaterializedFrame) -> Broadcast:
    n_slots = min(_MAX_BITMAP_WORDS, 1 << (64 * index.count).bit_length())
    slot = shiftright("fingerprint", 6).bitwiseAND(n_slots - 1).alias("slot")
    bits = expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    bits_by_slot = index.rows.groupBy(slot).agg(bits).toArrow()
    bitmap = np.zeros(n_slots, np.int64)
    bitmap[bits_by_slot["slot"].to_numpy()] = bits_by_slot["bits"].to_numpy()
    return index.rows.sparkSession.sparkContext.broadcast(bitmap)


def _fingerprint_items(rules: WinnowingConfig, batches: Batches) -> Iterator[Sequence]:
    for chunk in W.chunks(batches):
        words = W.Words(chunk["text"], W.NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, rules.window)
        candidates = _winnow(words, np.unique(lengths[lengths > 0]), rules.gram)
        positions, window_sizes, _ = candidates
        fingerprints = candidates[:, window_sizes == lengths[words.owners[positions]]]
        yield chunk["item_id"], lengths, _with_context(words, fingerprints, rules.gram)


def _fingerprint_documents(
    rules: WinnowingConfig, lengths: Sequence[int], bitmap: Broadcast, batches: Batches
) -> Iterator[Sequence]:
    bits = bitmap.value
    for chunk in W.chunks(batches):
        words = W.Words(chunk["text"], W.NOT_ALPHANUMERIC)
        fingerprints = _winnow(words, lengths, rules.gram)
        hashes = fingerprints[2]
        in_bitmap = bits[(hashes >> 6) & (len(bits) - 1)] >> (hashes & 63) & 1 == 1
        yield chunk["key"], words.counts, _with_context(
            words, fingerprints[:, in_bitmap], rules.gram
        )


def _winnow(words: W.Words, lengths: Sequence[int], max_gram_size: int) -> np.ndarray:
    """Return the fingerprints for ``lengths`` as three rows: position, window length and hash."""
    hashes = words.hashes(fold_case=True)
    fingerprints = [np.zeros((3, 0), np.int64)]
    for length in lengths:
        gram_size = min(max_gram_size, length)
        gram_hashes = W.ngram_hashes(hashes, gram_size).view(np.int64)
        argmins = W.sliding_argmin(gram_hashes, length - gram_size + 1)[
            words.window_starts(length)
        ]
        positions = argmins[W.run_starts(argmins)]
        fingerprints.append(
            np.stack(
                [
                    positions,
                    np.full(len(positions), length),
                    gram_hashes[positions] ^ length,
                ]
            )
        )
    return np.hstack(fingerprints)


def _with_context(
    words: W.Words, fingerprints: np.ndarray, max_gram_size: int
) -> pa.Array:
    """Group fingerprints by text and attach the context words within a window on either side."""
    positions, window_sizes, hashes = fingerprints[
        :, np.argsort(fingerprints[0], kind="stable")
    ]
    doc_idx = words.owners[positions]
    gram_sizes = np.minimum(max_gram_size, window_sizes)
    boundaries = np.append(np.stack([words.starts, words.ends], 1), len(words.data))
    words_and_gaps = W.to_binary(words.data.lower(), boundaries)

    def gather_words(
        starts: np.ndarray, counts: np.ndarray, direction: int
    ) -> pa.Array:
        indices = np.repeat(starts, counts) + direction * W.concat_ranges(0, counts)
        return pa.ListArray.from_arrays(
            W.counts_to_offsets(counts), words_and_gaps.take(2 * indices)
        )

    n_before = positions - words.bounds[doc_idx]
    n_after = words.bounds[doc_idx + 1] - positions - gram_sizes
    return W.to_lists(
        np.bincount(doc_idx, minlength=len(words.counts)),
        fingerprint=hashes,
        at=n_before,
        before=gather_words(
            positions - 1, np.minimum(window_sizes - gram_sizes, n_before), -1
        ),
        gram=gather_words(positions, gram_sizes, 1),
        after=gather_words(
            positions + gram_sizes, np.minimum(window_sizes - gram_sizes, n_after), 1
        ),
    )
