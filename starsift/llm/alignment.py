"""Align the tokens produced by two tokenizers, A and B, for the same texts.

Tokens with overlapping byte spans form a group, and groups are labelled by pointer jumping. The
last A token and last B token of a group end at the same offset and form a link. Corpus-wide link
counts give the best A id for each B id, a mapping needed for cross-tokenizer distillation and
vocabulary transfer.

Texts are encoded and aligned once, then materialized. Only id pair counts are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, nullif, try_validate_utf8

from starsift.llm import words as W
from starsift.llm.spelled_tokens import TokenizerFile, split_at_word_boundaries
from starsift.llm.workers import Batches, get_or_create_cached, map_batches
from starsift.sources.scratch import materialize

# Intermediate arrays are tens of times larger than the text. To bound memory, long texts are split
# at guaranteed group boundaries and aligned in segments of about STRETCH_BYTES, then read back
# STRETCH_GROUPS groups at a time.
STRETCH_BYTES = W.CHUNK_BYTES // 4
STRETCH_GROUPS = 2**18

# Each side stores its ids in the narrowest integer type that fits its vocabulary, plus a bitmap
# marking the last token of each group.
_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, ids_a binary, closes_a binary, "
    "n_b bigint, ids_b binary, closes_b binary"
)

# Separator after an id in serialized groups: within a side, after A, after B, and at end of text.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True)
class Alignment:
    """The materialized tokens and alignment groups of a corpus."""

    stored: DataFrame

    def tokens(self) -> DataFrame:
        """Return ``doc_id``, ``ids_a``, ``ids_b`` and each token's zero-based group index."""
        array_fields = (
            f"{name}_{side} array<int>" for side in "ab" for name in ("ids", "groups")
        )
        return map_batches(
            self.stored, _list_tokens, f"doc_id bigint, {', '.join(array_fields)}"
        )

    def link_counts(self) -> DataFrame:
        """Return the link ``count`` and ``is_best`` flag for each (``a_id``, ``b_id``) pair.

        ``is_best`` marks the most frequent pair for each B id, including ties. One linked token is
        always a suffix of the other, so the row count is at most twice the combined byte length of
        the two vocabularies, regardless of corpus size.
        """
        partial_counts = map_batches(
            self.stored, _count_links, "a_id int, b_id int, count bigint"
        )
        totals = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("count").alias("count")
        )
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return totals.withColumn("is_best", col("count") == max_count)

    def agreement(self) -> DataFrame:
        """Score each row's links by their frequency in the corpus.

        Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the number
        of links that are best for their B id; ``count_sum``, the sum of the links' corpus counts;
        and ``groups``, serialized as token ids, e.g. ``a1,a2|b1;a3|b2,b3``.
        """
        counts = self.stored.sparkSession.sparkContext.broadcast(
            self.link_counts().toArrow()
        )
        bigint_columns = (
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
        )
        schema = f"{' bigint, '.join(bigint_columns)} bigint, groups string"
        return map_batches(self.stored, partial(_score_links, counts), schema)


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> Alignment:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``) with two tokenizers and align them.

    Each tokenizer file is a byte-level BPE (``.json``) or a SentencePiece model. Both encode the
    full text with a leading space and no special tokens.

    A text yields no tokens if it is null or empty, or if either side's tokens do not round-trip to
    the exact input bytes. Null ids and duplicate rows are preserved, and every row is counted.
    Other columns are ignored, and empty input produces empty results.
    """
    files = TokenizerFile.read(path_a), TokenizerFile.read(path_b)
    prefixed_text = concat(lit(" "), nullif(try_validate_utf8("text"), lit("")))
    input_df = docs.select(col("doc_id").cast("long"), prefixed_text.alias("text"))
    return Alignment(
        materialize(
            map_batches(input_df, partial(_align_batches, files), _ALIGNMENT_SCHEMA)
        )
    )


def label_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> list[np.ndarray]:
    """Return the group label of each token on both sides, given the tokens' end byte offsets.

    Each token points to the rightmost overlapping token on the other side, i.e. the one containing
    its last byte. When two tokens end at the same offset, B's is the root and points to itself.
    Each round of pointer jumping halves every token's distance to its root.
    """
    a_to_b = np.searchsorted(ends_b, ends_a)
    b_to_a = np.searchsorted(ends_a, ends_b)
    is_root = ends_a[b_to_a] == ends_b
    successors = np.append(
        np.where(is_root, np.arange(len(ends_b)), len(ends_b) + b_to_a), a_to_b
    )
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    labels = (np.cumsum(is_root) - 1).take(successors)
    return [labels[len(ends_b) :], labels[: len(ends_b)]]


class _AlignedTokens(NamedTuple):
    """One side's tokens for a batch of texts: per-text counts, token ids and end-of-group flags."""

    counts: np.ndarray
    ids: np.ndarray
    closes: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, side: str) -> _AlignedTokens:
        counts = batch[f"n_{side}"].to_numpy()
        ids, bits = (
            W.flatten_bytes(batch[f"{name}_{side}"])[0] for name in ("ids", "closes")
        )
        is_group_end = np.unpackbits(np.frombuffer(bits, np.uint8))[
            _valid_bit_mask(counts)
        ]
        width = len(ids) // len(is_group_end) if len(is_group_end) else 1
        return cls(counts, np.frombuffer(ids, f"<u{width}"), is_group_end.view(bool))

    def pack(self) -> Sequence:
        offsets = W.counts_to_offsets(-(-self.counts // 8))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[_valid_bit_mask(self.counts)] = self.closes
        ids = W.to_binary(
            self.ids.tobytes(), W.counts_to_offsets(self.counts) * self.ids.itemsize
        )
        return self.counts, ids, W.to_binary(np.packbits(bits), offsets)

    def stretches(self) -> Iterator[_AlignedTokens]:
        """Yield segments of up to ``STRETCH_GROUPS`` groups, each with per-text token counts."""
        ends = np.flatnonzero(self.closes)[STRETCH_GROUPS - 1 : -1 : STRETCH_GROUPS] + 1
        for start, end in pairwise([0, *ends, len(self.ids)]):
            counts = np.diff(W.counts_to_offsets(self.counts).clip(start, end))
            yield _AlignedTokens(
                counts, self.ids[start:end].astype(np.int64), self.closes[start:end]
            )

    def groups_before(self) -> np.ndarray:
        """Return each text's starting group offset, followed by the total group count."""
        return np.searchsorted(
            np.flatnonzero(self.closes), W.counts_to_offsets(self.counts)
        )

    def labels(self) -> np.ndarray:
        """Return each token's group index, numbered consecutively across all texts."""
        return W.counts_to_offsets(self.closes)[:-1]


def _valid_bit_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bits when each text's bitmap is padded to whole bytes."""
    return np.repeat(
        np.tile([True, False], len(counts)), np.c_[counts, -counts % 8].ravel()
    )


def _align_batches(
    files: Sequence[TokenizerFile], batches: Batches
) -> Iterator[Sequence]:
    for chunk in W.chunks(batches, STRETCH_BYTES):
        tokenizers = [file.load() for file in files]
        skip_split = any(tokenizer.joins_words for tokenizer in tokenizers)
        segments, offsets = split_at_word_boundaries(
            chunk["text"], sys.maxsize if skip_split else STRETCH_BYTES
        )
        sub_batches = W.chunks([pa.record_batch({"text": segments})], STRETCH_BYTES)
        texts = [batch["text"] for batch in sub_batches] or [segments]
        lossless_masks, *sides = zip(
            *(_align_texts(tokenizers, batch) for batch in texts)
        )

        is_lossless = _sums(~np.concatenate(lossless_masks), offsets) == 0
        columns = [chunk["doc_id"]]
        for side in sides:
            counts, ids, is_group_end = map(np.concatenate, zip(*side))
            mask = np.repeat(is_lossless, counts := _sums(counts, offsets))
            columns += _AlignedTokens(
                counts * is_lossless, ids[mask], is_group_end[mask]
            ).pack()
        yield columns


def _align_texts(
    tokenizers: Sequence, texts: pa.Array
) -> tuple[np.ndarray, _AlignedTokens, _AlignedTokens]:
    """Return a mask of the texts both sides encode losslessly, and each side's tokens for them."""
    encodings = [tokenizer.encode(texts) for tokenizer in tokenizers]
    is_lossless, token_lengths = np.ones(len(texts), bool), []
    for tokenizer, (ids, counts) in zip(tokenizers, encodings):
        data, offsets = W.flatten_bytes(tokenizer.spellings.take(ids))
        is_lossless &= np.asarray(
            pc.equal(W.to_binary(data, offsets[W.counts_to_offsets(counts)]), texts)
        )
        token_lengths.append(np.diff(offsets))

    masks = [np.repeat(is_lossless, counts) for _, counts in encodings]
    sides = []
    groups = label_groups(
        *(np.cumsum(lengths[mask]) for lengths, mask in zip(token_lengths, masks))
    )
    for tokenizer, (ids, counts), mask, labels in zip(
        tokenizers, encodings, masks, groups
    ):
        id_dtype = np.min_scalar_type(len(tokenizer.spellings)).newbyteorder("<")
        is_group_end = np.diff(labels, append=-1) != 0
        sides.append(
            _AlignedTokens(
                counts * is_lossless, ids[mask].astype(id_dtype), is_group_end
            )
        )
    return is_lossless, *sides


def _unpack_batches(
    batches: Batches,
) -> Iterator[tuple[pa.Array, _AlignedTokens, _AlignedTokens]]:
    for chunk in W.chunks(batches, W.CHUNK_BYTES // 2, "ids_a"):
        yield chunk["doc_id"], _AlignedTokens.unpack(chunk, "a"), _AlignedTokens.unpack(
            chunk, "b"
        )


def _list_tokens(batches: Batches) -> Iterator[Sequence]:
    for doc_ids, *sides in _unpack_batches(batches):
        columns = [doc_ids]
        for side in sides:
            groups = side.labels() - np.repeat(side.groups_before()[:-1], side.counts)
            offsets = W.counts_to_offsets(side.counts)
            columns += [
                pa.ListArray.from_arrays(offsets, np.int32(x))
                for x in (side.ids, groups)
            ]
        yield columns


def _count_links(batches: Batches) -> Iterator[Sequence]:
    for _, a, b in _unpack_batches(batches):
        for links in map(_link_keys, a.stretches(), b.stretches()):
            pairs, counts = np.unique(links, return_counts=True)
            yield *np.divmod(pairs, 2**32), counts


def _score_links(
    link_counts: Broadcast[pa.Table], batches: Batches
) -> Iterator[Sequence]:
    a_ids, b_ids, counts, is_best = (
        column.to_numpy() for column in link_counts.value.columns
    )
    lookup_keys = pa.array(_pack_id_pairs(a_ids, b_ids))
    for doc_ids, all_a, all_b in _unpack_batches(batches):
        totals = np.zeros((4, len(doc_ids)), np.int64)
        serialized = bytearray()
        remaining = all_a.counts
        for a, b in zip(all_a.stretches(), all_b.stretches()):
            link_indices = pc.index_in(_link_keys(a, b), lookup_keys).to_numpy()
            offsets = a.groups_before()
            remaining = remaining - a.counts
            data, sizes = _serialize_groups(
                a, b, ending=(a.counts > 0) & (remaining == 0)
            )
            serialized += data
            totals += (
                sizes,
                np.diff(offsets),
                _sums(is_best[link_indices], offsets),
                _sums(counts[link_indices], offsets),
            )
        sizes, n_groups, *link_metrics = totals
        groups = W.to_binary(serialized, W.counts_to_offsets(sizes)).cast(pa.string())
        # No token is empty, so each group has exactly one link.
        yield doc_ids, all_a.counts, all_b.counts, n_groups, n_groups, *link_metrics, groups


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(W.counts_to_offsets(values)[offsets])


def _link_keys(a: _AlignedTokens, b: _AlignedTokens) -> np.ndarray:
    return _pack_id_pairs(a.ids[a.closes], b.ids[b.closes])


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _serialize_groups(
    a: _AlignedTokens, b: _AlignedTokens, ending: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Return the serialized groups and their byte length per text.

    ``ending`` flags the texts that end in this segment, which get no trailing separator.
    """
    a_starts, b_starts = (
        np.append(0, np.flatnonzero(side.closes) + 1) for side in (a, b)
    )
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    n_separators = len(_SEPARATORS)
    codes[np.arange(len(a.ids)) + b_starts[a.labels()]] = (
        n_separators * a.ids + a.closes
    )
    codes[np.arange(len(b.ids)) + a_starts[b.labels() + 1]] = (
        n_separators * b.ids + 2 * b.closes
    )
    text_offsets = W.counts_to_offsets(a.counts + b.counts)
    codes[text_offsets[1:][ending] - 1] += 1
    lookup_table = get_or_create_cached(
        _number_strings, 2 ** int(codes.max(initial=0) // n_separators).bit_length()
    )
    data, byte_offsets = W.flatten_bytes(lookup_table.take(codes))
    return data, np.diff(byte_offsets[text_offsets])


def _number_strings(count: int) -> pa.Array:
    return pa.array(
        f"{token_id}{separator}"
        for token_id in range(count)
        for separator in _SEPARATORS
    )
