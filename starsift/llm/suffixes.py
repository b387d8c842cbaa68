"""Executor-side steps of the sparse suffix array: sampling, context extraction and comparison."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starsift.llm import words as W
from starsift.llm.workers import Batches

# Context words around a suffix's prefix are shuffled as hashes truncated to 32 bits.
_WORD_DTYPE = "<u4"


@dataclass(frozen=True)
class SuffixSamplingConfig:
    """Settings for repeated-passage detection and suffix sampling.

    Attributes:
        min_words: Window size, i.e. the minimum length of a repeated passage in words.
        prefix_words: Prefix length in words. Each window samples the suffix with the smallest
            prefix hash. This affects performance only, not results.
    """

    min_words: int = 50
    prefix_words: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.prefix_words < self.min_words:
            raise ValueError("a prefix must have words, and fewer than a window")

    @property
    def reach(self) -> int:
        """The number of words in a window outside the prefix (left and right context combined)."""
        return self.min_words - self.prefix_words


class _SampledSuffixes(NamedTuple):
    """Suffixes with the min and max left context length across the windows that sampled them."""

    at: np.ndarray
    prefix: np.ndarray
    least_left: np.ndarray
    most_left: np.ndarray


def count_prefixes(rules: SuffixSamplingConfig, batches: Batches) -> Iterator[Sequence]:
    """Count sampled suffixes by document and prefix."""
    for chunk in W.chunks(batches):
        words = W.Words(chunk["text"])
        sampled = _sample_suffixes(words, words.hashes(), rules)
        doc_idx = words.owners[sampled.at]
        pair_hashes = sampled.prefix ^ W.mix64(doc_idx.view(np.uint64)).view(np.int64)
        _, first_idx, counts = np.unique(
            pair_hashes, return_index=True, return_counts=True
        )
        order = np.argsort(first_idx)
        yield chunk["key"].take(doc_idx[first_idx[order]]), sampled.prefix[
            first_idx[order]
        ], counts[order]


def spell(rules: SuffixSamplingConfig, batches: Batches) -> Iterator[Sequence]:
    """Yield the sampled suffixes that match ``prefixes``, with their left and right context.

    A prefix too frequent for one block is salted across the number of buckets given in ``lanes``.
    """
    offsets = np.arange(rules.reach)
    for chunk in W.chunks(_deduplicate_by_key(batches)):
        words = W.Words(chunk["text"])
        hashes = words.hashes()
        sampled = _sample_suffixes(words, hashes, rules)
        shared_prefixes, first_idx = np.unique(
            chunk["prefixes"].flatten().to_numpy(), return_index=True
        )
        prefix_idx = np.minimum(
            np.searchsorted(shared_prefixes, sampled.prefix), len(shared_prefixes) - 1
        )
        is_shared = shared_prefixes[prefix_idx] == sampled.prefix
        word_idx, prefix, min_left, max_left = (column[is_shared] for column in sampled)
        num_buckets = (
            chunk["lanes"].flatten().to_numpy()[first_idx[prefix_idx[is_shared]]]
        )

        key = chunk["key"].take(words.owners[word_idx])
        position = word_idx - words.bounds[words.owners[word_idx]]
        _, doc_id, text_hash = _key_parts(key)
        salt = W.mix64(
            (doc_id ^ text_hash).view(np.uint64) * W.GOLDEN_RATIO_64
            + position.view(np.uint64)
        )
        block = prefix + salt.view(np.int64) % num_buckets
        hashes32 = hashes.astype(_WORD_DTYPE)
        left = hashes32.take(word_idx[:, None] - 1 - offsets, mode="clip") * (
            offsets < max_left[:, None]
        )
        right = hashes32.take(
            word_idx[:, None] + rules.prefix_words + offsets, mode="clip"
        )
        right *= offsets < rules.reach - min_left[:, None]
        contexts = W.rows_to_binary(left), W.rows_to_binary(right)
        yield block, pa.array(
            prefix, mask=num_buckets == 1
        ), key, position, min_left, max_left, *contexts


def compare(rules: SuffixSamplingConfig, batches: Batches) -> Iterator[Sequence]:
    """Yield spans of repeated windows from sorted suffixes, flagging those that also occur earlier.

    Suffixes with a common right context are adjacent, so comparing adjacent rows gives each
    match's length to the right; the rest of the window must match on the left. For salted
    prefixes, the first occurrence of each window in the bucket is also emitted with the window's
    hash, so that repeats across buckets can be detected downstream.
    """
    for batch in W.align_batches_to_groups(batches, "block"):
        block, position, min_left, max_left = (
            batch[name].to_numpy()
            for name in ("block", "at", "least_left", "most_left")
        )
        left, right = (
            W.binary_to_rows(batch[name], _WORD_DTYPE) for name in ("left", "right")
        )
        lcp_lengths = np.logical_and.accumulate(right[1:] == right[:-1], axis=1).sum(1)
        lcp_lengths = np.append(-1, np.where(block[1:] == block[:-1], lcp_lengths, -1))
        right_group_ids = np.cumsum(
            lcp_lengths[:, None] < np.arange(rules.reach + 1), 0, np.uint64
        )

        num_windows = max_left - min_left + 1
        row = np.repeat(np.arange(len(batch)), num_windows)
        left_len = -W.concat_ranges(-max_left, num_windows)
        start = position[row] - left_len
        right_len = rules.reach - left_len
        left_hash = _prefix_hashes(left)[row, left_len] + left_len.view(np.uint64)
        doc_rank = _dense_ranks(*_key_parts(batch["key"]))
        window_keys = W.mix64(right_group_ids[row, right_len]) + left_hash
        is_repeated, has_earlier = _flag_duplicate_windows(
            window_keys, _dense_ranks(doc_rank, position)[row]
        )

        run_key = 4 * doc_rank[row] + 2 * is_repeated + has_earlier
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(run_key) != 0) | (np.diff(start) != 1))
        )
        run_ends = np.append(run_starts[1:], len(row))[is_repeated[run_starts]] - 1
        run_starts = run_starts[is_repeated[run_starts]]
        span = start[run_starts], start[run_ends] + rules.min_words
        yield batch["key"].take(row[run_starts]), *span, has_earlier[
            run_starts
        ], pa.nulls(len(run_starts), pa.int64())

        salted_prefixes = batch["dealt_prefix"]
        if salted_prefixes.null_count < len(salted_prefixes):
            is_first = (
                ~has_earlier
                & salted_prefixes.is_valid().to_numpy(zero_copy_only=False)[row]
            )
            row, start = row[is_first], start[is_first]
            window_hash = (
                W.mix64(_prefix_hashes(right)[row, right_len[is_first]])
                + left_hash[is_first]
            )
            window_hash = (
                window_hash.view(np.int64) ^ salted_prefixes.take(row).to_numpy()
            )
            yield batch["key"].take(row), start, start + rules.min_words, has_earlier[
                is_first
            ], window_hash


def _sample_suffixes(
    words: W.Words, hashes: np.ndarray, rules: SuffixSamplingConfig
) -> _SampledSuffixes:
    prefixes = W.ngram_hashes(hashes, rules.prefix_words).view(np.int64)
    window_starts = words.window_starts(rules.min_words)
    minimizers = W.sliding_argmin(prefixes, rules.reach + 1)[window_starts]
    first = W.run_starts(minimizers)
    last = np.append(first, len(minimizers))[1:] - 1
    word_idx = minimizers[first]
    return _SampledSuffixes(
        word_idx,
        prefixes[word_idx],
        word_idx - window_starts[last],
        word_idx - window_starts[first],
    )


def _deduplicate_by_key(batches: Batches) -> Batches:
    """Deduplicate a task's rows by ID and text, since duplicates would share a salt bucket."""
    seen: dict[tuple, object] = {}
    for batch in batches:
        keys = list(zip(*(part.tolist() for part in _key_parts(batch["key"]))))
        yield batch.filter(
            pa.array([seen.setdefault(key, key) is key for key in keys], pa.bool_())
        )


def _key_parts(key: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the key into columns that reproduce Spark's sort order (nulls first)."""
    doc_id, text_hash = key.flatten()
    has_id = doc_id.is_valid().to_numpy(zero_copy_only=False)
    return has_id, doc_id.fill_null(0).to_numpy(), text_hash.to_numpy()


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    is_new_rank = np.any(
        [column[order][1:] != column[order][:-1] for column in columns], axis=0
    )
    ranks = np.empty(len(order), np.int64)
    ranks[order] = W.counts_to_offsets(is_new_rank)
    return ranks


def _prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Return a matrix whose column ``n`` is the hash of each row's first ``n`` words."""
    position_bits = np.arange(1, words.shape[1] + 1, dtype=np.uint64) << 32
    return np.pad(np.cumsum(W.mix64(words + position_bits), axis=1), ((0, 0), (1, 0)))


def _flag_duplicate_windows(
    window_keys: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows with a duplicate at a different rank, and at a lower rank."""
    order = np.argsort(window_keys)
    group_starts = W.run_starts(window_keys[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    min_rank, max_rank = (
        ufunc.reduceat(ranks[order], group_starts)[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    return min_rank < max_rank, min_rank < ranks
