"""Shingle sets, MinHash signatures, and the pairwise comparisons that a task runs within a tile.

A tile is a bounded-size group of documents that ``near_duplicates`` assigns for comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm import words as W
from starsift.llm.workers import Batches

# Each MinHash value in a signature is truncated to this many bytes.
MINHASH_BYTES = 2
_MINHASH_DTYPE = f"<u{MINHASH_BYTES}"

# Sentinel band for tiles whose documents are compared regardless of which band they share.
ANY_BAND = -1


@dataclass(frozen=True)
class MinHashConfig:
    """The near-duplicate threshold and the LSH parameters for candidate generation.

    A pair of similarity ``s`` shares no band with probability ``(1 - s**band_size) ** bands``:
    with the defaults, 2 in a million at the threshold and 5 in a billion at 0.8.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of shingle sets, in percent, for near duplicates.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5

    @property
    def minima(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching MinHash values for a pair to pass verification.

        This is five standard deviations below the expected number at the similarity threshold.
        """
        threshold = self.percent / 100
        return self.minima * threshold - 5 * math.sqrt(
            self.minima * threshold * (1 - threshold)
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = W.Words(texts)
    hashes = words.hashes(fold_case=True)
    ngrams = W.ngram_hashes(hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            sets.append(W.ngram_hashes(hashes[start:end], end - start)[:1])
        else:
            sorted_hashes = np.sort(ngrams[start : end - shingle_size + 1])
            sets.append(sorted_hashes[W.run_starts(sorted_hashes)])
    return sets


def signatures(sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature row per set, using multiply-add-shift universal hashing."""
    seeds = W.mix64(
        np.arange(1, 2 * n_hashes + 1, dtype=np.uint64) * W.GOLDEN_RATIO_64
    ).reshape(n_hashes, 2)
    sizes = np.array([len(shingles) for shingles in sets])
    starts = W.counts_to_offsets(sizes)[:-1][sizes > 0]
    keys = np.concatenate(sets) >> 32
    min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
    hashes = np.empty_like(keys)
    for row, (multiplier, offset) in zip(min_hashes, seeds):
        np.multiply(keys, multiplier, out=hashes)
        hashes += offset
        np.minimum.reduceat(hashes, starts, out=row)
    result = np.zeros((len(sets), n_hashes), _MINHASH_DTYPE)
    result[sizes > 0] = W.mix64(min_hashes.T).astype(_MINHASH_DTYPE)
    return result


def sketch(rules: MinHashConfig, batches: Batches) -> Iterator[Sequence]:
    """Yield each document's key, shingle count, 128-bit shingle set digest and signature."""
    for chunk in W.chunks(batches, W.CHUNK_BYTES // 4):
        sets = _chunk_shingle_sets(chunk, rules)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        packed_signatures = W.rows_to_binary(signatures(sets, rules.minima))
        yield chunk["key"], [
            len(shingles) for shingles in sets
        ], digests, packed_signatures


def list_shingles(rules: MinHashConfig, batches: Batches) -> Iterator[Sequence]:
    """Explode each document into one row per distinct shingle, with its sketch id and component."""
    for chunk in W.chunks(batches):
        sets = _chunk_shingle_sets(chunk, rules)
        doc_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sets]
        )
        metadata = chunk.select(["sketch_id", "component"]).take(doc_indices)
        yield *metadata.columns, np.concatenate(sets).view(np.int64)


def verify(rules: MinHashConfig, batches: Batches) -> Iterator[Sequence]:
    """Yield the rows of pairs that pass signature verification, with their ``partners``.

    The input must be sorted by tile.
    """
    for batch in W.align_batches_to_groups(batches, "tile"):
        left, right = _find_verified_pairs(rules, batch)
        counts = np.bincount(left, minlength=len(batch))
        partner_ids = batch["sketch_id"].take(right[np.argsort(left, kind="stable")])
        partners = pa.ListArray.from_arrays(W.counts_to_offsets(counts), partner_ids)
        columns = [
            *batch.select(["tile", "sketch_id", "key", "component"]).columns,
            partners,
        ]
        matched_rows = np.union1d(left, right)
        yield [column.take(matched_rows) for column in columns]


def confirm(rules: MinHashConfig, batches: Batches) -> Iterator[Sequence]:
    """Check candidate pairs by exact Jaccard similarity and yield edges that merge their components.

    Pairs already connected within the tile are skipped, so a tile of near duplicates costs one
    comparison and one edge per document.
    """
    for batch in W.align_batches_to_groups(batches, "tile"):
        ids = batch["sketch_id"].to_numpy()
        components = batch["component"].to_numpy()
        partners = batch["partners"].to_numpy(zero_copy_only=False)
        sets = _EncodedShingleSets(
            [
                s
                for chunk in W.chunks([batch])
                for s in _chunk_shingle_sets(chunk, rules)
            ]
        )
        merged = components.copy()
        for start, end in pairwise(
            [*W.run_starts(batch["tile"].to_numpy()), len(batch)]
        ):
            labels = merged[start:end]
            for row in range(start, end):
                candidates = start + np.searchsorted(ids[start:end], partners[row])
                candidates = candidates[merged[candidates] != merged[row]]
                if len(candidates):
                    connected = merged[
                        np.append(sets.similar_to(row, candidates, rules.percent), row)
                    ]
                    labels[(labels == connected[:, None]).any(0)] = connected.min()
        changed = merged != components
        yield components[changed], merged[changed]


class _EncodedShingleSets:
    """Dictionary-encoded shingle sets for vectorized one-to-many comparisons."""

    def __init__(self, sets: Sequence[np.ndarray]):
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._numbers = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._starts = W.counts_to_offsets(self._sizes)

    def similar_to(
        self, query: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        query_codes = self._numbers[self._starts[query] : self._starts[query + 1]]
        sizes = self._sizes[candidates]
        self._marks[query_codes] = True
        hits = self._marks.take(
            self._numbers.take(W.concat_ranges(self._starts[candidates], sizes))
        )
        self._marks[query_codes] = False
        overlap = np.add.reduceat(hits, W.counts_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[
            100 * overlap >= percent * (len(query_codes) + sizes - overlap)
        ]


def _chunk_shingle_sets(
    chunk: pa.RecordBatch, rules: MinHashConfig
) -> list[np.ndarray]:
    return shingle_sets(chunk["text"], rules.shingle_words)


def _find_verified_pairs(rules: MinHashConfig, batch: pa.RecordBatch) -> np.ndarray:
    tile, component, side, band, size = (
        batch[name].to_numpy()
        for name in ("tile", "component", "side", "band", "n_shingles")
    )
    signature_matrix = W.binary_to_rows(batch["signature"], _MINHASH_DTYPE)
    tile_end = np.searchsorted(tile, tile, side="right")
    rows = np.arange(len(batch))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in count(1):
        rows = rows[rows + offset < tile_end[rows]]
        if not len(rows):
            return np.hstack(pairs)
        a, b = rows, rows + offset
        is_candidate = (component[a] != component[b]) & (
            (side[a] == 0) | (side[a] != side[b])
        )
        is_candidate &= 100 * np.minimum(
            size[a], size[b]
        ) >= rules.percent * np.maximum(size[a], size[b])
        a = a[is_candidate]
        matches = signature_matrix[a] == signature_matrix[a + offset]
        is_similar = np.count_nonzero(matches, axis=1) >= rules.least_agreement
        a = a[is_similar]
        shared_bands = (
            matches[is_similar].reshape(-1, rules.bands, rules.band_size).all(2)
        )
        # A pair collides in every band it shares; emit it only for the first to avoid duplicates.
        a = a[
            shared_bands.any(1)
            & ((band[a] == ANY_BAND) | (band[a] == shared_bands.argmax(1)))
        ]
        pairs.append(np.stack([a, a + offset]))
