"""Vectorized tokenization and 64-bit word hashing for batches of text in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Limit the text processed at once, since intermediate arrays are tens of times its size.
CHUNK_BYTES = 2**20

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word spans for a batch of texts, indexed across the batch. Null texts have no words.

    Attributes:
        data: Concatenated UTF-8 bytes of all texts.
        offsets: Start offset of each text in ``data``, followed by the final end offset.
        starts, ends: Byte range of each word in ``data``.
        bounds: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.offsets = flatten_bytes(texts)
        is_word_byte = byte_mask(self.data, set(range(256)) - set(separators))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Hash each word, lowercasing ASCII letters first if ``fold_case`` is set."""
        return span_hashes(
            self.data.lower() if fold_case else self.data, self.starts, self.ends
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(length, len(text_ends) + length) <= text_ends)


def chunks(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` in ``column``. Oversized rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(counts_to_offsets(sizes)[:-1] // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of ``key``. The input must be sorted by ``key``."""
    for batch in align_batches_to_groups(batches, key):
        for start, end in pairwise([*run_starts(batch[key].to_numpy()), len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, byte_values: Iterable[int]) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    table = np.zeros(256, bool)
    table[list(byte_values)] = True
    return np.frombuffer(data.translate(table.tobytes()), bool)


def to_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary(matrix.tobytes(), np.arange(len(matrix) + 1) * row_bytes)


def binary_to_rows(values: pa.Array, dtype: str) -> np.ndarray:
    """Deserialize the output of ``rows_to_binary`` back into a matrix."""
    return np.frombuffer(flatten_bytes(values)[0], dtype).reshape(len(values), -1)


def to_lists(counts: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array of structs from ``fields``, with ``counts[i]`` in list ``i``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), structs)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return (
            mix64(blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_hashes = mix64(
        hash_blocks(offsets, np.repeat(ends[long_spans], tail_counts) - offsets)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_counts)[:-1]
    )
    return mix64(hashes)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each word, ignoring text boundaries."""
    ngrams = hashes.copy()
    for step in range(1, length):
        ngrams *= GOLDEN_RATIO_64
        ngrams[:-step] += hashes[step:]
    return mix64(ngrams)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    minima = hashes
    indices = np.arange(len(hashes))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        indices = np.where(
            minima[step:] < minima[:-step], indices[step:], indices[:-step]
        )
        minima = np.minimum(minima[step:], minima[:-step])
        current_size += step
    return indices
