"""Encode text to token ids with a ``tokenizers`` file, caching the ids of repeated words.

A byte-level BPE never merges across word boundaries, so texts can be split there and each distinct
piece encoded only once. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm import words as W
from starsift.llm.byte_bpe import is_plain_bpe
from starsift.llm.workers import get_or_create_cached

ID = np.dtype("<u4")

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]
Encode = Callable[[pa.Array], Encoded]

# A worker clears its cache once the cached pieces and their ids reach this many bytes.
REMEMBERED_BYTES = 48 * 2**20

# Size of the cache's hash table. On a collision, the newer piece replaces the older one.
_SLOTS = 2**23

# Number of uncached pieces concatenated into each tokenizer input.
_PIECES_PER_CALL = 256


def get_encoder(tokenizer_json: str) -> Encoder:
    """Return this worker's cached encoder, which is reused across encoding tasks."""
    # Spark allocates a single core to the task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_create_cached(Encoder, tokenizer_json)


class PieceCache:
    """Encodes texts that are split into pieces, calling the tokenizer only for cache misses."""

    def __init__(self) -> None:
        self._forget()

    def encode(
        self,
        data: bytes,
        offsets: np.ndarray,
        boundaries: np.ndarray,
        encode_fn: Encode,
    ) -> Encoded:
        """Encode the texts that ``offsets`` delimit in ``data``, splitting at ``boundaries``."""
        pieces = W.to_binary(data, boundaries).dictionary_encode()
        ids, id_offsets = W.flatten_bytes(
            self._ids_of(pieces.dictionary, encode_fn).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, ID),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // ID.itemsize,
        )

    def _forget(self) -> None:
        self._slots = np.zeros(_SLOTS, np.int32)
        self._pieces, self._ids = _BinaryBuffer(), _BinaryBuffer()

    def _ids_of(self, pieces: pa.Array, encode_fn: Encode) -> pa.Array:
        """Return each piece's token ids as one binary value, encoding and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes >= REMEMBERED_BYTES:
            self._forget()
        data, offsets = W.flatten_bytes(pieces)
        slots = W.span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64) & (
            _SLOTS - 1
        )
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))

        ids, counts = encode_fn(pieces.take(misses))
        entries[misses] = len(self._pieces) + np.arange(len(misses))
        self._slots[slots[misses]] = entries[misses]
        self._pieces.extend(*W.flatten_bytes(pieces.take(misses)))
        self._ids.extend(ids.tobytes(), W.counts_to_offsets(counts) * ID.itemsize)
        return self._ids.take(entries)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._cache = PieceCache()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts. Null texts produce no tokens."""
        if self._token_bytes is None:
            return self._encode_whole(texts.fill_null("").to_pylist())
        data, offsets = W.flatten_bytes(texts)
        return self._cache.encode(
            data, offsets, _piece_boundaries(data, offsets), self._encode_pieces
        )

    def _encode_pieces(self, pieces: pa.Array) -> Encoded:
        # Pieces that start with a space or newline and end in non-whitespace can be concatenated
        # without tokens merging across them.
        data, offsets = W.flatten_bytes(pieces)
        can_concat = (
            W.byte_mask(data, b" \n")[offsets[:-1]]
            & _non_whitespace_mask(data)[offsets[1:] - 1]
        )
        encoded = (
            self._encode_strung(pieces.filter(can_concat)),
            self._encode_whole(
                pieces.filter(~can_concat).cast(pa.string()).to_pylist()
            ),
        )
        ids, counts = map(np.concatenate, zip(*encoded))
        inverse_order = np.argsort(np.argsort(~can_concat, kind="stable"))
        return (
            ids[
                W.concat_ranges(
                    W.counts_to_offsets(counts)[inverse_order], counts[inverse_order]
                )
            ],
            counts[inverse_order],
        )

    def _encode_strung(self, pieces: pa.Array) -> Encoded:
        data, offsets = W.flatten_bytes(pieces)
        byte_ranges = pairwise([*offsets[::_PIECES_PER_CALL], len(data)])
        ids, _ = self._encode_whole(
            [data[start:end].decode() for start, end in byte_ranges]
        )
        return ids, np.diff(
            np.searchsorted(W.counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: Sequence[str]) -> Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID
        )
        return ids, np.fromiter(map(len, encodings), np.int64)


class _BinaryBuffer:
    """A buffer of binary values that, unlike an Arrow array, grows in place. Entry 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, data: bytes, offsets: np.ndarray) -> None:
        self._offsets.extend((offsets[1:] + len(self._data)).tolist())
        self._data += data

    def take(self, indices: np.ndarray) -> pa.Array:
        return W.to_binary(self._data, np.frombuffer(self._offsets, np.int32)).take(
            indices
        )


def _piece_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which ``data`` can safely be split.

    These are text boundaries, spaces and newlines that follow a known non-whitespace character,
    and commas and full stops that follow an ASCII letter.
    """
    is_letter = W.byte_mask(data, string.ascii_letters.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _non_whitespace_mask(data)[:-1] & W.byte_mask(data, b" \n")[1:]
    is_boundary[1:-1] |= is_letter[:-1] & W.byte_mask(data, b".,")[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _non_whitespace_mask(data: bytes) -> np.ndarray:
    """Flag the last byte of known non-whitespace characters: visible ASCII and U+00C0 to U+07FF."""
    mask = W.byte_mask(data, range(0x21, 0x7F)).copy()
    mask[1:] |= W.byte_mask(data, range(0xC3, 0xE0))[:-1]
    return mask


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or ``None`` if splitting could change the ids."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    if not is_plain_bpe(config) or any(
        set(token["content"]) & set(" \n.,") for token in added_tokens
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
