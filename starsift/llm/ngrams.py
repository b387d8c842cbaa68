"""Tokenization and n-gram extraction for batches of texts within a Python task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starsift.llm import words as W

# Hash of the end-of-text token, which also serves as the start token before a text's first word.
_END_TOKEN_KEY = W.GOLDEN_RATIO_64


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all token keys, and the token count of each text.

    Position 0 is an extra end token before the first text; each later text follows the end token
    of the previous one.
    """
    words = W.Words(texts)
    hashes = np.insert(words.hashes(fold_case=True), words.bounds, _END_TOKEN_KEY)
    return hashes.view(np.int64) & ~1, words.counts + 1


def is_token(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys, which are the even ones."""
    return keys & 1 == 0


def iter_ngram_keys(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the keys of all n-gram occurrences, one array per length up to ``order``."""
    tokens, n_tokens = hash_tokens(texts)
    yield tokens[1:]
    keys = tokens.copy()
    for ends in _ngram_end_positions(n_tokens, order):
        keys[ends] = _extend_ngram_keys(keys[ends - 1], tokens[ends])
        yield keys[ends]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of first appearance, and a 32-bit code for each value."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class Ngrams:
    """Assigns a dense index (slot) to each distinct n-gram: unigrams first, then higher orders.

    Slots depend only on the token codes, so a caller with the codes can use lookup results indexed
    by slot without needing the texts or hash keys.

    Attributes:
        codes: The code of the token at each position, which is also its slot.
        longer: For each order above 1, the end positions of its n-grams and their slots.
    """

    def __init__(self, codes: np.ndarray, n_tokens: np.ndarray, order: int):
        self.codes = codes
        self.n_tokens = n_tokens
        self.longer = []
        self._parts = []
        slots = codes.astype(np.int64)
        self._taken = int(codes.max()) + 1
        for ends in _ngram_end_positions(n_tokens, order):
            pairs, pair_codes = factorize(slots[ends - 1] << 32 | codes[ends])
            slots[ends] = self._taken + pair_codes
            self.longer.append((ends, slots[ends]))
            self._parts.append(pairs)
            self._taken += len(pairs)

    def __len__(self) -> int:
        """Return the number of slots."""
        return self._taken

    def keys(self, vocabulary: np.ndarray) -> np.ndarray:
        """Compute the hash key of each slot from the keys of the distinct tokens."""
        keys = vocabulary
        for pairs in self._parts:
            keys = np.append(
                keys, _extend_ngram_keys(keys[pairs >> 32], keys[pairs & 0xFFFFFFFF])
            )
        return keys

    def sums_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-position ``values`` for each text."""
        return np.add.reduceat(values, W.counts_to_offsets(self.n_tokens)[:-1] + 1)


def _extend_ngram_keys(prefixes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        W.mix64(
            prefixes.view(np.uint64) * W.GOLDEN_RATIO_64 + tokens.view(np.uint64)
        ).view(np.int64)
        | 1
    )


def _ngram_end_positions(n_tokens: np.ndarray, order: int) -> list[np.ndarray]:
    context_lengths = np.append(0, W.concat_ranges(1, n_tokens))
    return [
        np.flatnonzero(context_lengths >= min_length) for min_length in range(1, order)
    ]
