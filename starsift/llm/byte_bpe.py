"""What the definition of a byte-level BPE tokenizer says about its tokens."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

Merge = tuple[bytes, bytes]

# A byte-level vocabulary maps printable bytes to their own code points. The remaining bytes map to
# consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


def entry_bytes(entry: str) -> bytes:
    """Decode a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


def is_plain_bpe(config: dict) -> bool:
    """Return whether a tokenizer applies only the standard split pattern and byte-level merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        == (False, True)
        and not any(model.get(option) for option in model_options)
        and all(
            chr(code) in model["vocab"]
            for code in (*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTES)
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def ordered_merges(config: dict) -> list[Merge]:
    """Return the merges in rank order.

    Raises ``ValueError`` unless each merge creates a new token from previously defined ones.
    """
    if not is_plain_bpe(config) or config["model"].get("ignore_merges"):
        raise ValueError(
            "only a byte-level BPE with the standard split pattern can be compiled"
        )
    raw_merges = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(entry_bytes(left), entry_bytes(right)) for left, right in raw_merges]
    vocab = {bytes([byte]) for byte in range(256)}
    for left, right in merges:
        if left not in vocab or right not in vocab or left + right in vocab:
            raise ValueError(f"the merge of {left} and {right} is out of order")
        vocab.add(left + right)
    return merges


class Vocabulary:
    """A lexicographic token index that determines which tokens can be adjacent in an encoding.

    A token sequence is the canonical encoding of its bytes if and only if every adjacent pair is
    canonical (Berglund, Martens and van der Merwe, 2024).

    Tokens with a common prefix are contiguous, so a set of them is stored as an integer bitset in
    which bit ``i`` represents the ``i``-th token with that prefix.
    """

    def __init__(self, merges: Sequence[Merge]):
        self._made: dict[bytes, tuple[int, bytes, bytes]] = {}
        self._merges_after: dict[bytes, dict[bytes, list]] = defaultdict(dict)
        for rank, (left, right) in enumerate(merges):
            self._made[left + right] = rank, left, right
            self._merges_after[left].setdefault(right[:1], []).append((rank, right))

        self._first: dict[bytes, int] = {}
        self._size: dict[bytes, int] = defaultdict(int)
        for index, token in enumerate(
            sorted([*self._made, *(bytes([b]) for b in range(256))])
        ):
            for length in range(1, len(token) + 1):
                self._first.setdefault(prefix := token[:length], index)
                self._size[prefix] += 1
        self._survives = cache(self._survives)
        self._opened_by = cache(self._opened_by)

    def is_token(self, token_bytes: bytes) -> bool:
        """Return whether ``token_bytes`` encodes to a single token in isolation."""
        return len(token_bytes) == 1 or (
            token_bytes in self._made and self._survives(token_bytes)
        )

    def followers(
        self, token: bytes, first_byte: bytes, rank_limit: float = math.inf
    ) -> int:
        """Return the bitset of tokens starting with ``first_byte`` that can follow ``token``.

        Only merges with a rank less than ``rank_limit`` are considered. As a token is built, its
        rightmost subtoken grows from a single byte. A merge crosses the token boundary, ruling out
        the pair, if both of its operands are still at the boundary when its rank is reached.
        """
        excluded = 0
        while token:
            for rank, right in self._merges_after.get(token, {}).get(first_byte, ()):
                if rank < rank_limit:
                    excluded |= (
                        self._opened_by(right, rank)
                        << self._first[right] - self._first[first_byte]
                    )
            rank_limit, _, token = self._made.get(token, (0, b"", b""))
        return ~excluded & (1 << self._size[first_byte]) - 1

    def narrowed(self, bitset: int, prefix: bytes, longer_prefix: bytes) -> int:
        """Restrict a bitset of tokens with ``prefix`` to those starting with ``longer_prefix``."""
        if longer_prefix not in self._first:
            return 0
        return (
            bitset >> self._first[longer_prefix] - self._first[prefix]
            & (1 << self._size[longer_prefix]) - 1
        )

    def _survives(self, token: bytes) -> bool:
        """Return whether the merge that creates ``token`` is not preempted by an earlier merge."""
        rank, left, right = self._made[token]
        allowed = self.narrowed(self.followers(left, right[:1], rank), right[:1], right)
        return bool(allowed & 1) and self.is_token(left) and self.is_token(right)

    def _opened_by(self, subtoken: bytes, min_rank: int) -> int:
        """Return the bitset of tokens in which ``subtoken`` is leftmost at or after ``min_rank``."""
        bitset = 1
        for merges in self._merges_after.get(subtoken, {}).values():
            for merged in (
                subtoken + right for rank, right in merges if rank >= min_rank
            ):
                bitset |= (
                    self._opened_by(merged, 0)
                    << self._first[merged] - self._first[subtoken]
                )
        return bitset
