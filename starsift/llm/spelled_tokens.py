"""Tokenizers of two families behind one interface: ids, and the bytes that each id stands for.

Both read a text with a space put before it, as SentencePiece does by itself, and take the strings
of special tokens for plain text.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starsift.llm import words as W
from starsift.llm.byte_bpe import entry_bytes, is_plain_bpe
from starsift.llm.encoding import ID, Encoded, PieceCache, get_encoder
from starsift.llm.workers import get_or_create_cached

# How a SentencePiece vocabulary spells a space.
_SPACE_MARK = "▁"

# The UTF-8 of a character that is surely not whitespace, before a space with something after it.
_WORD_END = re.compile(rb"(?:[!-~]|[\xc3-\xdf].|[\xe0\xe4-\xef]..)(?= .)", re.DOTALL)


class TokenizerFile(NamedTuple):
    """A tokenizer in the form in which it is sent to tasks."""

    family: type[ByteLevelTokenizer | SentencePieceTokenizer]
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """A byte-level BPE from a ``.json`` file, or else a SentencePiece model."""
        content = Path(path).read_bytes()
        if Path(path).suffix != ".json":
            return cls(SentencePieceTokenizer, content)
        if not is_plain_bpe(json.loads(content)):
            raise ValueError(
                f"{path} is not a byte-level BPE, so its tokens' bytes are unknown"
            )
        return cls(ByteLevelTokenizer, content)

    def load(self) -> ByteLevelTokenizer | SentencePieceTokenizer:
        """This worker's tokenizer, which stays from one task to the next."""
        return get_or_create_cached(self.family, self.content)


class ByteLevelTokenizer:
    """A ``tokenizers`` definition. ``spellings`` holds the bytes of each id."""

    joins_words = False

    def __init__(self, content: bytes):
        config = json.loads(content) | {"added_tokens": []}
        entries = {number: entry for entry, number in config["model"]["vocab"].items()}
        self.spellings = pa.array(
            entry_bytes(entries.get(n, "")) for n in range(max(entries) + 1)
        )
        self._encoder = get_encoder(json.dumps(config))

    def encode(self, spaced: pa.Array) -> Encoded:
        """The ids of texts that each have a space and something after it."""
        return self._encoder.encode(spaced)


class SentencePieceTokenizer:
    """A SentencePiece model. ``spellings`` holds the bytes of each id."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        pieces = [
            model.id_to_piece(n).replace(_SPACE_MARK, " ") for n in range(len(model))
        ]
        self.spellings = pa.array(
            bytes([int(piece[1:-1], 16)]) if model.is_byte(number) else piece.encode()
            for number, piece in enumerate(pieces)
        )
        self.joins_words = any(re.search("[^ ] ", piece) for piece in pieces)
        self._cache = PieceCache()

    def encode(self, spaced: pa.Array) -> Encoded:
        """The ids of texts that each have a space and something after it.

        Unless a token reaches from one word into the next, each word is such a text by itself.
        """
        if self.joins_words:
            return self._encode_whole(spaced)
        data, offsets = W.flatten_bytes(spaced)
        space = W.byte_mask(data, b" ")
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets[1:] - 1], cut[offsets] = False, True
        return self._cache.encode(
            data, offsets, np.flatnonzero(cut), self._encode_whole
        )

    def _encode_whole(self, spaced: pa.Array) -> Encoded:
        texts = pc.utf8_slice_codeunits(spaced.cast(pa.string()), 1).to_pylist()
        lists = self._model.encode(texts, num_threads=1)
        return np.fromiter(chain.from_iterable(lists), ID), np.fromiter(
            map(len, lists), np.int64
        )


def split_at_word_boundaries(
    spaced: pa.Array, least_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """The stretches of all texts, and the number of stretches before each text and of all.

    A stretch ends with its text, or with the first word that takes it beyond ``least_bytes``. So
    unless a tokenizer ``joins_words``, a text's ids are those of its stretches. A null has none.
    """
    (data, offsets), cuts = W.flatten_bytes(spaced), []
    for long in np.flatnonzero(np.diff(offsets) > least_bytes):
        start, end = offsets[long : long + 2]
        while word := _WORD_END.search(data, start + least_bytes, end):
            cuts.append(start := word.end())
    edges = np.union1d(offsets, np.array(cuts, np.int64))
    return W.to_binary(data, edges), np.searchsorted(edges, offsets)
