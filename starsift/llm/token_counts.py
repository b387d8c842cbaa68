"""Exact token counts from a tokenizer compiled into transducers, without materialising tokens.

Each task concatenates its texts into a byte buffer. One transducer marks piece (pre-token)
boundaries and another counts the tokens, both vectorised over the buffer's chunks. A text's token
count is the difference between the cumulative counts at its start and end.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from starsift.llm import words as W
from starsift.llm.byte_bpe import Vocabulary, ordered_merges
from starsift.llm.state_scan import CHUNK, transduce
from starsift.llm.transducers import BARRIER, PIECE_START_FLAG, MergeCounter, Splitter
from starsift.llm.workers import Batches, get_or_create_cached, map_batches

# Longer buffers are processed in segments of this many bytes, carrying the state between segments.
STRETCH_BYTES = 20_000 * CHUNK

# A worker clears its counter's state cache at this many states (about 1 KB each).
MOST_STATES = 200_000


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row (``doc_id``, ``text``).

    Counts match ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.
    A special token that appears literally in a text counts as one token. Raises ``ValueError``
    unless the tokenizer file defines a byte-level BPE with the standard split pattern.

    Null or empty text has zero bytes and tokens, and invalid UTF-8 is counted as U+FFFD. Each row
    is counted independently and in full, so null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input returns an empty result. No shuffle is required.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    # Validate on the driver so an unsupported definition fails here rather than in every task.
    ordered_merges(json.loads(definition))
    input_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_batches(input_df, partial(_count_batch_tokens, definition), schema)


class TokenCounter:
    """Counts tokens using the split and merge transducers for a tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._splitter = Splitter()
        self._merges = MergeCounter(Vocabulary(ordered_merges(config)))
        # Added tokens are extracted first, by longest match: non-normalised, then normalised.
        token_groups = (
            [
                token["content"]
                for token in config["added_tokens"]
                if token["normalized"] == normalized
            ]
            for normalized in (False, True)
        )
        self._added = [
            re.compile(
                "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))).encode()
            )
            for tokens in token_groups
            if tokens
        ]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        parts = [b"", *texts.cast(pa.large_binary()).fill_null(b"").to_pylist()]
        for pattern in self._added:
            parts = [pattern.sub(BARRIER, part) for part in parts]
        buffer = BARRIER.join([*parts, b""])
        barrier_offsets = np.cumsum([len(part) + 1 for part in parts]) - 1
        return np.diff(self._totals(self._marked(buffer), barrier_offsets)) - 1

    def _marked(self, buffer: bytes) -> np.ndarray:
        """Return the buffer's bytes with ``PIECE_START_FLAG`` set on each piece's first byte."""
        segments = (
            buffer[i : i + STRETCH_BYTES] for i in range(0, len(buffer), STRETCH_BYTES)
        )
        state, outputs = self._splitter.start, []
        for text in codecs.iterdecode(segments, "utf-8", "surrogateescape"):
            trace = transduce(self._splitter, self._splitter.symbols(text), state)
            outputs.append(
                trace.outputs.astype(np.uint8, order="C").ravel()[: len(text)]
            )
            state = trace.last_state
        data = np.frombuffer(buffer, np.uint8)
        is_piece_start = np.zeros(len(buffer), bool)
        is_piece_start[data & 0xC0 != 0x80] = self._splitter.beginnings(
            np.concatenate(outputs)
        )
        return is_piece_start * np.uint16(PIECE_START_FLAG) + data

    def _totals(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at each of ``positions``, which must be ascending."""
        state = self._merges.start
        running_total = 0
        totals = []
        for start in range(0, len(symbols), STRETCH_BYTES):
            if len(self._merges) >= MOST_STATES:
                state = self._merges.forget_all_but(state)
            segment = symbols[start : start + STRETCH_BYTES]
            trace = transduce(self._merges, segment, state)
            offsets = (
                positions[
                    slice(*np.searchsorted(positions, [start, start + len(segment)]))
                ]
                - start
            )
            *segment_totals, running_total = running_total + trace.totals(
                np.append(offsets, len(segment) - 1)
            )
            totals += segment_totals
            state = trace.last_state
        return np.array(totals)


def _count_batch_tokens(definition: str, batches: Batches) -> Iterator[Sequence]:
    for chunk in W.chunks(batches):
        texts = chunk["text"]
        counts = get_or_create_cached(TokenCounter, definition).count(texts)
        yield chunk["doc_id"], np.diff(W.flatten_bytes(texts)[1]), counts
