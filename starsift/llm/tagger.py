"""A conditional random field (CRF) that tags text spans using word shape features.

A word's shape replaces lowercase and non-ASCII letters with ``a``, uppercase letters with ``A`` and
digits with ``9``. Each line is a sequence, and a word is scored on its own and adjacent words'
shapes. Labels use BIO encoding: 0 is outside, ``2k + 1`` begins kind ``k``, ``2k + 2`` continues it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from starsift.llm import words as W
from starsift.llm.crf import PackedSequences, ScoreFunction, decode
from starsift.llm.optimize import minimize

# Punctuation stripped from the start and end of a span.
_LEADING_PUNCTUATION = string.punctuation.encode().translate(None, b"+(")
_TRAILING_PUNCTUATION = string.punctuation.encode()

_SHAPES = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"9" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF span tagger.

    Attributes:
        features: Maps each feature seen in training to its ID, starting at 1.
        weights: Emission weights by position (previous, current, next word), label and feature ID.
    """

    kinds: Sequence[str]
    features: Mapping[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(row, kind, start, end)`` for each span in order, with offsets in code points."""
        lines = _Lines(texts)
        score_fn = lines.scores(self.weights, lines.feature_numbers(self.features))
        labels = decode(score_fn, lines.lengths, self.transitions)

        tagged_idx = np.flatnonzero(labels)
        kind_ids = (labels[tagged_idx] - 1) // 2
        is_span_start = lines.opens[tagged_idx] | (labels[tagged_idx] % 2 == 1)
        is_span_start |= (labels[tagged_idx - 1] - 1) // 2 != kind_ids
        first_words = tagged_idx[is_span_start]
        last_words = tagged_idx[np.roll(is_span_start, -1)]
        words = lines.words
        byte_offset = 0
        char_offset = 0
        rows = np.searchsorted(words.bounds, first_words, side="right") - 1
        spans = zip(
            rows,
            kind_ids[is_span_start],
            words.starts[first_words],
            words.ends[last_words],
        )
        for row, kind_id, start, end in spans:
            left_stripped = words.data[start:end].lstrip(_LEADING_PUNCTUATION)
            if span_text := left_stripped.rstrip(_TRAILING_PUNCTUATION).decode():
                if byte_offset < words.offsets[row]:
                    byte_offset, char_offset = words.offsets[row], 0
                char_offset += len(
                    words.data[byte_offset : end - len(left_stripped)].decode()
                )
                byte_offset = end - len(left_stripped)
                yield int(row), self.kinds[kind_id], char_offset, char_offset + len(
                    span_text
                )


def train_tagger(
    examples_df: DataFrame,
    max_examples: int = 2000,
    max_chars: int = 2000,
    reg_param: float = 0.3,
) -> Tagger:
    """Train a CRF on rows with a ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    To bound training time and model size, only the ``max_examples`` distinct examples with the
    smallest hashes are used, among those of up to ``max_chars`` characters. Null texts and
    incomplete spans are ignored, and null ``spans`` count as empty. A model trained on no examples
    tags nothing.
    """
    eligible_df = (
        examples_df.select("text", "spans")
        .filter(length("text") <= max_chars)
        .distinct()
    )
    rows = eligible_df.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    spans = [
        (i, span) for i, row in enumerate(rows) for span in row.spans or () if span
    ]
    spans = [
        (i, span) for i, span in spans if None not in (span.kind, span.start, span.end)
    ]
    kinds = sorted({span.kind for _, span in spans})
    lines = _Lines(pa.array([row.text for row in rows], pa.string()))

    words, labels = lines.words, np.zeros(len(lines.opens), np.int64)
    for i, span in spans:
        start, end = (
            len(rows[i].text[:char_offset].encode())
            for char_offset in (span.start, span.end)
        )
        first_word = np.searchsorted(words.ends, words.offsets[i] + start, side="right")
        span_labels = labels[
            first_word : np.searchsorted(words.starts, words.offsets[i] + end)
        ]
        span_labels[:] = 2 * kinds.index(span.kind) + 2
        span_labels[:1] -= 1
    sequences = PackedSequences(lines.lengths)
    labels, context = labels[sequences.tokens], [
        shape_ids[sequences.tokens] for shape_ids in lines.context
    ]

    unique_features = dict.fromkeys(
        feature for shape in lines.shapes for feature in _features(shape)
    )
    feature_to_id = {
        feature: feature_id for feature_id, feature in enumerate(unique_features, 1)
    }
    feature_ids = lines.feature_numbers(feature_to_id)
    num_labels = 2 * len(kinds) + 1
    weights_shape = (len(context), num_labels, len(feature_to_id) + 1)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[num_labels**2 :].reshape(weights_shape), params[
            : num_labels**2
        ].reshape(num_labels, num_labels)

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        scores = lines.scores(weights, feature_ids)(sequences.tokens)
        loss, token_grads, transition_grads = sequences.loss(
            scores, transitions, labels
        )
        shape_grads = (
            np.bincount(shape_ids, grad, len(feature_ids))
            for shape_ids in context
            for grad in token_grads
        )
        feature_grads = (
            np.bincount(
                feature_ids.ravel(), grad.repeat(feature_ids.shape[1]), weights_shape[2]
            )
            for grad in shape_grads
        )
        return loss, np.concatenate([transition_grads.ravel(), *feature_grads])

    fitted_params = minimize(
        compute_loss_and_grad,
        num_labels**2 + np.prod(weights_shape),
        reg_param,
        tolerance=1e-4,
    )
    return Tagger(
        kinds, feature_to_id, *unpack_params(fitted_params.astype(np.float32))
    )


class _Lines:
    """The lines of a batch of texts, represented as sequences of word shapes.

    Attributes:
        opens: Whether each word is the first in its line.
        lengths: The number of words in each line.
        shapes: The distinct shapes. The last is an empty shape used as padding at line boundaries.
        context: The shape IDs of the previous, current and next word, for each word.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = W.Words(texts)
        newline_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) == ord("\n")
        )
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[np.searchsorted(words.starts, newline_offsets)] = is_boundary[
            words.bounds
        ] = True
        self.opens = is_boundary[:-1]
        self.lengths = np.diff(np.flatnonzero(is_boundary))

        shape_bytes = words.data.translate(_SHAPES, W.WHITESPACE)
        encoded = W.to_binary(
            shape_bytes, W.counts_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        self.shapes = [*encoded.dictionary.to_pylist(), b""]
        current_ids = encoded.indices.to_numpy().astype(np.intp)
        padding_id = len(self.shapes) - 1
        previous_ids = np.where(is_boundary[:-1], padding_id, np.roll(current_ids, 1))
        next_ids = np.where(is_boundary[1:], padding_id, np.roll(current_ids, -1))
        self.context = previous_ids, current_ids, next_ids

    def feature_numbers(self, feature_to_id: Mapping[tuple, int]) -> np.ndarray:
        """Return one row of feature IDs per shape, using 0 for unknown features."""
        return np.array(
            [
                [feature_to_id.get(f, 0) for f in _features(shape)]
                for shape in self.shapes
            ]
        )

    def scores(self, weights: np.ndarray, feature_ids: np.ndarray) -> ScoreFunction:
        """Return a function that maps word indices to per-label emission scores."""
        tables = list(zip(weights[:, :, feature_ids].sum(3), self.context))
        return lambda word_idx: sum(
            table.take(shape_ids[word_idx], axis=1) for table, shape_ids in tables
        )


def _features(shape: bytes) -> tuple[tuple, ...]:
    return (_cached_shape_features if len(shape) <= 64 else _shape_features)(shape)


def _shape_features(shape: bytes) -> tuple[tuple, ...]:
    stripped = shape.lstrip(_LEADING_PUNCTUATION).rstrip(_TRAILING_PUNCTUATION)
    collapsed = re.sub(rb"(?s)(.)(?=\1)", b"", stripped)
    num_digits = stripped.count(b"9")
    return (
        ("any",),
        ("shape", stripped if len(stripped) <= 16 else None),
        ("runs", collapsed if len(collapsed) <= 10 else None),
        ("classes", bytes(sorted(set(stripped)))),
        ("length", min(len(stripped) // 4, 10), num_digits > 0),
        ("digits", min(num_digits, 20)),
        ("changes", len(collapsed).bit_length()),
        (
            "marks",
            min(stripped.count(b"."), 4),
            min(stripped.count(b":"), 3),
            b"@" in stripped,
        ),
        ("first", shape[:1]),
        ("last", shape[-1:]),
    )


_cached_shape_features = lru_cache(maxsize=2**14)(_shape_features)
