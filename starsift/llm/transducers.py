"""A byte-level BPE tokenizer, compiled into two deterministic transducers.

``Splitter`` reads characters and marks where the tokenizer's pattern begins a piece.
``MergeCounter`` reads the marked bytes, and each of its transitions emits a number of tokens.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starsift.llm.byte_bpe import Vocabulary

# Separator that never occurs in valid UTF-8. Counts as one token; the pattern cannot look past it.
BARRIER = b"\xff"

# Added to the first byte of each piece.
PIECE_START_FLAG = 256

# Character classes distinguished by the split pattern, and the splitter's states. The
# pattern is 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
_CharClass = IntEnum(
    "_Char", "NONE BARRIER SPACE BLANK DIGIT SIGN QUOTE LETTER STMD RV E L", start=0
)
_SplitState = IntEnum(
    "_Seen", "NOTHING SPACE BLANK DIGITS SIGNS QUOTE LETTERS QUOTE_RV QUOTE_L", start=0
)

_NAMED_CHARACTERS = {
    " ": _CharClass.SPACE,
    "'": _CharClass.QUOTE,
    **dict.fromkeys("stmd", _CharClass.STMD),
    **dict.fromkeys("rv", _CharClass.RV),
    "e": _CharClass.E,
    "l": _CharClass.L,
    BARRIER.decode(errors="surrogateescape"): _CharClass.BARRIER,
}

_CONTRACTION_TRANSITIONS = {
    (_SplitState.QUOTE, _CharClass.STMD): _SplitState.NOTHING,
    (_SplitState.QUOTE, _CharClass.RV): _SplitState.QUOTE_RV,
    (_SplitState.QUOTE, _CharClass.L): _SplitState.QUOTE_L,
    (_SplitState.QUOTE_RV, _CharClass.E): _SplitState.NOTHING,
    (_SplitState.QUOTE_L, _CharClass.L): _SplitState.NOTHING,
}

# State entered when a character class starts a piece; unlisted classes are letters.
_START_STATES = {
    _CharClass.BARRIER: _SplitState.NOTHING,
    _CharClass.SPACE: _SplitState.SPACE,
    _CharClass.BLANK: _SplitState.BLANK,
    _CharClass.DIGIT: _SplitState.DIGITS,
    _CharClass.SIGN: _SplitState.SIGNS,
    _CharClass.QUOTE: _SplitState.QUOTE,
}

# Splitter output flags: a piece starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2


class Splitter:
    """The split pattern as a nine-state table. Delayed output gives one character of lookahead."""

    start, padding = _SplitState.NOTHING, _CharClass.NONE

    def __init__(self) -> None:
        transitions = [
            _split_transition(state, char_class)
            for state in _SplitState
            for char_class in _CharClass
        ]
        self._targets, self._outputs = np.array(transitions, np.uint8).T.copy()
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._classes[list(map(ord, _NAMED_CHARACTERS))] = list(
            _NAMED_CHARACTERS.values()
        )

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and output for each (state, character class) pair."""
        indices = states * len(_CharClass) + symbols
        return self._targets.take(indices), self._outputs.take(indices)

    def symbols(self, text: str) -> np.ndarray:
        """Map each character in ``text`` to its character class."""
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _CharClass.NONE]).tolist():
            self._classes[code_point] = _classify_character(chr(code_point))
        return self._classes.take(code_points)

    @staticmethod
    def beginnings(outputs: np.ndarray) -> np.ndarray:
        """Return a mask of characters that start a piece, given the outputs for the full input."""
        is_piece_start = outputs & _HERE > 0
        is_piece_start[:-1] |= outputs[1:] & _BEFORE > 0
        return is_piece_start


def _split_transition(
    state: _SplitState, char_class: _CharClass
) -> tuple[_SplitState, int]:
    if char_class == _CharClass.NONE:
        return state, 0
    if (state, char_class) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, char_class], 0
    if state in (_SplitState.QUOTE_RV, _SplitState.QUOTE_L):
        # The contraction did not match, so the letter after the quote starts a word.
        next_state, output = _split_transition(_SplitState.LETTERS, char_class)
        return next_state, output | _BEFORE

    start_state = _START_STATES.get(char_class, _SplitState.LETTERS)
    run_state = _SplitState.SIGNS if char_class == _CharClass.QUOTE else start_state
    if char_class == _CharClass.BARRIER:
        return start_state, _HERE
    if state not in (_SplitState.SPACE, _SplitState.BLANK):
        continues_run = run_state == (
            _SplitState.SIGNS if state == _SplitState.QUOTE else state
        )
        return (run_state, 0) if continues_run else (start_state, _HERE)
    if char_class in (_CharClass.SPACE, _CharClass.BLANK):
        return start_state, 0
    # Split off the last character of a whitespace run. A space prefixes the next piece; any other
    # whitespace character becomes its own piece.
    return (
        (run_state, _BEFORE)
        if state == _SplitState.SPACE
        else (start_state, _BEFORE | _HERE)
    )


def _classify_character(character: str) -> _CharClass:
    """Classify using the tokenizer's own pattern, whose Unicode tables may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for sample, char_class in (
        ("a", _CharClass.LETTER),
        ("1", _CharClass.DIGIT),
        ("!", _CharClass.SIGN),
    ):
        if len(pre_tokenize(sample + character)) == 1:
            return char_class
    return _CharClass.BLANK


class _MergeState(NamedTuple):
    """A ``MergeCounter`` state, tracking every possible continuation of a piece's encoding.

    Attributes:
        last: The last token, assuming a token ends at this position.
        owed: The number of pending (not yet emitted) tokens in that case.
        begun: One entry per possible start of an incomplete token: its prefix so far, the bitset
            of candidate tokens, and the number of pending tokens before it.
    """

    last: bytes
    owed: int
    begun: tuple[tuple[bytes, int, int], ...]


class MergeCounter:
    """Counts the tokens that BPE merging produces for each piece, with one transition per byte.

    Applies the weighted subset construction (Mohri, 1997) to the automaton that accepts encodings:
    each transition emits the token count common to all candidate encodings. A large vocabulary has
    too many transitions to enumerate, so they are compiled lazily. Most states see only a few
    distinct bytes, so their transitions are allocated in pages of 16.
    """

    start, padding = 0, PIECE_START_FLAG + BARRIER[0]

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._clear()

    def __len__(self) -> int:
        """Return the number of compiled states."""
        return len(self._states)

    def forget_all_but(self, state_id: int) -> int:
        """Clear the compiled state cache, retaining the given state, and return its new id."""
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, marked byte) pair."""
        is_piece_start = symbols >= PIECE_START_FLAG
        high = symbols >> 4 & 15
        low = symbols & 15
        n_flushed = self._owed.take(states) * is_piece_start
        slots = 16 * (states * ~is_piece_start) + high
        transitions = self._moves.take(self._pages.take(slots) + low)
        if not transitions.all():
            cache_misses = np.flatnonzero(transitions == 0)
            for transition_key in np.unique(
                16 * slots[cache_misses] + low[cache_misses]
            ).tolist():
                self._compile(*divmod(transition_key, 256))
            transitions[cache_misses] = self._moves[
                self._pages[slots[cache_misses]] + low[cache_misses]
            ]
        return transitions >> 16, n_flushed + (transitions & 0xFFFF)

    def _clear(self) -> None:
        self._states: list[_MergeState] = []
        self._numbers: dict[_MergeState, int] = {}
        self._owed, self._pages = np.zeros(1, np.int16), np.zeros(16, np.int32)
        # Page 0 stays empty. No transition targets the start state, so 0 means "not compiled".
        self._moves, self._pages_used = np.zeros(16, np.int64), 1
        self._number(_MergeState(b"", 0, ()))

    def _number(self, state: _MergeState) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._owed):
                self._owed, self._pages = _double_capacity(
                    self._owed
                ), _double_capacity(self._pages)
            self._owed[state_id] = state.owed
        return state_id

    def _compile(self, state_id: int, byte: int) -> None:
        next_state, n_emitted = self._after(self._states[state_id], bytes([byte]))
        next_state_id = self._number(next_state)
        slot = 16 * state_id + byte // 16
        if not self._pages[slot]:
            if 16 * self._pages_used == len(self._moves):
                self._moves = _double_capacity(self._moves)
            self._pages[slot] = 16 * self._pages_used
            self._pages_used += 1
        self._moves[self._pages[slot] + byte % 16] = next_state_id << 16 | n_emitted

    def _after(self, state: _MergeState, byte: bytes) -> tuple[_MergeState, int]:
        vocabulary = self._vocabulary
        candidates = [
            (
                prefix + byte,
                vocabulary.narrowed(tokens, prefix, prefix + byte),
                n_pending,
            )
            for prefix, tokens, n_pending in state.begun
        ]
        candidates.append((byte, vocabulary.followers(state.last, byte), state.owed))
        completed, active = [], []
        for prefix, tokens, n_pending in candidates:
            if tokens & 1 and vocabulary.is_token(prefix):
                completed.append((prefix, n_pending + 1))
                tokens -= 1
            if tokens:
                active.append((prefix, tokens, n_pending))
        # Every byte sequence has exactly one encoding.
        [(last_token, total)] = completed
        n_emitted = min([total, *(n_pending for _, _, n_pending in active)])
        partial_tokens = tuple(
            (prefix, tokens, n_pending - n_emitted)
            for prefix, tokens, n_pending in active
        )
        return _MergeState(last_token, total - n_emitted, partial_tokens), n_emitted


def _double_capacity(table: np.ndarray) -> np.ndarray:
    return np.pad(table, (0, len(table)))
