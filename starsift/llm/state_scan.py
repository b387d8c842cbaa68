"""Data-parallel execution of a deterministic transducer over chunked input.

Each chunk defines a map from its entry state to its exit state and emitted count. These maps
compose associatively, so a parallel prefix scan finds the actual entry state of every chunk and
the cumulative count before it (Ladner and Fischer, 1980).

A transducer may have too many states to enumerate. Each map therefore starts with one speculative
entry state and is extended until it covers every exit state of the previous chunk. A misprediction
costs an extra pass but never changes the result.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

import numpy as np

CHUNK = 64

# Number of preceding symbols used to predict a chunk's entry state.
_WARMUP_STEPS = 16

_NO_STATE = -1


class Transducer(Protocol):
    """A deterministic state machine with integer states. ``padding`` pads the last input chunk."""

    start: int
    padding: int

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted value for each (state, symbol) pair."""


class Trace(NamedTuple):
    """The result of a transducer run: one output row per chunk and the cumulative sum before it."""

    outputs: np.ndarray
    before: np.ndarray
    last_state: int

    def totals(self, positions: np.ndarray) -> np.ndarray:
        """Return the inclusive prefix sum of the outputs at each position."""
        chunk_idx, offsets = np.divmod(positions, CHUNK)
        mask = np.arange(CHUNK) <= offsets[:, None]
        return self.before[chunk_idx] + (self.outputs[chunk_idx] * mask).sum(1)


class _StateMapEntry(NamedTuple):
    """One state map entry for each chunk in ``chunks``. All other chunks hold ``_NO_STATE``."""

    chunks: np.ndarray
    outputs: np.ndarray
    entries: np.ndarray
    exits: np.ndarray


def transduce(machine: Transducer, symbols: np.ndarray, initial_state: int) -> Trace:
    """Run ``machine`` from ``initial_state`` over one or more symbols."""
    padded = np.pad(
        symbols, (0, -len(symbols) % CHUNK), constant_values=machine.padding
    )
    steps = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    map_entries = _state_maps(machine, steps, initial_state)

    # From here on, a state is identified by its slot in the state map of the chunk it enters.
    successors, counts = np.zeros((2, steps.shape[1], len(map_entries)), np.int64)
    exit_states = np.stack([map_entry.exits for map_entry in map_entries], axis=1)
    for slot, map_entry in enumerate(map_entries):
        successors[:-1][exit_states[:-1] == map_entry.entries[1:, None]] = slot
        counts[map_entry.chunks, slot] = map_entry.outputs.sum(0)
    selected_slots, prefix_sums = prefix_scan(successors, counts)

    outputs = map_entries[0].outputs
    for slot, map_entry in enumerate(map_entries[1:], 1):
        is_selected = selected_slots[map_entry.chunks] == slot
        outputs[:, map_entry.chunks[is_selected]] = map_entry.outputs[:, is_selected]
    return Trace(outputs.T, prefix_sums, int(exit_states[-1, selected_slots[-1]]))


def prefix_scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Scan from state 0 and return two rows: each map's entry state and the total count before it.

    Map ``i`` transitions from state ``s`` to ``successors[i, s]`` and emits ``counts[i, s]``.
    Adjacent maps are composed in pairs, and the half-length sequence is scanned recursively.
    """
    result = np.zeros((2, len(successors)), np.int64)
    if len(successors) == 1:
        return result
    left = np.arange(0, len(successors) - 1, 2)
    right = left[:, None] + 1
    mid_states = successors[left]
    pair_successors = successors[::2].copy()
    pair_counts = counts[::2].copy()
    pair_successors[: len(left)] = successors[right, mid_states]
    pair_counts[: len(left)] += counts[right, mid_states]

    result[:, ::2] = prefix_scan(pair_successors, pair_counts)
    state, count = result[:, left]
    result[:, 1::2] = successors[left, state], count + counts[left, state]
    return result


def _state_maps(
    machine: Transducer, steps: np.ndarray, initial_state: int
) -> list[_StateMapEntry]:
    """Extend each chunk's state map until it covers every exit state of the previous chunk.

    In a long run of a repeating pattern, the state depends on where the run began, so the actual
    state would propagate only one chunk per pass. To converge faster, missing states are also
    tried on an exponentially growing number of subsequent chunks.
    """

    def mask_known_states(entry_states: np.ndarray) -> np.ndarray:
        for map_entry in map_entries:
            entry_states[entry_states == map_entry.entries] = _NO_STATE
        return entry_states

    predicted_states, _ = _run(
        machine, np.full(steps.shape[1] - 1, machine.start), steps[-_WARMUP_STEPS:, :-1]
    )
    entry_states, map_entries = np.append(initial_state, predicted_states), []
    while len(chunk_idx := np.flatnonzero(entry_states != _NO_STATE)):
        exit_states = np.full_like(entry_states, _NO_STATE)
        exit_states[chunk_idx], outputs = _run(
            machine, entry_states[chunk_idx], steps.take(chunk_idx, axis=1)
        )
        map_entries.append(
            _StateMapEntry(chunk_idx, outputs, entry_states, exit_states)
        )
        missing = mask_known_states(np.append(_NO_STATE, exit_states[:-1]))
        entry_states = mask_known_states(
            _repeat_states(missing, min(4 ** (len(map_entries) - 1), len(missing)))
        )
    return map_entries


def _repeat_states(states: np.ndarray, max_run_length: int) -> np.ndarray:
    """Forward-fill ``_NO_STATE`` gaps so each state covers at most ``max_run_length`` positions."""
    positions = np.arange(len(states))
    last_valid_idx = np.maximum.accumulate(positions * (states != _NO_STATE))
    return np.where(
        positions - last_valid_idx < max_run_length, states[last_valid_idx], _NO_STATE
    )


def _run(
    machine: Transducer, states: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, ...]:
    outputs = np.empty(steps.shape, np.int16)
    for symbols, step_outputs in zip(steps, outputs):
        states, step_outputs[:] = machine.step(states, symbols)
    return states, outputs
