"""Batched inference for a linear-chain conditional random field (CRF).

Emission scores are matrices of shape (labels, tokens). ``transitions[a, b]`` is the score of
transitioning from label ``a`` to label ``b``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from starsift.llm.words import counts_to_offsets, concat_ranges

# Decoding takes one time step per token of the longest sequence, so sequences with more than LONG
# tokens are split into blocks that are decoded as a batch.
LONG = 2048
BLOCK = 256

# Blocks per batch, chosen so that their transfer matrices fit in the CPU cache.
_BLOCKS_AT_A_TIME = 512

# Maps token indices (into the concatenated sequences) to their emission scores.
ScoreFunction = Callable[[np.ndarray], np.ndarray]


class PackedSequences:
    """Variable-length sequences in time-major order, so each time step is a contiguous slice.

    Attributes:
        tokens: For each column, the index of its token in the concatenated sequences.
    """

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.tokens = (
            counts_to_offsets(lengths)[order][concat_ranges(0, batch_sizes)] + step
        )
        self._cuts = counts_to_offsets(batch_sizes).tolist()
        self._openings = slice(0, np.count_nonzero(lengths))

    def links(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) column slices for each time step after the first."""
        steps = range(1, len(self._cuts) - 1)
        offsets = self._cuts
        for step in reversed(steps) if backwards else steps:
            prev_start, start, end = offsets[step - 1 : step + 2]
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def viterbi(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each column's label on the highest-scoring path through its sequence."""
        best = scores.copy()
        for prev, curr in self.links():
            incoming = (best[:, None, prev] + transitions[:, :, None]).max(0)
            # Only differences within a column matter, so keep values small to preserve precision.
            best[:, curr] += incoming - incoming[0]
        labels = best.argmax(0)
        for prev, curr in self.links(backwards=True):
            labels[prev] = (best[:, prev] + transitions[:, labels[curr]]).argmax(0)
        return labels

    def loss(
        self, scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward to get the negative log-likelihood of ``labels`` and gradients."""
        columns = np.arange(len(labels))
        shifted = scores - scores.max(0, initial=-np.inf)
        exp_scores = np.exp(shifted)
        exp_trans = np.exp(transitions)
        alpha = exp_scores.copy()
        scales = exp_scores.sum(0)
        alpha[:, self._openings] /= scales[self._openings]
        for prev, curr in self.links():
            alpha[:, curr] *= exp_trans.T @ alpha[:, prev]
            scales[curr] = alpha[:, curr].sum(0)
            alpha[:, curr] /= scales[curr]

        beta = np.ones_like(exp_scores)
        expected = np.zeros_like(exp_trans)
        observed = np.zeros_like(exp_trans)
        for prev, curr in self.links(backwards=True):
            weighted_beta = exp_scores[:, curr] * beta[:, curr] / scales[curr]
            beta[:, prev] = exp_trans @ weighted_beta
            expected += alpha[:, prev] @ weighted_beta.T
            np.add.at(observed, (labels[prev], labels[curr]), 1)
        score_grad = alpha * beta
        score_grad[labels, columns] -= 1
        nll = (
            np.log(scales).sum()
            - shifted[labels, columns].sum()
            - (observed * transitions).sum()
        )
        return nll, score_grad, expected * exp_trans - observed


def decode(
    score_fn: ScoreFunction, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode sequences of any length and return one label per token.

    For a long sequence, the last label of each block is decoded first. Each block is then decoded
    as a short sequence with fixed boundary labels, so the result is still exact.
    """
    n_blocks = np.where(lengths > LONG, -(-lengths // BLOCK), lengths > 0)
    # Only the first block of a sequence can be shorter than BLOCK.
    ends = np.repeat(np.cumsum(lengths), n_blocks) + BLOCK * concat_ranges(
        1 - n_blocks, n_blocks
    )
    is_first = concat_ranges(0, n_blocks) == 0
    is_split = np.repeat(n_blocks > 1, n_blocks)
    sizes = np.diff(ends, prepend=0)
    packed = PackedSequences(sizes)
    scores = score_fn(packed.tokens)
    labels = np.empty_like(packed.tokens)
    if is_split.any():
        ends = ends[is_split]
        sizes = sizes[is_split]
        is_first = is_first[is_split]
        end_labels = _decode_block_end_labels(
            _block_transfer_matrices(score_fn, ends, sizes, is_first, transitions),
            is_first,
        )
        columns = np.empty_like(packed.tokens)
        columns[packed.tokens] = np.arange(len(columns))
        scores[:, columns[(ends - sizes)[~is_first]]] += transitions[
            np.roll(end_labels, 1)[~is_first]
        ].T
        scores[:, columns[ends - 1]] = np.where(
            np.arange(len(scores))[:, None] == end_labels, 0, -np.inf
        )
    labels[packed.tokens] = packed.viterbi(scores, transitions)
    return labels


def _block_transfer_matrices(
    score_fn: ScoreFunction,
    ends: np.ndarray,
    sizes: np.ndarray,
    is_first: np.ndarray,
    transitions: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each block's matrix of best path scores, indexed by (preceding label, last label)."""
    for batch_start in range(0, len(ends), _BLOCKS_AT_A_TIME):
        batch = slice(batch_start, batch_start + _BLOCKS_AT_A_TIME)
        tokens = ends[batch] - sizes[batch] + np.arange(BLOCK)[:, None]
        scores = score_fn(np.minimum(tokens, ends[batch] - 1).ravel()).reshape(
            -1, *tokens.shape
        )
        best = transitions[:, :, None] * ~is_first[batch] + scores[:, 0]
        incoming = np.empty_like(best)
        candidates = np.empty_like(best)
        # Tile the transitions so that the additions run over long contiguous arrays.
        tiled_trans = np.repeat(transitions[:, :, None], best.shape[2], axis=2)
        for step in range(1, BLOCK):
            np.add(best[:, :1], tiled_trans[0], out=incoming)
            for prev_label in range(1, len(tiled_trans)):
                np.add(
                    best[:, prev_label, None], tiled_trans[prev_label], out=candidates
                )
                np.maximum(incoming, candidates, out=incoming)
            # As in ``viterbi``, keep values small to preserve precision.
            incoming += scores[:, step] - incoming[0, 0]
            finished = step >= sizes[batch]
            incoming[:, :, finished] = best[:, :, finished]
            best, incoming = incoming, best
        yield from best.transpose(2, 0, 1)


def _decode_block_end_labels(
    transfers: Iterator[np.ndarray], is_first: np.ndarray
) -> np.ndarray:
    """Return the last label of each block by running Viterbi with one step per block."""
    backpointers, end_labels = [], []
    for transfer, starts_sequence in zip(transfers, is_first):
        if starts_sequence:
            best = np.zeros(len(transfer))
        candidates = best[:, None] + transfer
        best = candidates.max(0)
        backpointers.append(candidates.argmax(0))
        end_labels.append(best.argmax())
    for block in np.flatnonzero(~is_first)[::-1]:
        end_labels[block - 1] = backpointers[block][end_labels[block]]
    return np.array(end_labels)
