"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, ICML 2001).

Computation is vectorized across all sequences in a batch, one time step at a time.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from marketgraph.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    MIX_A,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from marketgraph.llm.kernels.fitting import minimize, sum_by

FEATURE_BITS = 18

# Forward-backward splits longer sequences into blocks to avoid one NumPy step per token.
BLOCK_TOKENS = 512

_TOLERANCE = 1e-3
_SETTLED_LOG_ODDS = 1e-5


def feature_ids(templates: list[np.ndarray], template_offset: int = 0) -> np.ndarray:
    """Hash the values of each feature template to row indices in the weight table."""
    ids = np.empty((len(templates), len(templates[0])), np.uint64)
    for template_id, (row, values) in enumerate(
        zip(ids, templates), template_offset + 1
    ):
        row[:] = values
        row += np.uint64(template_id * int(MIX_A) % (1 << 64))
    ids *= GOLDEN_GAMMA
    ids >>= np.uint64(64 - FEATURE_BITS)
    return ids.view(np.int64)


class Features(NamedTuple):
    """Feature ids, one row per template.

    There is one column per token, or ``widths`` columns per token, such as one per character.
    """

    ids: np.ndarray
    widths: np.ndarray | None = None

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each token and label."""
        total = weights.take(self.ids[0], axis=0)
        for template in self.ids[1:]:
            total += weights.take(template, axis=0)
        if self.widths is None or not len(total):
            return total
        return np.add.reduceat(total, lengths_to_offsets(self.widths)[:-1])

    def gradient(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        """Sum the token errors for each feature and label."""
        if self.widths is not None:
            errors = np.repeat(errors, self.widths, axis=0)
        errors = np.asfortranarray(errors)
        return sum(sum_by(template, errors, n_features) for template in self.ids)


class PackedSequences:
    """Time-major layout of variable-length sequences, ordered longest first.

    Each time step is a contiguous slice that aligns with a prefix of the previous step's slice.
    """

    def __init__(self, is_seq_start: np.ndarray) -> None:
        starts = np.flatnonzero(is_seq_start)
        lengths = np.diff(starts, append=len(is_seq_start))
        batch_sizes = len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        sorted_starts = starts[np.argsort(-lengths, kind="stable")]
        self._tokens = sorted_starts[concat_ranges(0, batch_sizes)] + segment_ids(
            batch_sizes
        )
        offsets = lengths_to_offsets(batch_sizes).tolist()
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(offsets, pairwise(offsets[1:]))
        ]

    def pack(self, scores: np.ndarray) -> np.ndarray:
        """Convert a (tokens, labels) array to (labels, tokens) with tokens in time-major order."""
        return np.ascontiguousarray(scores.take(self._tokens, axis=0).T)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Invert :meth:`pack`, restoring the original shape and token order."""
        inverse_order = np.empty_like(self._tokens)
        inverse_order[self._tokens] = np.arange(len(inverse_order))
        return np.ascontiguousarray(packed.T).take(inverse_order, axis=0)


class _Lattice:
    """Forward and backward messages for all sequences, rescaled at each time step."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
    ) -> None:
        self._chains = sequences
        self._moves = np.exp(transitions)
        packed = sequences.pack(emissions)
        self._peaks = packed.max(axis=0)
        self._odds = potentials = np.exp(packed - self._peaks)

        self._scales = scales = potentials.sum(axis=0)
        self._forward = forward = potentials / scales
        for prev, curr in sequences.steps:
            unnormalized = (self._moves.T @ forward[:, prev]) * potentials[:, curr]
            scales[curr] = unnormalized.sum(axis=0)
            np.divide(unnormalized, scales[curr], out=forward[:, curr])

        potentials /= scales
        self._backward = backward = np.ones_like(potentials)
        for prev, curr in reversed(sequences.steps):
            backward[:, prev] = self._moves @ (backward[:, curr] * potentials[:, curr])

    def marginals(self) -> np.ndarray:
        return self._chains.unpack(self._forward * self._backward)

    def log_partition(self) -> float:
        return np.log(self._scales).sum() + self._peaks.sum()

    def expected_transitions(self) -> np.ndarray:
        weighted_backward = self._backward * self._odds
        steps = self._chains.steps
        return self._moves * sum(
            self._forward[:, a] @ weighted_backward[:, b].T for a, b in steps
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF with ``weights`` indexed by (feature, label), ``transitions`` by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: list[Features]) -> np.ndarray:
        """Compute the emission score for each token and label."""
        return sum(group.scores(self.weights) for group in features)

    def marginals(self, emissions: np.ndarray, is_seq_start: np.ndarray) -> np.ndarray:
        """Compute each token's label marginals over its full sequence using forward-backward.

        Blocks of a long sequence are processed together and exchange boundary messages until
        convergence. This takes at most one pass per block, and usually two in total, because a
        token's influence decays with distance.
        """
        positions = concat_ranges(
            0, np.diff(np.flatnonzero(is_seq_start), append=len(is_seq_start))
        )
        is_block_start = positions % BLOCK_TOKENS == 0
        blocks = PackedSequences(is_block_start)
        boundaries = np.flatnonzero(is_block_start & ~is_seq_start)
        probs = _Lattice(emissions, self.transitions, blocks).marginals()

        exp_transitions = np.exp(self.transitions)
        messages = np.zeros((2, len(boundaries), len(exp_transitions)), emissions.dtype)
        for _ in range(positions.max(initial=0) // BLOCK_TOKENS):
            # Each side of a boundary divides out the incoming message before sending its belief.
            forward = (probs[boundaries - 1] / np.exp(messages[1])) @ exp_transitions
            backward = (probs[boundaries] / np.exp(messages[0])) @ exp_transitions.T
            new_messages = np.log([forward, backward])
            new_messages -= new_messages.max(axis=2, keepdims=True)
            if np.abs(new_messages - messages).max() < _SETTLED_LOG_ODDS:
                break
            messages = new_messages
            adjusted_emissions = emissions.copy()
            adjusted_emissions[boundaries] += messages[0]
            adjusted_emissions[boundaries - 1] += messages[1]
            probs = _Lattice(adjusted_emissions, self.transitions, blocks).marginals()
        return probs

    def best_labels(
        self, emissions: np.ndarray, is_seq_start: np.ndarray
    ) -> np.ndarray:
        """Return the most likely label path for each sequence using Viterbi decoding.

        If a token's score for label 0 leads by more than any two transitions can offset, it must
        have that label on the best path. Sequences are split at these tokens, and only the
        remaining segments are decoded.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_ambiguous = np.zeros(len(emissions), bool)
        for label in range(1, len(transitions)):
            is_ambiguous |= emissions[:, label] + max_gain[label] >= emissions[:, 0]
        is_continuation = ~is_seq_start & (is_ambiguous | np.roll(is_ambiguous, 1))
        to_decode = np.flatnonzero(
            is_ambiguous | is_continuation | np.roll(is_continuation, -1)
        )
        labels = np.zeros(len(emissions), np.int64)
        labels[to_decode] = _viterbi(
            emissions[to_decode],
            transitions,
            PackedSequences(~is_continuation[to_decode]),
        )
        return labels


def _viterbi(
    emissions: np.ndarray, transitions: np.ndarray, sequences: PackedSequences
) -> np.ndarray:
    path_scores = sequences.pack(emissions)
    for prev, curr in sequences.steps:
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
        path_scores[:, curr] -= path_scores[:, curr].max(axis=0)
    labels = path_scores.argmax(axis=0)
    for prev, curr in reversed(sequences.steps):
        labels[prev] = (path_scores[:, prev] + transitions[:, labels[curr]]).argmax(
            axis=0
        )
    return sequences.unpack(labels)


def fit(
    features: list[Features],
    labels: np.ndarray,
    is_seq_start: np.ndarray,
    n_labels: int,
    penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximizing log-likelihood minus the L2 term ``penalty * ||w||^2 / 2``."""
    active_ids = np.unique(np.concatenate([group.ids.ravel() for group in features]))
    features = [
        group._replace(ids=np.searchsorted(active_ids, group.ids)) for group in features
    ]
    sequences = PackedSequences(is_seq_start)
    token_indices = np.arange(len(labels))
    transition_counts = np.zeros((n_labels, n_labels))
    non_start_indices = np.flatnonzero(~is_seq_start)
    np.add.at(
        transition_counts, (labels[non_start_indices - 1], labels[non_start_indices]), 1
    )

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            *np.split(params.reshape(-1, n_labels), [len(active_ids)])
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        emissions = model.scores(features)
        lattice = _Lattice(emissions, model.transitions, sequences)
        gold_score = (
            emissions[token_indices, labels].sum()
            + (transition_counts * model.transitions).sum()
        )
        errors = lattice.marginals()
        errors[token_indices, labels] -= 1
        feature_grad = sum(
            group.gradient(errors, len(active_ids)) for group in features
        )
        gradient = np.vstack(
            [feature_grad, lattice.expected_transitions() - transition_counts]
        ).ravel()
        loss = lattice.log_partition() - gold_score + penalty * (params @ params) / 2
        return loss, gradient + penalty * params

    fitted = build_model(
        minimize(objective, (len(active_ids) + n_labels) * n_labels, _TOLERANCE)
    )
    weights = np.zeros((1 << FEATURE_BITS, n_labels), np.float32)
    weights[active_ids] = fitted.weights
    return LinearChainCRF(weights, fitted.transitions.astype(np.float32))
