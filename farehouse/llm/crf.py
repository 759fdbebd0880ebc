"""A linear-chain conditional random field (CRF) for BIO tagging.

Each token has the same number of active features, given as row indices into the weight matrix.
"""

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)

_NUM_TAGS = 3
_BATCH_SIZE = 64


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: emission weights per (feature, tag) and transition weights per tag pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and tag, summed over the first axis of ``features``."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    epochs: int = 4,
    learning_rate: float = 0.4,
) -> LinearChainCRF:
    """Fit a CRF to equal-length tagged sequences, maximising conditional likelihood with AdaGrad.

    ``tags`` has shape (sequences, tokens) and ``features`` (active features, sequences, tokens).
    """
    model = LinearChainCRF(
        np.zeros((feature_count, _NUM_TAGS), np.float32),
        np.zeros((_NUM_TAGS, _NUM_TAGS)),
    )
    weight_sq_grads = np.ones(model.weights.shape)
    transition_sq_grads = np.ones((_NUM_TAGS, _NUM_TAGS))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(tags))
        for start in range(0, len(order), _BATCH_SIZE):
            batch_idx = order[start : start + _BATCH_SIZE]
            batch_features = features[:, batch_idx]
            one_hot = np.eye(_NUM_TAGS)[tags[batch_idx]]
            marginals, pair_counts = compute_marginals(
                model.emissions(batch_features), model.transitions
            )

            feature_ids, inverse_idx = np.unique(
                batch_features.ravel(), return_inverse=True
            )
            errors = np.tile(
                (one_hot - marginals).reshape(-1, _NUM_TAGS), (len(batch_features), 1)
            )
            gradient = np.column_stack(
                [np.bincount(inverse_idx, error) for error in errors.T]
            )
            weight_sq_grads[feature_ids] += gradient**2
            model.weights[feature_ids] += (
                learning_rate * gradient / np.sqrt(weight_sq_grads[feature_ids])
            )

            gradient = (
                np.einsum("cti,ctj->ij", one_hot[:, :-1], one_hot[:, 1:]) - pair_counts
            )
            transition_sq_grads += gradient**2
            model.transitions[:] += (
                learning_rate * gradient / np.sqrt(transition_sq_grads)
            )
    return model


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts using forward-backward."""
    potentials = np.exp(
        (emissions - emissions.max(axis=2, keepdims=True)).astype(np.float64)
    )
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = potentials.copy()
    for t in range(1, potentials.shape[1]):
        forward[:, t] *= _normalise_rows(forward[:, t - 1]) @ exp_transitions
        backward[:, -t - 1] *= _normalise_rows(backward[:, -t]) @ exp_transitions.T
    pair_marginals = (
        forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :]
    )
    pair_marginals /= pair_marginals.sum(axis=(2, 3), keepdims=True)
    marginals = np.concatenate(
        [pair_marginals.sum(axis=3), pair_marginals[:, -1:].sum(axis=2)], axis=1
    )
    return marginals, pair_marginals.sum(axis=(0, 1))


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, is_sequence_start: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated sequences, each implicitly padded with ``OUTSIDE``.

    If a token's ``OUTSIDE`` emission beats the other tags by more than its two transitions could
    offset, it is ``OUTSIDE`` on every optimal path. These tokens split the sequences into short
    segments, which are decoded as a batch. The result is the same as decoding each full sequence.
    """
    two_step_scores = transitions[:, :, None] + transitions
    max_gains = (two_step_scores - two_step_scores[:, [OUTSIDE]]).max(axis=(0, 2))
    upper_bounds = np.maximum(
        *(emissions[:, tag] + max_gains[tag] for tag in (BEGIN, INSIDE))
    )
    candidate_idx = np.flatnonzero(upper_bounds > emissions[:, OUTSIDE])

    starts = np.flatnonzero(
        (np.diff(candidate_idx, prepend=-2) > 1) | is_sequence_start[candidate_idx]
    )
    offsets = np.arange(len(candidate_idx)) - np.repeat(
        starts, np.diff(starts, append=len(candidate_idx))
    )
    indices_by_step = np.split(np.argsort(offsets), np.cumsum(np.bincount(offsets)))[
        1:-1
    ]

    best_scores = emissions[candidate_idx].astype(np.float64)
    best_scores[starts] += transitions[OUTSIDE]
    backpointers = np.zeros(best_scores.shape, np.int8)
    for token_idx in indices_by_step:
        scores = best_scores[token_idx - 1, :, None] + transitions
        backpointers[token_idx] = scores.argmax(axis=1)
        best_scores[token_idx] += scores.max(axis=1)
    path = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for token_idx in reversed(indices_by_step):
        path[token_idx - 1] = backpointers[token_idx, path[token_idx]]

    tags = np.full(len(emissions), OUTSIDE, np.int8)
    tags[candidate_idx] = path
    return tags


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
