"""A binary linear-chain conditional random field (0 = bad, 1 = good), vectorized over many chains.

With two states, each message is just the log-odds of the good state, so forward-backward is a scalar recurrence.
Chains are split into blocks processed in lockstep, so a very long chain takes one step per block, not per position.
"""

from typing import NamedTuple

import numpy as np

from hourlake.llm.training import Weights, minimize, sigmoid

_STEPS, _LEARNING_RATE = 300, 0.1
_BLOCK_SIZE = 256


class Beliefs(NamedTuple):
    """Forward and backward log-odds of the good state at each position. Both include that position's emission."""

    forward: np.ndarray
    backward: np.ndarray
    emissions: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        return sigmoid(self.forward + self.backward - self.emissions)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Beliefs:
    """Run the forward-backward algorithm on the chains delimited by `offsets`.

    `emissions` holds each position's score for the good state, and `transitions[a, b]` scores state b following a.
    """
    backward = _forward_pass(
        emissions[::-1], transitions.T, len(emissions) - offsets[::-1]
    )[::-1]
    return Beliefs(_forward_pass(emissions, transitions, offsets), backward, emissions)


def _forward_pass(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the forward log-odds, first across block boundaries and then within all blocks at once."""
    positions = np.arange(len(emissions)) - np.repeat(offsets[:-1], np.diff(offsets))
    block_starts = np.flatnonzero(positions % _BLOCK_SIZE == 0)
    log_odds = emissions.copy()
    if len(nonfinal_starts := block_starts[positions[block_starts] > 0] - _BLOCK_SIZE):
        for start, scores in zip(
            nonfinal_starts,
            _compute_block_transitions(emissions, transitions, nonfinal_starts),
            strict=True,
        ):
            log_odds[start + _BLOCK_SIZE] += _compute_message(log_odds[start], scores)
    block_sizes = np.diff(block_starts, append=len(emissions))
    for step in range(1, block_sizes.max(initial=0)):
        block_starts = block_starts[block_sizes > step]
        block_sizes = block_sizes[block_sizes > step]
        log_odds[block_starts + step] += _compute_message(
            log_odds[block_starts + step - 1], transitions
        )
    return log_odds


def _compute_block_transitions(
    emissions: np.ndarray, transitions: np.ndarray, block_starts: np.ndarray
) -> np.ndarray:
    """Compute transition scores from each block's first state to the next block's, marginalizing the states between."""
    scores = np.tile(transitions, (len(block_starts), 1, 1))
    for step in range(1, _BLOCK_SIZE):
        good_path_scores = (
            scores[:, :, 1:]
            + emissions[block_starts + step, None, None]
            + transitions[1]
        )
        scores = np.logaddexp(scores[:, :, :1] + transitions[0], good_path_scores)
    return scores


def _compute_message(log_odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(log_odds + scores[1, 1], scores[0, 1]) - np.logaddexp(
        log_odds + scores[1, 0], scores[0, 0]
    )


def gradient(
    weights: Weights, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> Weights:
    """Compute the gradient of the negative log-likelihood: expected counts minus observed counts."""
    beliefs = forward_backward(
        features @ weights["emissions"], weights["transitions"], offsets
    )
    successors = np.setdiff1d(np.arange(len(labels)), offsets, assume_unique=True)
    scores = np.empty((2, 2, len(successors)))
    scores[:] = weights["transitions"][..., None]
    scores[1, :] += beliefs.forward[successors - 1]
    scores[:, 1] += beliefs.backward[successors]
    pair_potentials = np.exp(scores - scores.max(axis=(0, 1)))
    observed_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    ).reshape(2, 2)
    return {
        "emissions": (beliefs.marginals - labels) @ features,
        "transitions": (pair_potentials / pair_potentials.sum(axis=(0, 1))).sum(axis=2)
        - observed_counts,
    }


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> Weights:
    """Fit the weights by maximizing the L2-regularized conditional log-likelihood of the binary `labels`."""

    def regularized_gradient(weights: Weights) -> Weights:
        grads = gradient(weights, features, labels, offsets)
        return {name: grad + l2_penalty * weights[name] for name, grad in grads.items()}

    initial_weights = {
        "emissions": np.zeros(features.shape[1]),
        "transitions": np.zeros((2, 2)),
    }
    return minimize(regularized_gradient, initial_weights, _STEPS, _LEARNING_RATE)
