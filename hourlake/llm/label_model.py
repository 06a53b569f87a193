"""Weak supervision: estimate labeler accuracies by expectation-maximisation, then train a classifier.

Both steps operate on counts of distinct vote patterns, whose number does not grow with the corpus.
"""

from typing import NamedTuple

import numpy as np

from hourlake.llm.training import sigmoid

# Pseudo-counts of correct and incorrect votes. The prior assumes that labelers are better than chance.
_PRIOR_RIGHT, _PRIOR_WRONG = 8, 2
_MAX_STEPS, _TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """Each labeler's accuracy when it votes, and the posterior probability that each pattern is a true span."""

    accuracies: np.ndarray
    posterior: np.ndarray


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, gold_labels: np.ndarray
) -> LabelModel:
    """Fit the one-coin Dawid-Skene (1979) model to the patterns in `votes`, weighted by `counts`.

    Votes are -1, 0 or 1. `gold_labels` is 0 or 1 where a pattern's class is known, and NaN otherwise. Three
    constraints prevent label switching on a corpus dominated by true spans: the class prior is uniform,
    abstentions are uninformative, and no labeler is worse than chance.
    """
    posterior = np.where(
        np.isnan(gold_labels), sigmoid(2.0 * votes.sum(axis=1)), gold_labels
    )
    total_votes = counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
    for _ in range(_MAX_STEPS):
        correct_votes = (
            (counts * posterior) @ (votes > 0)
            + (counts * (1 - posterior)) @ (votes < 0)
            + _PRIOR_RIGHT
        )
        accuracies = np.maximum(correct_votes / total_votes, 0.5)
        new_posterior = np.where(
            np.isnan(gold_labels), sigmoid(votes @ log_odds(accuracies)), gold_labels
        )
        converged = np.abs(new_posterior - posterior).max(initial=0) < _TOLERANCE
        posterior = new_posterior
        if converged:
            break
    return LabelModel(accuracies, posterior)


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft `targets` using Newton's method, with L2 regularization towards `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + weights - prior
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > _TOLERANCE:
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights
