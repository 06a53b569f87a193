"""Shared training utilities for models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


def minimize(
    grad_fn: Callable[[Weights], Weights],
    weights: Weights,
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Optimize `weights` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - _SCALE_MEMORY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for name, grad in grad_fn(weights).items():
            first_moments[name] += (1 - _MOMENTUM) * (grad - first_moments[name])
            second_moments[name] += (1 - _SCALE_MEMORY) * (
                grad * grad - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
