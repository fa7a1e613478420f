"""Gradient descent for small models trained on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SMOOTHING = 0.9, 0.99


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Optimize `weights` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly to zero.
    """
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, n_steps + 1):
        bias_correction = np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        step_size = float(learning_rate * bias_correction * (1 - (step - 1) / n_steps))
        for param, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _MOMENTUM) * (gradient - m)
            v += (1 - _SMOOTHING) * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
