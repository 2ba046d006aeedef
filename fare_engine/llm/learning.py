"""Shared utilities for the small NumPy models: the logistic function and the Adam optimiser."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser that updates parameters in place, with decoupled weight decay on matrices only."""

    def __init__(
        self,
        parameters: list[np.ndarray],
        learning_rate: float,
        weight_decay: float = 0.0,
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._decay = weight_decay
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimisation step, given a gradient for each parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            if param.ndim > 1:
                param *= 1 - self._rate * self._decay
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
