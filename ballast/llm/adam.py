"""The Adam optimiser (Kingma and Ba, 2015), for small models fitted on bounded samples."""

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Adam optimiser that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float, l1_penalty: float = 0.0
    ) -> None:
        """Apply one update. The L1 penalty uses soft thresholding, so that parameters can become exactly zero."""
        self._steps += 1
        self._mean += (1 - MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - SQUARE_DECAY) * (gradient**2 - self._square)
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - SQUARE_DECAY**self._steps)) + EPSILON
        )
        self._parameters -= step_size * self._mean / (1 - MEAN_DECAY**self._steps)
        if l1_penalty:
            self._parameters -= np.clip(
                self._parameters, -step_size * l1_penalty, step_size * l1_penalty
            )
