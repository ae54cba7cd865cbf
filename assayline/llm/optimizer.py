"""The optimizer used to train the small models in this package."""

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    def __init__(self, parameters: np.ndarray, rate: float, damping: float = 1e-8):
        self.parameters = parameters
        self.rate = rate
        self._damping = damping
        self._sum = np.zeros_like(parameters)
        self._squares = np.zeros_like(parameters)
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        # The small offset stops the accumulators of unused parameters from decaying into slow subnormal floats.
        update = gradient + 1e-15
        self._steps += 1
        self._sum *= _MOMENTUM
        self._sum += update
        self._squares *= _MEMORY
        self._squares += np.square(update, out=update)
        # Two scalar factors convert the decayed sums to bias-corrected moments, avoiding extra array passes.
        mean_scale = (1 - _MOMENTUM) / (1 - _MOMENTUM**self._steps)
        rms_scale = ((1 - _MEMORY) / (1 - _MEMORY**self._steps)) ** 0.5
        np.sqrt(self._squares, out=update)
        update += self._damping / rms_scale
        np.divide(self._sum, update, out=update)
        update *= self.rate * mean_scale / rms_scale
        self.parameters -= update


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
