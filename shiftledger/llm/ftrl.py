"""Online logistic regression with FTRL-Proximal.

See McMahan and others, "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(logit):
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(n))``.

    As in the paper, ``n`` is the sum of squared gradients and ``z`` is the accumulated adjusted
    gradient. A weight is exactly zero unless ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 1.25
    beta: float = 4.0
    l1: float = 4.0
    l2: float = 0.0

    def fit(
        self, examples: Iterable[tuple[np.ndarray, int]], feature_values: np.ndarray
    ) -> np.ndarray:
        """Train on (distinct feature indices, label) pairs in order and return the weights.

        ``feature_values`` holds the value each feature takes when present.
        """
        z = np.zeros(len(feature_values))
        n = np.zeros(len(feature_values))
        for features, label in examples:
            z_i = z[features]
            n_i = n[features]
            x_i = feature_values[features]
            sqrt_n = np.sqrt(n_i)
            weights = self._weights(z_i, sqrt_n)
            gradient = (sigmoid(weights @ x_i) - label) * x_i
            n_i += gradient * gradient
            z[features] = (
                z_i + gradient - (np.sqrt(n_i) - sqrt_n) / self.alpha * weights
            )
            n[features] = n_i
        return self._weights(z, np.sqrt(n))

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )
