"""A small logistic regression on sparse rows, for samples of bounded size."""

from __future__ import annotations

import numpy as np


class Sparse:
    """Rows of (feature, value) pairs, stored one after the other."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray] | None = None):
        sizes = [len(f) for f in features]
        self.n = len(features)
        self.row = np.repeat(np.arange(self.n), sizes)
        self.feature = np.concatenate([np.zeros(0, np.int64), *features]).astype(np.int64)
        self.value = np.concatenate([np.zeros(0), *values]) if values is not None else np.ones(len(self.feature))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, self.n)

    def back(self, slopes: np.ndarray, size: int) -> np.ndarray:
        """Sum over rows of slope times row."""
        return np.bincount(self.feature, slopes[self.row] * self.value, size)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: Sparse, labels: np.ndarray, size: int, l2: float = 1e-4, equal: Sparse | None = None, equal_weight: float = 0.0,
        steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias that fit ``labels`` (0 to 1), by full-batch Adam.

    Each row of ``equal`` is the difference of two inputs that should score alike; the mean square of
    the difference in their scores, before the sigmoid, is penalised by ``equal_weight``.
    """
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    if not rows.n:
        return weights[:-1], 0.0
    for step in range(1, steps + 1):
        error = (sigmoid(rows.dot(weights) + weights[-1]) - labels) / rows.n
        slope = rows.back(error, size + 1) + l2 * weights
        slope[-1] = error.sum()
        if equal is not None and equal.n:
            slope += equal.back(2 * equal_weight * equal.dot(weights) / equal.n, size + 1)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])
