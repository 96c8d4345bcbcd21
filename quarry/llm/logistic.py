"""Logistic regression on a few inputs, small enough for the driver."""

from __future__ import annotations

import numpy as np


def curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(inputs: np.ndarray, truth: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights by Newton's method, slightly drawn towards zero."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = curve(inputs @ weights)
        slope = inputs.T @ (truth - chance) - ridge * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -3, 3)
    return weights
