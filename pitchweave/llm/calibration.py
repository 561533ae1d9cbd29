"""Probabilities from classifier outputs, by logistic regression on held-out examples."""

from __future__ import annotations

import numpy as np


def calibrated(logits: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights (one per column of ``logits``, and an offset) that turn logits into log-odds.

    Targets are smoothed by the class counts, so that perfect classifiers get finite
    weights, and steps are limited, so that Newton's method can't overshoot.
    """
    hits = truth.sum()
    target = np.where(truth > 0, (hits + 1) / (hits + 2), 1 / (len(truth) - hits + 2))
    scale = np.abs(logits).mean(0) + 1e-9
    x = np.column_stack([logits / scale, np.ones(len(truth))])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(bend, x.T @ (p - target) + 1e-2 * w)
        w -= step / max(1.0, float(np.abs(step).max()))
    return np.append(w[:-1] / scale, w[-1])


def probabilities(logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability from logits and the weights that ``calibrated`` found."""
    return 1 / (1 + np.exp(-np.clip(logits @ weights[:-1] + weights[-1], -30, 30)))
