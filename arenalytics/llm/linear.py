"""Logistic regression in numpy for small, dense training samples."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x outputs) and intercepts for 0/1 outputs ``y`` (rows x outputs).

    Features are scaled to equal spread while fitting, so one penalty suits
    all. Accelerated gradient steps have the length that the largest
    eigenvalue of the features allows.
    """
    x = np.asarray(x, np.float32)
    centre, spread = x.mean(0), x.std(0)
    scale = np.where(spread > 0, 1 / np.maximum(spread, 1e-12), 0).astype(np.float32)
    z = (x - centre) * scale
    n = len(z)
    direction = np.ones(z.shape[1], np.float32)
    for _ in range(15):
        direction = z.T @ (z @ direction)
        size = np.linalg.norm(direction)
        direction /= max(size, 1e-12)
    step = 1 / (size / (4 * n) + 0.25 + penalty)
    w = np.zeros((z.shape[1], y.shape[1]), np.float32)
    b = np.zeros(y.shape[1], np.float32)
    ahead_w, ahead_b, pace = w, b, 1.0
    for _ in range(steps):
        miss = (sigmoid(z @ ahead_w + ahead_b) - y).astype(np.float32)
        next_w = ahead_w - step * (z.T @ miss / n + penalty * ahead_w)
        next_b = ahead_b - step * miss.mean(0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        momentum = (pace - 1) / next_pace
        ahead_w, ahead_b = next_w + momentum * (next_w - w), next_b + momentum * (next_b - b)
        w, b, pace = next_w, next_b, next_pace
    w = w * scale[:, None]
    return w.astype(np.float64), b - centre @ w
