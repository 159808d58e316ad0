"""Small linear models, fitted on bounded samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with
    squared hinge loss; ``y`` holds -1 and 1. Both classes weigh the same."""
    x = np.c_[x, np.ones(len(x), x.dtype)]
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    rate = 1.0 / (2.0 * (x * x * share[:, None]).sum() + penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for t in range(steps):  # accelerated gradient descent
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * gap * y))
        ahead, w = new + t / (t + 3) * (new - w), new
    return w


class Marks(NamedTuple):
    """A matrix of zeros and ones: the row and column of each one."""
    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, w[self.columns], self.shape[0])

    def transposed_times(self, v: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, v[self.rows], self.shape[1])

    def only(self, keep: np.ndarray) -> "Marks":
        """The rows where ``keep`` is true."""
        at = keep[self.rows]
        return Marks((np.cumsum(keep) - 1)[self.rows[at]], self.columns[at], (int(keep.sum()), self.shape[1]))


def fit_logistic(marks: Marks, x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression by Newton's method: those of the
    columns of ``marks``, those of ``x``, and last the bias, which is not
    penalised. ``y`` holds 0 and 1. Each step is solved by conjugate gradients,
    so memory grows with the ones in ``marks`` and not with its shape."""
    x, wide = np.c_[x, np.ones(len(y))], marks.shape[1]
    ridge = np.r_[np.full(wide + x.shape[1] - 1, penalty), 1e-3]
    w = np.zeros(len(ridge))
    for _ in range(steps):
        p = sigmoid(marks.times(w[:wide]) + x @ w[wide:])
        spread = p * (1 - p)
        scale = np.r_[marks.transposed_times(spread), spread @ (x * x)] + ridge
        step, left = np.zeros(len(w)), np.r_[marks.transposed_times(y - p), (y - p) @ x] - ridge * w
        enough = 1e-8 * np.linalg.norm(left)
        ahead = near = left / scale
        for _ in range(500):
            if np.linalg.norm(left) <= enough:
                break
            v = spread * (marks.times(ahead[:wide]) + x @ ahead[wide:])
            bent = np.r_[marks.transposed_times(v), v @ x] + ridge * ahead
            size, far = left @ near, left @ near / (ahead @ bent)
            step, left = step + far * ahead, left - far * bent
            near = left / scale
            ahead = near + left @ near / size * ahead
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
