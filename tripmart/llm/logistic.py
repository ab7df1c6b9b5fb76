"""Logistic regression on sparse features, for samples that fit in memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_HISTORY = 12
_SUFFICIENT_DECREASE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseRows:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    sparse: SparseRows, dense: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse and dense feature weights that minimize L2-regularized log loss."""
    n_sparse = sparse.shape[1]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = sparse.times(weights[:n_sparse]) + dense @ weights[n_sparse:]
        errors = sigmoid(logits) - targets
        loss = (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )
        gradient = np.concatenate([sparse.transposed().times(errors), errors @ dense])
        return loss, gradient + penalty * weights

    weights = minimize(loss_and_gradient, np.zeros(n_sparse + dense.shape[1]))
    return weights[:n_sparse], weights[n_sparse:]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a positive, strictly convex objective with L-BFGS.

    Stops when the relative improvement is at most `tolerance`.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    loss, gradient = objective(x)
    while True:
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[
            0
        ] > loss + _SUFFICIENT_DECREASE * gradient @ step:
            step /= 2
        x = x + step
        if loss - trial[0] <= tolerance * loss and (history or loss == trial[0]):
            return x
        history.append((step, trial[1] - gradient))
        loss, gradient = trial


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
