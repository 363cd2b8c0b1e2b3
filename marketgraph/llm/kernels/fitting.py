"""Optimization routines for models trained on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-10


def minimize(objective: Objective, n_weights: int, tolerance: float) -> np.ndarray:
    """Run L-BFGS from zero weights until the relative loss improvement is within ``tolerance``.

    ``objective`` must return a convex, non-negative loss and its gradient.
    """
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while gradient.any():
        direction = -_times_inverse_hessian(gradient, history)
        step_size = 1.0
        slope = _SUFFICIENT_DECREASE * (direction @ gradient)
        while (
            not (trial := objective(weights + step_size * direction))[0]
            <= loss + step_size * slope
        ):
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return weights
        step = step_size * direction
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        weights, (loss, gradient) = weights + step, trial
        if improvement <= tolerance * max(loss, 1.0):
            break
    return weights


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - (grad_diff @ result) / (step @ grad_diff)) * step
    return result


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def sum_by(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum matrix rows by group id."""
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T], axis=1
    )
