"""Cumulative-link ordinal regression with a shared linear score and ordered thresholds.

The probability of grade ``k`` or higher is the logistic function of the score minus threshold
``k`` (McCullagh, "Regression models for ordinal data", 1980). With two grades this reduces to
logistic regression.
"""

import warnings
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shelfmart.llm.arrays import Ragged

# Keeps the thresholds finite when a grade has no training examples.
_THRESHOLD_PENALTY = 1e-3
# Approximate second derivative of the loss, p * (1 - p), for a well-fitted row.
_ROW_CURVATURE = 0.01
MAX_STEPS = 500


class ConvergenceWarning(UserWarning):
    """The optimiser reached its iteration limit before the loss converged."""


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix: per-row column indices and their values."""

    columns: Ragged
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights.take(self.columns.values)
        products *= self.values
        sums = np.zeros(len(self.columns.lengths))
        non_empty = self.columns.lengths > 0
        sums[non_empty] = np.add.reduceat(
            products, self.columns.offsets[:-1][non_empty]
        )
        return sums


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """Return each row's tail probabilities: P(grade >= 1), P(grade >= 2), and so on."""
        return _logistic(rows.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    rows: SparseRows,
    grades: np.ndarray,
    n_grades: int,
    n_columns: int,
    penalty: float,
    max_steps: int = MAX_STEPS,
) -> OrdinalModel:
    """Fit grades 0 to ``n_grades - 1`` by maximum likelihood with a ridge ``penalty``.

    If the fit does not converge within ``max_steps``, emit a ``ConvergenceWarning`` and return
    the best model found.
    """
    # Empty columns always have weight 0, so exclude them from the optimisation.
    is_used = np.bincount(rows.columns.values, minlength=n_columns) > 0
    reindexed = Ragged(
        (np.cumsum(is_used) - 1)[rows.columns.values], rows.columns.offsets
    )
    rows, n_used = rows._replace(columns=reindexed), int(is_used.sum())
    penalties = np.append(
        np.full(n_used, penalty), np.full(n_grades - 1, _THRESHOLD_PENALTY)
    )

    def unpack_model(params: np.ndarray) -> OrdinalModel:
        # Thresholds after the first are stored as log increments, which keeps them ordered.
        increments = np.append(params[n_used], np.exp(params[n_used + 1 :]))
        return OrdinalModel(params[:n_used], np.cumsum(increments))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_model(params)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = rows.times(weights)
        lower = edges[grades]
        upper = edges[grades + 1]
        losses = np.logaddexp(0, lower - scores) + np.logaddexp(0, scores - upper)
        losses -= np.log(-np.expm1(lower - upper))

        p_below = _logistic(lower - scores)
        p_above = _logistic(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        entry_grad = np.repeat(p_above - p_below, rows.columns.lengths)
        entry_grad *= rows.values
        edge_grad = np.bincount(grades, p_below + gap_term, n_grades + 1)
        edge_grad = edge_grad - np.bincount(
            grades + 1, p_above + gap_term, n_grades + 1
        )
        increment_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.append(
            np.bincount(rows.columns.values, entry_grad, n_used), increment_grad
        )
        return (
            losses.sum() + (penalties * params**2).sum() / 2,
            gradient + penalties * params,
        )

    # Diagonal preconditioning gives common and rare features similar curvature.
    squared_norms = np.bincount(rows.columns.values, rows.values**2, n_used)
    squared_norms = np.append(squared_norms, np.full(n_grades - 1, len(grades)))
    scales = (penalties + _ROW_CURVATURE * squared_norms) ** -0.5

    def scaled_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(params * scales)
        return loss, gradient * scales

    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        model = unpack_model(
            _minimise(scaled_objective, np.zeros(len(scales)), max_steps) * scales
        )
    weights = np.zeros(n_columns)
    weights[is_used] = model.weights
    return model._replace(weights=weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Avoid BLAS: its multithreading makes floating-point rounding machine-dependent.
    return float(np.einsum("i,i", a, b))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=8)
    loss, gradient = objective(params)
    scale = 1 / max(np.sqrt(_dot(gradient, gradient)), 1)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for (step, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - _dot(grad_delta, direction) / curvature) * step

        for _ in range(30):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * _dot(gradient, direction):
                break
            direction /= 2
        if not loss - new_loss > 1e-6 * loss:
            return params
        grad_delta = new_gradient - gradient
        if (curvature := _dot(direction, grad_delta)) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / _dot(grad_delta, grad_delta)
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    message = f"the loss of {loss:.6g} was still falling after {max_steps} steps; raise max_steps"
    warnings.warn(message, ConvergenceWarning, stacklevel=3)
    return params
