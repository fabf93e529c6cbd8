"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight per feature and differ only in their ordered thresholds:

    P(grade > k) = sigmoid(score - thresholds[k]),  score = weights . features
"""

from collections import deque
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import sigmoid

_MAX_PASSES = 12
_MAX_STEPS_PER_PASS = 40
_HISTORY_SIZE = 20
_STEP_LENGTHS = 0.5 ** np.arange(20)
_TOLERANCE = 1e-7
_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.count
        ).astype(float)

    def in_columns(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with all columns not selected by ``column_mask`` set to zero."""
        mask = column_mask[self.columns]
        return SparseRows(
            self.count, self.rows[mask], self.columns[mask], self.values[mask]
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each row and threshold ``k``.

    Summing over the thresholds gives the expected grade.
    """
    return sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    max_grade: int,
    penalties: np.ndarray,
    warm_start: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to grades from 0 to ``max_grade``.

    Weights are non-negative, so padding a text with harmless words never lowers its grade. Each has
    its own ridge penalty. Thresholds are parameterised as the first threshold and successive gaps,
    so all constraints are lower bounds. The loss is convex and is minimised with projected L-BFGS,
    starting from the weights and thresholds in ``warm_start``, or else from zero weights. Most
    weights stay at zero, so each pass reads only the features whose weights are free at its start.
    """
    num_features = len(penalties)

    def loss_and_gradient(
        matrix: SparseRows, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        weights = parameters[:num_features]
        thresholds = np.cumsum(parameters[num_features:])
        loss, score_grad, threshold_grad = _log_loss(
            matrix.times(weights), thresholds, grades
        )
        grad_terms = score_grad[matrix.rows] * matrix.values
        weight_grad = (
            np.bincount(matrix.columns, grad_terms, num_features) + penalties * weights
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        return loss + penalties @ weights**2 / 2, np.append(weight_grad, gap_grad)

    grade_counts = np.bincount(grades, minlength=max_grade + 1) + 0.5
    cumulative_counts = np.cumsum(grade_counts)[:-1]
    counts_above = grade_counts.sum() - cumulative_counts
    scales = (
        np.append(
            np.bincount(features.columns, features.values**2, num_features),
            counts_above,
        )
        + 1
    )
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(max_grade - 1, _MIN_THRESHOLD_GAP)]
    )
    init_weights, init_thresholds = warm_start or (
        np.zeros(num_features),
        np.log(cumulative_counts / counts_above),
    )
    init_params = np.append(init_weights, np.diff(init_thresholds, prepend=0))
    params = np.maximum(init_params, lower_bounds)
    prev_loss = np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient = loss_and_gradient(features, params)
        if prev_loss - loss <= _TOLERANCE * (1 + loss):
            break
        free_features = features.in_columns((params > lower_bounds) | (gradient < 0))
        params = _run_lbfgs_pass(
            partial(loss_and_gradient, free_features), params, lower_bounds, scales
        )
        prev_loss = loss
    return params[:num_features], np.cumsum(params[num_features:])


def _run_lbfgs_pass(
    loss_and_gradient: Callable,
    params: np.ndarray,
    lower_bounds: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Run one pass of projected L-BFGS, holding parameters fixed while their bound is binding."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS_PER_PASS):
        is_free = (params > lower_bounds) | (gradient < 0)
        direction = np.zeros(len(params))
        free_history = [
            (step[is_free], grad_diff[is_free]) for step, grad_diff in history
        ]
        direction[is_free] = _lbfgs_direction(
            gradient[is_free], free_history, scales[is_free]
        )
        for step_length in _STEP_LENGTHS:
            trial_params = np.maximum(params + step_length * direction, lower_bounds)
            trial_loss, trial_gradient = loss_and_gradient(trial_params)
            if trial_loss < loss:
                break
        else:
            break
        history.append((trial_params - params, trial_gradient - gradient))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    scales: np.ndarray,
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over past steps and gradient changes."""
    curvature_pairs = [
        (step, grad_diff) for step, grad_diff in history if step @ grad_diff > 0
    ]
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(curvature_pairs):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / scales
    for step, grad_diff in curvature_pairs[-1:]:
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / scales))
    for (step, grad_diff), alpha in zip(curvature_pairs, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _log_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_loss = np.logaddexp(0, edges[grades] - scores)
    upper_loss = np.logaddexp(0, scores - edges[grades + 1])
    p_below, p_above, gap_factor = (
        -np.expm1(-term) for term in (lower_loss, upper_loss, np.diff(edges)[grades])
    )
    lower_grad = np.bincount(grades, p_below + 1 / gap_factor - 1, len(edges))
    upper_grad = np.bincount(grades + 1, p_above + 1 / gap_factor - 1, len(edges))
    return (
        (lower_loss + upper_loss - np.log(gap_factor)).sum(),
        p_above - p_below,
        (lower_grad - upper_grad)[1:-1],
    )
