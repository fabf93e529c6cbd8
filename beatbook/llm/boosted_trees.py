"""Gradient-boosted trees for binary classification with monotonic constraints.

Splits maximise the second-order gain of the logistic loss (Chen and Guestrin, 2016). A split on a
constrained feature must produce child values that satisfy the constraint, and their midpoint then
bounds both subtrees. This makes each tree, and therefore the ensemble, monotonic.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from beatbook.llm.arrays import sigmoid

_BINS = 128
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Forest:
    """Tree ensemble in flat node arrays. Leaves point to themselves for vectorized traversal."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.children[
                nodes, (feature_values > self.threshold[nodes]).astype(np.intp)
            ]
        return self.bias + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return sigmoid(self.margins(features))


class _Node(NamedTuple):
    feature: int
    threshold: float
    children: tuple[int, int]
    value: float


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    *,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit boosted trees with per-feature monotonic constraints.

    Each constraint is 1 (non-decreasing), -1 (non-increasing) or 0 (unconstrained). With no
    training rows, every predicted probability is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, labels, constraints, bias, learning_rate)
    roots = [builder.add_tree(depth) for _ in range(trees)]
    node_arrays = (np.array(column) for column in zip(*builder.nodes))
    return Forest(bias, depth, np.array(roots), *node_arrays)


class _TreeBuilder:
    """Builds trees on binned features, fitting each to the residuals of the previous trees."""

    def __init__(
        self, features, labels, constraints, bias: float, learning_rate: float
    ):
        self.features = features
        self.labels = labels
        self.directions = constraints
        self.learning_rate = learning_rate
        self.bins = np.column_stack([_quantile_bins(column) for column in features.T])
        self.margins = np.full(len(labels), bias)
        self.nodes: list[_Node] = []

    def add_tree(self, depth: int) -> int:
        predicted = sigmoid(self.margins)
        self.gradients, self.curvatures = predicted - self.labels, predicted * (
            1 - predicted
        )
        return self._add_node(np.arange(len(self.labels)), depth, -np.inf, np.inf)

    def _add_node(self, rows: np.ndarray, depth: int, low: float, high: float) -> int:
        value, _ = _optimal_leaf_value(
            self.gradients[rows].sum(), self.curvatures[rows].sum(), low, high
        )
        index = len(self.nodes)
        self.nodes.append(_Node(0, np.inf, (index, index), self.learning_rate * value))
        split = self._best_split(rows, low, high) if depth else None
        if split is None:
            self.margins[rows] += self.learning_rate * value
            return index
        left_mask = self.bins[rows, split.feature] <= split.last_left_bin
        feature_values = self.features[rows, split.feature]
        threshold = (
            feature_values[left_mask].max() + feature_values[~left_mask].min()
        ) / 2
        lower = (low, split.middle_value)
        upper = (split.middle_value, high)
        child_bounds = {
            0: ((low, high), (low, high)),
            1: (lower, upper),
            -1: (upper, lower),
        }
        left_bounds, right_bounds = child_bounds[self.directions[split.feature]]
        left = self._add_node(rows[left_mask], depth - 1, *left_bounds)
        right = self._add_node(rows[~left_mask], depth - 1, *right_bounds)
        self.nodes[index] = _Node(split.feature, threshold, (left, right), 0.0)
        return index

    def _best_split(self, rows: np.ndarray, low: float, high: float) -> _Split | None:
        num_features = self.bins.shape[1]
        flat_bins = (self.bins[rows] + _BINS * np.arange(num_features)).ravel()

        def cumulative_histogram(values: np.ndarray) -> np.ndarray:
            sums = np.bincount(
                flat_bins, np.repeat(values, num_features), num_features * _BINS
            )
            return sums.reshape(num_features, _BINS).cumsum(axis=1)

        left_count, left_gradient, left_hessian = map(
            cumulative_histogram,
            (np.ones(len(rows)), self.gradients[rows], self.curvatures[rows]),
        )
        total_gradient = left_gradient[:, -1:]
        total_hessian = left_hessian[:, -1:]
        left_value, left_gain = _optimal_leaf_value(
            left_gradient, left_hessian, low, high
        )
        right_value, right_gain = _optimal_leaf_value(
            total_gradient - left_gradient, total_hessian - left_hessian, low, high
        )
        gain = (
            left_gain
            + right_gain
            - _optimal_leaf_value(total_gradient, total_hessian, low, high)[1]
        )
        is_monotonic = self.directions[:, None] * (right_value - left_value) >= 0
        gain[~is_monotonic | (left_count == 0) | (left_count == len(rows))] = -np.inf
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < _MIN_GAIN:
            return None
        return _Split(
            int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2
        )


def _optimal_leaf_value(gradient, hessian, low: float, high: float):
    """Return the optimal leaf value within ``[low, high]`` and the resulting loss reduction."""
    value = np.clip(-gradient / (hessian + _L2_PENALTY), low, high)
    return value, -value * (gradient + (hessian + _L2_PENALTY) * value / 2)


def _quantile_bins(column: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.sort(column), column) * _BINS // max(len(column), 1)
