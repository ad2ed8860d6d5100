"""Gradient-boosted trees over small integer features (Friedman, 2001).

The trees are stored as plain arrays, so candidates are scored in the task that generates them and
never need to be shuffled.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.calibration import sigmoid

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree with a split feature and threshold per node. Greater values go right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.int64)
        for level in self.levels:
            nodes = _route_to_children(rows, nodes, *level)
        return self.leaves[nodes]


def predict_margins(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Return the ensemble's log-odds for each row."""
    return sum(tree(rows) for tree in trees)


def fit_boosted_trees(
    rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees sequentially, each to the logistic loss residuals of the preceding trees."""
    trees, margins = [], np.zeros(len(rows))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(_fit_tree(rows, labels - probs, probs * (1 - probs), depth))
        margins += trees[-1](rows)
    return trees


def _fit_tree(
    rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    levels, nodes = [], np.zeros(len(rows), np.int64)
    for level in range(depth):
        residual_left = _cumulative_histogram(rows, nodes, 2**level, residuals)
        hessian_left = _cumulative_histogram(rows, nodes, 2**level, hessians)
        gains = _gain(residual_left, hessian_left) + _gain(
            residual_left[..., -1:] - residual_left,
            hessian_left[..., -1:] - hessian_left,
        )
        levels.append(
            np.divmod(gains.reshape(2**level, -1).argmax(axis=1), gains.shape[2])
        )
        nodes = _route_to_children(rows, nodes, *levels[-1])
    residual_sum, hessian_sum = (
        np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
    )
    return Tree(levels, _LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY))


def _cumulative_histogram(
    rows: np.ndarray, nodes: np.ndarray, n_nodes: int, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` over the rows that would go left, for each node, feature and threshold."""
    shape = n_nodes, rows.shape[1], int(rows.max()) + 1
    bins = (nodes[:, None] * shape[1] + np.arange(shape[1])) * shape[2] + rows
    sums = np.bincount(bins.ravel(), np.repeat(values, shape[1]), np.prod(shape))
    return sums.reshape(shape).cumsum(axis=2)


def _gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _L2_PENALTY)


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])
