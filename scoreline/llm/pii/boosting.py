"""Gradient-boosted trees trained on a bounded sample of small integer features and scored as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

N_BINS = 64
L2_PENALTY = 1.0
MIN_GAIN = 0.1


@dataclass(frozen=True)
class SplitNode:
    """A tree node that routes rows with ``feature`` <= ``threshold`` to ``low``. Leaves are plain floats."""

    feature: int
    threshold: int
    low: SplitNode | float
    high: SplitNode | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _grow_tree(
    x: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> SplitNode | float:
    """Grow a tree using greedy histogram-based splits, with Newton steps as leaf values."""

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + L2_PENALTY)

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(column, weights, N_BINS) for column in x.T]
        ).cumsum(axis=1)

    grad_sum = gradients.sum()
    hess_sum = hessians.sum()
    if depth:
        low_grad = cumulative_histograms(gradients)
        low_hess = cumulative_histograms(hessians)
        split_scores = leaf_score(low_grad, low_hess) + leaf_score(
            grad_sum - low_grad, hess_sum - low_hess
        )
        if split_scores.max() - leaf_score(grad_sum, hess_sum) > MIN_GAIN:
            feature, threshold = divmod(int(split_scores.argmax()), N_BINS)
            is_low = x[:, feature] <= threshold
            children = (
                _grow_tree(
                    x[mask], gradients[mask], hessians[mask], depth - 1, learning_rate
                )
                for mask in (is_low, ~is_low)
            )
            return SplitNode(feature, threshold, *children)
    return float(-learning_rate * grad_sum / (hess_sum + L2_PENALTY))


def _predict_tree(tree: SplitNode | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, SplitNode):
        return np.full(len(x), tree)
    return np.where(
        x[:, tree.feature] <= tree.threshold,
        _predict_tree(tree.low, x),
        _predict_tree(tree.high, x),
    )


def _tree_to_sql(tree: SplitNode | float, feature_exprs: Sequence[str]) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, feature_exprs)
    high_sql = _tree_to_sql(tree.high, feature_exprs)
    return (
        f"IF({feature_exprs[tree.feature]} <= {tree.threshold}, {low_sql}, {high_sql})"
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class log odds are ``slope`` times the sum of the tree outputs plus ``intercept``."""

    trees: list[SplitNode | float]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble to the feature matrix ``x`` with logistic loss. Feature values are clipped to ``N_BINS`` - 1."""
        x, margins, trees = np.minimum(x, N_BINS - 1), np.zeros(len(x)), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(x, probs - labels, probs * (1 - probs), depth, learning_rate)
            )
            margins += _predict_tree(trees[-1], x)
        return cls(trees)

    def _sums(self, x: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, x) for tree in self.trees)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.slope * self._sums(x) + self.intercept)

    def calibrated(self, x: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with slope and intercept fitted on held-out rows by Platt scaling (Platt, 1999)."""
        design_matrix = np.column_stack([self._sums(x), np.ones(len(x))])
        prior = np.array([1.0, 0.0])
        coefs = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(design_matrix @ coefs)
            hessian = design_matrix.T @ (
                design_matrix * (probs * (1 - probs))[:, None]
            ) + np.eye(2)
            coefs -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + coefs - prior
            )
        return BoostedTrees(self.trees, *coefs.tolist())

    def probability_sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the SQL equivalent of ``probabilities``, given one SQL expression per feature."""
        sum_sql = " + ".join(_tree_to_sql(tree, feature_exprs) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({sum_sql}) + {self.intercept!r}D)))"


def find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest decision threshold that achieves ``min_precision``, searching up from 0.5 in steps of 0.01."""
    thresholds = (percent / 100 for percent in range(50, 101))
    return next(
        threshold
        for threshold in thresholds
        if (labels[probabilities > threshold] - min_precision).sum() >= 0
    )
