"""Gradient-boosted trees, trained on a bounded sample and evaluated as a plain SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, tanh

from tillhouse.llm.arrays import sigmoid

TREES = 24
DEPTH = 4
LEARNING_RATE = 0.5

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class SplitNode:
    feature: int
    threshold: int
    up_to: Tree
    above: Tree


Tree = SplitNode | float


def fit_trees(features: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees to an integer feature matrix using Newton boosting with logistic loss (Friedman et al. 2000)."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(TREES):
        probabilities = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                labels - probabilities,
                probabilities * (1 - probabilities),
                DEPTH,
            )
        )
        margins += _predict_tree(trees[-1], features)
    return trees


def predict(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    return sigmoid(sum(_predict_tree(tree, features) for tree in trees))


def prediction_column(trees: list[Tree], features_col: str) -> Column:
    """Build an expression that computes the same probability as `predict` from the array column `features_col`."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, SplitNode):
            return f"{tree!r}D"
        return f"if({features_col}[{tree.feature}] <= {tree.threshold}, {to_sql(tree.up_to)}, {to_sql(tree.above)})"

    return 0.5 + 0.5 * tanh(expr(" + ".join(map(to_sql, trees))) / 2)


def calibrated_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, that achieves the target `precision` on held-out examples."""
    for threshold in np.unique(np.append(scores[(scores > 0.5) & ~labels], 0.5)):
        predicted_positive = scores > threshold
        if labels[predicted_positive].sum() >= precision * predicted_positive.sum():
            break
    return float(threshold)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    totals = np.array([residuals.sum(), hessians.sum()])
    best_gain, best_split = _MIN_GAIN, None
    for feature, column in enumerate(features.T if depth and len(features) else []):
        values, bin_indices = np.unique(column, return_inverse=True)
        left_sums = np.cumsum(
            [np.bincount(bin_indices, residuals), np.bincount(bin_indices, hessians)],
            axis=1,
        )
        gains = (
            score_leaf(*left_sums)
            + score_leaf(*(totals[:, None] - left_sums))
            - score_leaf(*totals)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(values[gains.argmax()]))
    if best_split is None:
        return float(LEARNING_RATE * totals[0] / (totals[1] + _L2_REGULARIZATION))
    is_left = features[:, best_split[0]] <= best_split[1]
    return SplitNode(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (is_left, ~is_left)
        ),
    )


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, SplitNode):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_left,
        _predict_tree(tree.up_to, features),
        _predict_tree(tree.above, features),
    )
