"""Gradient-boosted trees trained on a bounded sample and evaluated as a SQL expression."""

from dataclasses import dataclass

import numpy as np

from vigilake.llm.descent import logistic

_SHRINKAGE, _PENALTY = 0.4, 1.0
_MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    feature: int
    limit: int
    below: "Split | float"
    above: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss.

    `features` holds one row of small non-negative integers per example.
    """
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = logistic(margins)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += predict_margins(trees[-1:], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    def predict_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, float):
            return tree
        left_mask = features[:, tree.feature] <= tree.limit
        return np.where(left_mask, predict_tree(tree.below), predict_tree(tree.above))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features_col: str) -> str:
    """Build the SQL equivalent of `predict_margins` for the array column `features_col`."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, float):
            return f"{tree!r}D"
        condition = f"{features_col}[{tree.feature}] <= {tree.limit}"
        return f"if({condition}, {tree_to_sql(tree.below)}, {tree_to_sql(tree.above)})"

    return " + ".join(map(tree_to_sql, trees))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log-odds (Platt, 1999).

    Light L2 regularization towards the identity mapping keeps both finite on separable data.
    """
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity_weights = np.array([1.0, 0.0])
    weights = identity_weights.copy()
    for _ in range(50):
        probs = logistic(inputs @ weights)
        neg_gradient = (labels - probs) @ inputs - _PENALTY * (
            weights - identity_weights
        )
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _PENALTY * np.eye(2)
        weights += np.clip(np.linalg.solve(hessian, neg_gradient), -0.2, 0.2)
    return tuple(weights.tolist())


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(_SHRINKAGE * residual_sum / (hessian_sum + _PENALTY))
    if not depth or not len(residuals):
        return leaf_value
    n_features = features.shape[1]
    n_bins = features.max() + 1
    bins = (features + np.arange(n_features) * n_bins).ravel()
    left_residual, left_hessian = (
        np.bincount(bins, weights.repeat(n_features), n_features * n_bins)
        .reshape(n_features, -1)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    gains = (
        left_residual**2 / (left_hessian + _PENALTY)
        + (residual_sum - left_residual) ** 2 / (hessian_sum - left_hessian + _PENALTY)
        - residual_sum**2 / (hessian_sum + _PENALTY)
    )
    if gains.max() < _MIN_SPLIT_GAIN:
        return leaf_value
    feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
    left_mask = features[:, feature] <= threshold
    subsets = [
        (features[mask], residuals[mask], hessians[mask])
        for mask in (left_mask, ~left_mask)
    ]
    return Split(
        feature, threshold, *(_grow_tree(*subset, depth - 1) for subset in subsets)
    )
