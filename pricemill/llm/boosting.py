"""Gradient-boosted trees for binary classification, trained on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPLITS_PER_FEATURE = 32


class Split(NamedTuple):
    """An internal tree node. Leaves are plain floats."""

    feature: int
    cut: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin; ``slope`` and ``intercept`` convert it to log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        count: int = 40,
        max_depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "BoostedTrees":
        """Fit ``count`` trees to minimize logistic loss, each as a damped Newton step."""
        quantiles = np.quantile(
            x, np.linspace(0, 1, SPLITS_PER_FEATURE), axis=0, method="lower"
        )
        candidate_splits = [
            (feature, threshold)
            for feature, values in enumerate(quantiles.T)
            for threshold in np.unique(values).tolist()
        ]
        goes_left = np.column_stack(
            [x[:, feature] <= threshold for feature, threshold in candidate_splits]
        ).astype(float)

        def build_tree(
            rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
        ) -> Split | float:
            node_sums = grad_hess[:, rows].sum(axis=1, keepdims=True)
            if remaining_depth:
                left_sums = grad_hess[:, rows] @ goes_left[rows]
                gains = (
                    _gain(left_sums) + _gain(node_sums - left_sums) - _gain(node_sums)
                )
                if gains[best := gains.argmax()] > 0.1:
                    children = (
                        rows[goes_left[rows, best] == is_left] for is_left in (1, 0)
                    )
                    return Split(
                        *candidate_splits[best],
                        *(
                            build_tree(child_rows, grad_hess, remaining_depth - 1)
                            for child_rows in children
                        ),
                    )
            return round((learning_rate * node_sums[0] / (node_sums[1] + 1)).item(), 4)

        trees, margins = [], np.zeros(len(x))
        for _ in range(count):
            probs = _sigmoid(margins)
            trees.append(
                build_tree(
                    np.arange(len(x)),
                    np.stack([y - probs, probs * (1 - probs)]),
                    max_depth,
                )
            )
            margins += _predict_tree(trees[-1], x)
        return cls(tuple(trees))

    def calibrated(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated with Platt scaling. ``x`` and ``y`` should be held-out data."""
        design_matrix = np.column_stack([self.margins(x), np.ones(len(x))])
        prior_weights = np.array([1.0, 0.0])
        weights = np.zeros(2)
        for _ in range(50):
            probs = _sigmoid(design_matrix @ weights)
            hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(
                2
            )
            weights += np.linalg.solve(
                hessian, design_matrix.T @ (y - probs) + prior_weights - weights
            )
        return BoostedTrees(self.trees, *weights.tolist())

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the raw margin (the sum of all tree outputs) for each row."""
        return sum((_predict_tree(tree, x) for tree in self.trees), np.zeros(len(x)))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self.margins(x) + self.intercept)

    def sql(self, features_col: str) -> str:
        """Build a Spark SQL expression for the positive-class probability from the array column ``features_col``."""

        def node_to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node}D"
            return f"if({features_col}[{node.feature}] <= {node.cut}D, {node_to_sql(node.at_most)}, {node_to_sql(node.above)})"

        return f"1 / (1 + exp(-({self.slope}D * ({' + '.join(map(node_to_sql, self.trees))}) + {self.intercept}D)))"


def threshold_for_precision(
    probs: np.ndarray, y: np.ndarray, target_precision: float
) -> float:
    """Return the lowest decision threshold of at least 0.5 that achieves ``target_precision``, or 1.0 if none does."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected_labels = y[probs >= threshold]
        if selected_labels.sum() >= target_precision * len(selected_labels):
            return round(float(threshold), 2)
    return 1.0


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _predict_tree(node: Split | float, x: np.ndarray) -> np.ndarray | float:
    if not isinstance(node, Split):
        return node
    return np.where(
        x[:, node.feature] <= node.cut,
        _predict_tree(node.at_most, x),
        _predict_tree(node.above, x),
    )
