"""Small gradient-boosted trees for binary classification, fitted on aggregated counts and scored in SQL."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_RIDGE, _LEAST_GAIN = 1.0, 0.5


class Split(NamedTuple):
    """Tree node that routes a row to ``low`` if its ``feature`` value is at most ``limit``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: np.ndarray,
    n_samples: np.ndarray,
    n_positive: np.ndarray,
    n_trees: int = 24,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> list[Split | float]:
    """Fit trees by Newton boosting with logistic loss.

    ``features`` must contain small integers. Each row represents ``n_samples`` training examples.
    """
    trees, log_odds = [], np.zeros(len(features))
    for _ in range(n_trees):
        trees.append(
            _grow_tree(
                features,
                *_slopes(log_odds, n_samples, n_positive),
                max_depth,
                learning_rate,
            )
        )
        log_odds += predict(trees[-1:], features)
    return trees


def predict(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Predict the log odds for each row."""

    def evaluate_node(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        return np.where(
            features[:, node.feature] <= node.limit,
            evaluate_node(node.low),
            evaluate_node(node.high),
        )

    return sum(map(evaluate_node, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Split | float], features: Sequence[str]) -> str:
    """Build the SQL equivalent of :func:`predict` over the given feature expressions."""

    def node_to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node:.6f}D"
        return f"IF({features[node.feature]} <= {node.limit}, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

    return f"aggregate(array({', '.join(map(node_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def calibrate(
    log_odds: np.ndarray, n_samples: np.ndarray, n_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to calibrate log odds on held-out data."""
    design_matrix = np.column_stack([log_odds, np.ones(len(log_odds))])
    coefficients = np.zeros(2)
    for _ in range(25):
        residuals, row_hessians = _slopes(
            design_matrix @ coefficients, n_samples, n_positive
        )
        hessian = design_matrix.T * row_hessians @ design_matrix + _RIDGE * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ residuals - _RIDGE * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _slopes(
    log_odds: np.ndarray, n_samples: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = probability(log_odds)
    return n_positive - n_samples * probabilities, n_samples * probabilities * (
        1 - probabilities
    )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _RIDGE) + _LEAST_GAIN
    best_split = None
    for feature, values in enumerate(features.T if max_depth and len(features) else []):
        left_residual = np.bincount(values, residuals).cumsum()
        left_hessian = np.bincount(values, hessians).cumsum()
        gains = left_residual**2 / (left_hessian + _RIDGE) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _RIDGE)
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return round(float(learning_rate * residual_sum / (hessian_sum + _RIDGE)), 6)
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)
