"""A logistic additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

Cyclic boosting fits a shallow tree to each term in turn, using only that term's binned features. Each term's
trees are summed into one lookup table, so the model is interpretable and scoring takes one addition per term.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from tillmark.llm.boosted_trees import probability

# L2 regularization added to each leaf's Hessian sum to shrink updates for leaves with few rows.
_RIDGE = 5.0


class BoostingConfig(NamedTuple):
    """Hyperparameters for feature binning, interaction selection and both boosting phases."""

    n_bins: int = 32
    n_pairs: int = 6
    feature_cycles: int = 40
    pair_cycles: int = 20
    learning_rate: float = 0.1


class AdditiveModel(NamedTuple):
    """Fitted model with bin ``edges`` per feature and a log-odds lookup table per term (a feature or feature pair)."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for ``features`` of shape ``(n_features, n_samples)``."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(features.shape[1], self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return probability(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects, then the pairs that best explain the residuals. With no training rows, all scores are 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, [np.empty(0)] * len(features), {})
    edges = [_bin_edges(values, config.n_bins) for values in features]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    booster = _Booster(_bin_features(features, edges), labels, intercept, config)
    tables = booster.cycle(
        [(feature,) for feature in range(len(features))],
        _fit_single_feature_tree,
        config.feature_cycles,
    )
    pair_gains = {
        pair: _quadrant_gains(booster.histogram(pair)).max()
        for pair in combinations(range(len(features)), 2)
    }
    top_pairs = sorted(pair_gains, key=pair_gains.get, reverse=True)[: config.n_pairs]
    return AdditiveModel(
        intercept,
        edges,
        tables | booster.cycle(top_pairs, _fit_pairwise_tree, config.pair_cycles),
    )


class _Booster:
    """Boosting state: the binned training data and its current log-odds predictions."""

    def __init__(
        self,
        bins: list[np.ndarray],
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ):
        self._bins = bins
        self._labels = labels
        self._boosting = config
        self._log_odds = np.zeros(len(labels))
        self._advance(intercept)

    def histogram(self, term: tuple[int, ...]) -> np.ndarray:
        """Sum the residuals and Hessians for each cell of a term's lookup table."""
        shape = (self._boosting.n_bins,) * len(term)
        cell_indices = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        return np.stack(
            [
                np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
                for values in self._slopes
            ]
        )

    def cycle(
        self,
        terms: Sequence[tuple[int, ...]],
        fit_tree: Callable[[np.ndarray], np.ndarray],
        n_cycles: int,
    ) -> dict[tuple[int, ...], np.ndarray]:
        """Run ``n_cycles`` boosting rounds, each adding one tree per term, and return the terms' lookup tables."""
        tables = {}
        for term in list(terms) * n_cycles:
            step = self._boosting.learning_rate * fit_tree(self.histogram(term))
            tables[term] = tables.get(term, 0.0) + step
            self._advance(step[tuple(self._bins[feature] for feature in term)])
        return tables

    def _advance(self, step: np.ndarray | float) -> None:
        self._log_odds += step
        probabilities = probability(self._log_odds)
        self._slopes = self._labels - probabilities, probabilities * (1 - probabilities)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place half of the edges at quantiles and space the rest evenly, so gaps between clusters also get an edge."""
    fractions = np.arange(1, n_bins // 2) / (n_bins // 2)
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        [*np.quantile(values, fractions), *(low + fractions * (high - low))]
    )


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for values, feature_edges in zip(features, edges, strict=True)
    ]


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _RIDGE)


def _leaf_value(histogram: np.ndarray) -> float:
    return histogram[0].sum() / (histogram[1].sum() + _RIDGE)


def _fit_single_feature_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a single-feature tree and return the leaf value (Newton step) for each bin."""
    left_sums = histogram.cumsum(axis=1)
    split_index = 1 + int(
        np.argmax(_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))
    )
    if depth == 0 or split_index == histogram.shape[1]:
        return np.full(histogram.shape[1], _leaf_value(histogram))
    return np.concatenate(
        [
            _fit_single_feature_tree(histogram[:, :split_index], depth - 1),
            _fit_single_feature_tree(histogram[:, split_index:], depth - 1),
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain from splitting both features immediately after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )


def _fit_pairwise_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a two-feature tree: split on the first feature, then find each child's best split on the second."""
    table = np.zeros(histogram.shape[1:])
    split_index = 1 + int(np.argmax(_quadrant_gains(histogram).max(axis=1)))
    for start, end in pairwise([0, split_index, len(table)]):
        table[start:end] = _fit_single_feature_tree(
            histogram[:, start:end].sum(axis=1), depth=1
        )
    return table
