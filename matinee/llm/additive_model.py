"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair. Training uses
cyclic gradient boosting, adding a shallow tree with shrinkage to each table in turn, so correlated features share
their effect and every table remains interpretable.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size and training."""

    bins: int = 32
    rounds: int = 60
    learning_rate: float = 0.1
    leaves: int = 3
    pairs: int = 8


@dataclass
class AdditiveModel:
    """Bin edges per feature, and log-odds lookup tables for main effects and selected pairwise interactions."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Return the bin indices of a feature matrix, with shape ``(n_features, n_rows)``."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        bins = self.binned(features)
        return sigmoid(
            self.intercept
            + sum(table[tuple(bins[list(term)])] for term, table in self.tables.items())
        )


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's loss reduction, given its residual and Hessian sums stacked along the first axis."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _fit_single_feature_tree(histogram: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a tree by greedily choosing the best split, and return the leaf index of each bin."""
    n_bins = histogram.shape[1]
    prefix_sums = np.concatenate([np.zeros((2, 1)), histogram.cumsum(axis=1)], axis=1)
    splits = np.array([0, n_bins])
    bin_ids = np.arange(n_bins)
    for _ in range(max_leaves - 1):
        leaf = np.searchsorted(splits, bin_ids, side="right")
        at_start = prefix_sums[:, splits[leaf - 1]]
        at_split = prefix_sums[:, :-1]
        at_end = prefix_sums[:, splits[leaf]]
        splits = np.union1d(
            splits,
            np.argmax(
                _leaf_gain(at_split - at_start)
                + _leaf_gain(at_end - at_split)
                - _leaf_gain(at_end - at_start)
            ),
        )
    return np.searchsorted(splits, bin_ids, side="right") - 1


def _fit_pair_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Find the best pair of splits, one per feature, and return the leaf index of each cell and the total gain."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    column_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    gains = (
        _leaf_gain(prefix_sums)
        + _leaf_gain(row_sums - prefix_sums)
        + _leaf_gain(column_sums - prefix_sums)
        + _leaf_gain(total - row_sums - column_sums + prefix_sums)
    )
    row_split, column_split = np.unravel_index(gains.argmax(), gains.shape)
    return (
        np.add.outer(
            2 * (np.arange(gains.shape[0]) > row_split),
            np.arange(gains.shape[1]) > column_split,
        ),
        gains.max(),
    )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the model to labels in [0, 1] with logistic loss. With no training rows, every prediction is 0.5.

    Main effects are boosted first, followed by the feature pairs whose four quadrants best explain the residuals.
    """
    quantiles = np.linspace(0, 1, settings.bins + 1)[1:-1]
    edges = [
        np.unique(np.quantile(values, quantiles)) if len(values) else values
        for values in features.T
    ]
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
    )
    bins = model.binned(features)
    log_odds = np.full(len(labels), model.intercept)

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        probabilities = sigmoid(log_odds)
        return labels - probabilities, probabilities * (1 - probabilities)

    def build_histogram(
        term: tuple[int, ...], derivatives: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        shape = [len(edges[feature]) + 1 for feature in term]
        cell_ids = np.ravel_multi_index(bins[list(term)], shape)
        return np.array(
            [
                np.bincount(cell_ids, weights, np.prod(shape)).reshape(shape)
                for weights in derivatives
            ]
        )

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * settings.rounds:
            histogram = build_histogram(term, compute_derivatives())
            leaf_ids = (
                _fit_single_feature_tree(histogram, settings.leaves)
                if len(term) == 1
                else _fit_pair_tree(histogram)[0]
            )
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids.ravel(), weights.ravel()) for weights in histogram
            )
            step = (
                settings.learning_rate
                * (residual_sums / (hessian_sums + _L2_PENALTY))[leaf_ids]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step[tuple(bins[list(term)])]

    boost([(feature,) for feature in range(len(edges))])
    derivatives = compute_derivatives()
    ranked_pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -_fit_pair_tree(build_histogram(pair, derivatives))[1],
    )
    boost(ranked_pairs[: settings.pairs])
    return model
