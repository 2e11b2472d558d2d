"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per feature, indexed by quantile bin, and
one per selected feature pair. The tables are trained by cyclic gradient boosting: each is updated
in turn with a shallow tree fitted to the residual histogram and scaled by the learning rate.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 16

# Added to each leaf's Hessian sum to shrink its value towards zero.
_L2_REGULARISATION = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted lookup tables: main effects first, then the flattened tables for ``pairs``."""

    edges: np.ndarray
    pairs: list[tuple[int, int]]
    intercept: float
    tables: np.ndarray

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log-odds of each row."""
        bins = _bin_features(features, self.edges)
        bin_indices = np.vstack(
            [bins, *(_pair_bin_indices(bins, pair) for pair in self.pairs)]
        )
        return np.take_along_axis(self.tables, bin_indices, axis=1).T

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return _sigmoid(self.intercept + self.contributions(features).sum(axis=1))


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    rounds: int = 100,
    interactions: int = 8,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With an empty training set, the model always predicts 0.5.
    """
    quantiles = np.arange(1, BINS) / BINS
    binning_data = features if len(features) else np.zeros((1, features.shape[1]))
    edges = np.quantile(binning_data, quantiles, axis=0).T
    bins = _bin_features(features, edges)
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    log_odds = np.full(len(labels), intercept)

    def build_histogram(bin_indices: np.ndarray) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the log loss per bin."""
        probabilities = _sigmoid(log_odds)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        return np.array(
            [np.bincount(bin_indices, values, BINS) for values in derivatives]
        )

    def boost(term_bins: list[np.ndarray], fit_tree: Callable) -> np.ndarray:
        tables = np.zeros((len(term_bins), BINS))
        for _ in range(rounds):
            for table, bin_indices in zip(tables, term_bins):
                update = learning_rate * fit_tree(build_histogram(bin_indices))
                table += update
                log_odds[:] += update[bin_indices]
        return tables

    def score_pair(pair: tuple[int, int]) -> float:
        return (
            _gain(_quadrant_sums(build_histogram(_pair_bin_indices(bins, pair))))
            .sum(axis=0)
            .max()
        )

    main_effects = boost(list(bins), _fit_tree)
    pairs = sorted(combinations(range(len(bins)), 2), key=score_pair, reverse=True)[
        :interactions
    ]
    pair_effects = boost(
        [_pair_bin_indices(bins, pair) for pair in pairs], _fit_pair_tree
    )
    return AdditiveModel(
        edges, pairs, float(intercept), np.vstack([main_effects, pair_effects])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.array(
        [np.searchsorted(cuts, values) for cuts, values in zip(edges, features.T)]
    )


def _pair_bin_indices(bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
    first_bin, second_bin = bins[list(pair)] // (BINS // PAIR_BINS)
    return first_bin * PAIR_BINS + second_bin


def _gain(errors: np.ndarray) -> np.ndarray:
    return errors[0] * _leaf_value(errors)


def _leaf_value(errors: np.ndarray) -> np.ndarray:
    return errors[0] / (errors[1] + _L2_REGULARISATION)


def _fit_tree(errors: np.ndarray, depth: int = 2) -> np.ndarray:
    """Greedily fit a tree of the given depth and return the leaf value for each bin."""
    cumulative = errors.cumsum(axis=1)
    left_sums = cumulative[:, :-1]
    total = cumulative[:, -1:]
    if depth == 0 or not left_sums.size:
        return np.repeat(_leaf_value(total), errors.shape[1])
    split = (_gain(left_sums) + _gain(total - left_sums)).argmax() + 1
    return np.append(
        _fit_tree(errors[:, :split], depth - 1), _fit_tree(errors[:, split:], depth - 1)
    )


def _quadrant_sums(errors: np.ndarray) -> np.ndarray:
    """Sum the histogram over the four quadrants for every pair of split points."""
    both_low = errors.reshape(2, PAIR_BINS, PAIR_BINS).cumsum(axis=1).cumsum(axis=2)
    first_low = both_low[:, :, -1:]
    second_low = both_low[:, -1:, :]
    total = both_low[:, -1:, -1:]
    both_high = total - first_low - second_low + both_low
    return np.stack(
        [both_low, first_low - both_low, second_low - both_low, both_high], axis=1
    )


def _fit_pair_tree(errors: np.ndarray) -> np.ndarray:
    """Find the best joint split of two features and return the leaf value for each pair bin."""
    quadrants = _quadrant_sums(errors)
    first_split, second_split = np.divmod(
        _gain(quadrants).sum(axis=0).argmax(), PAIR_BINS
    )
    first_bin, second_bin = np.divmod(np.arange(BINS), PAIR_BINS)
    leaves = _leaf_value(quadrants[:, :, first_split, second_split])
    return leaves[2 * (first_bin > first_split) + (second_bin > second_split)]
