"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete, with the children of node ``n`` at ``2n + 1`` and ``2n + 2``. A node with insufficient split
gain routes all rows left. Prediction can therefore be vectorised over all rows and trees, one level per step.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. Features are subsampled per tree so that no single feature dominates the model."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_weight: float = 0.1
    min_gain: float = 0.1
    feature_share: float = 0.4
    seed: int = 0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class TreeEnsemble(NamedTuple):
    """A fitted model with one array row per tree: split features, split thresholds and leaf values in log-odds."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each feature row."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge. Half are quantiles and half evenly spaced, so outliers also get their own bins."""
    fractions = np.arange(1, num_bins // 2) / (num_bins // 2)
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    ).astype(np.float32)
    return np.pad(edges, (0, num_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and its left child's last bin, given gradient and Hessian histograms."""
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums[:, 0] ** 2 / (sums[:, 1] + params.l2)

    meets_min_weight = np.minimum(left[:, 1], right[:, 1]) >= params.min_leaf_weight
    gains = np.where(
        meets_min_weight, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
    )
    features = gains.max(axis=2).argmax(axis=0)
    gains = gains[features, np.arange(len(features))]
    # Empty bins produce a run of tied splits. Choose the middle one to leave the widest gap on both sides.
    is_best = gains == gains.max(axis=1, keepdims=True)
    middle_bins = (
        2 * is_best.cumsum(axis=1) >= is_best.sum(axis=1, keepdims=True)
    ).argmax(axis=1)
    return features, np.where(
        gains.max(axis=1) > params.min_gain, middle_bins, params.bins - 1
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> TreeEnsemble:
    """Minimise logistic loss by Newton boosting. Labels must be in [0, 1]. With no samples, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = params.trees if len(labels) else 0, 2**params.depth - 1
    ensemble = TreeEnsemble(
        prior,
        np.zeros(shape, np.intp),
        np.zeros(shape, np.float32),
        np.zeros((shape[0], shape[1] + 1)),
    )
    if not len(labels):
        return ensemble
    edges = np.array([_bin_edges(values, params.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(labels), prior)
    sample_indices = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    features_per_tree = math.ceil(params.feature_share * len(binned))

    for tree_id in range(params.trees):
        sampled_features = rng.choice(len(binned), features_per_tree, replace=False)
        predictions = _sigmoid(margins)
        derivatives = predictions - labels, predictions * (1 - predictions)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in (2**level for level in range(params.depth)):
            histogram_indices = binned[sampled_features] + nodes * params.bins
            histograms = [
                [
                    np.bincount(indices, values, num_nodes * params.bins)
                    for values in derivatives
                ]
                for indices in histogram_indices
            ]
            best_indices, split_bins = _find_best_splits(
                np.reshape(
                    histograms, (len(sampled_features), 2, num_nodes, params.bins)
                ),
                params,
            )
            split_features = sampled_features[best_indices]
            ensemble.features[tree_id, num_nodes - 1 : 2 * num_nodes - 1] = (
                split_features
            )
            ensemble.thresholds[tree_id, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[split_features[nodes], sample_indices] > split_bins[nodes]
            )
        gradients, hessians = (
            np.bincount(nodes, values, 2**params.depth) for values in derivatives
        )
        ensemble.leaves[tree_id] = (
            -params.learning_rate * gradients / (hessians + params.l2)
        )
        margins += ensemble.leaves[tree_id, nodes]
    return ensemble
