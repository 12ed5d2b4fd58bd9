"""Gradient-boosted decision trees for binary classification, small enough to serialize with every task."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

BINS = 48
LEAF_PENALTY, MAX_LEAF = 20.0, 2.5
# Per-tree sampling rate for well-predicted rows. Rows with larger residuals are sampled more often.
EASY_SAMPLE_FRACTION = 0.06
# Fraction of features sampled at each tree level, so that predictions don't depend on a single feature.
FEATURE_FRACTION = 0.5


class Forest(NamedTuple):
    """Complete binary trees, stored one per row. The children of split ``i`` are ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds by summing its leaf values across all trees."""
        return sum(
            leaves[_find_leaf_indices(rows, features, thresholds)]
            for features, thresholds, leaves in zip(*self)
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 100,
    depth: int = 6,
    rate: float = 0.2,
) -> Forest:
    """Fit trees sequentially to the gradient of the logistic loss, using histogram-based split finding."""
    rng = np.random.default_rng(0)
    quantiles = np.linspace(0, 1, BINS - 1)
    bin_edges = np.array([_compute_bin_edges(column, quantiles) for column in rows.T])
    binned = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, rows.T)
        ]
    )
    log_odds, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        sample_rates = np.minimum(
            EASY_SAMPLE_FRACTION * (1 + np.abs(residuals) / np.abs(residuals).mean()), 1
        )
        sampled = np.flatnonzero(rng.random(len(rows)) < sample_rates)
        neg_gradients = residuals[sampled] / sample_rates[sampled]
        hessians = (probs * (1 - probs))[sampled] / sample_rates[sampled]
        features, bins, leaves = _grow_tree(
            binned[sampled], neg_gradients, hessians, depth, rng
        )
        trees.append((features, bin_edges[features, bins], rate * leaves))
        log_odds += (
            rate * leaves[_find_leaf_indices(rows, features, bin_edges[features, bins])]
        )
    return Forest(*map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """Return candidate split thresholds: the distinct values of a low-cardinality feature, otherwise its quantiles."""
    distinct_values = np.unique(column)
    return np.quantile(
        distinct_values if len(distinct_values) < BINS else column,
        quantiles,
        method="nearest",
    )


def _grow_tree(
    binned: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return the split features, each split's last left bin and the leaf values."""
    n_candidates = math.ceil(FEATURE_FRACTION * binned.shape[1])
    nodes = np.zeros(len(binned), np.int64)
    splits = []
    weights = [np.repeat(values, n_candidates) for values in (neg_gradients, hessians)]
    for level in range(depth):
        candidate_features, hist_shape = rng.permutation(binned.shape[1])[
            :n_candidates
        ], (1 << level, n_candidates, BINS)
        hist_idx = (
            binned[:, candidate_features]
            + (nodes[:, None] * n_candidates + np.arange(n_candidates)) * BINS
        ).ravel()
        cum_grad, cum_hess = (
            np.bincount(hist_idx, w, np.prod(hist_shape))
            .reshape(hist_shape)
            .cumsum(axis=2)
            for w in weights
        )
        gains = cum_grad**2 / (cum_hess + LEAF_PENALTY)
        gains += (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + LEAF_PENALTY
        )
        best_idx, bins = np.divmod(
            gains[..., :-1].reshape(1 << level, -1).argmax(axis=1), BINS - 1
        )
        splits.append((candidate_features[best_idx], bins))
        nodes = 2 * nodes + (
            binned[np.arange(len(binned)), candidate_features[best_idx][nodes]]
            > bins[nodes]
        )
    leaves = np.bincount(nodes, neg_gradients, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + LEAF_PENALTY
    )
    return *map(np.concatenate, zip(*splits)), leaves.clip(-MAX_LEAF, MAX_LEAF)


def _find_leaf_indices(
    rows: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    nodes = np.zeros(len(rows), np.int64)
    for _ in range(len(features).bit_length()):
        nodes = (
            2 * nodes
            + 1
            + (rows.take(row_offsets + features[nodes]) > thresholds[nodes])
        )
    return nodes - len(features)
