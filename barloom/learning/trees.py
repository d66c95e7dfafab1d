"""Feature binning, fitted decision trees and a generic histogram-based tree builder.

Each sample has a weight ``H`` and weighted targets ``G``. A split maximises the sum of
``G**2 / (H + l2)`` over both children, and a leaf predicts ``G / (H + l2)``. With one-hot targets
this gives Gini impurity and class proportions; with gradients it gives second-order boosting.
``forests`` and ``boosting`` use the same criterion, with optimisations specific to their targets.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_BINS = 32
LEAF = -1
# Relative tolerance for rounding error when comparing feature values or split scores.
EPSILON = 1e-9


class BinnedFeatures(NamedTuple):
    """Quantile-binned features. ``cells`` holds the flat index of the first cut >= each value."""

    cells: np.ndarray
    cuts: np.ndarray


class SplitCriteria(NamedTuple):
    """Criteria for splitting a node. With ``to_purity``, impure nodes split even at zero gain."""

    max_depth: int
    to_purity: bool = False
    l2: float = 0.0
    min_weight: float = 0.0


class Trees(NamedTuple):
    """A tree ensemble as parallel node arrays: the roots, then each split node's two children."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def answers(self, x: np.ndarray) -> np.ndarray:
        """Return each tree's prediction for each row, with shape (trees, rows, targets)."""
        return joint_answers([self], x)


class _Samples(NamedTuple):
    """The samples at one tree level: node index, row index, and weight and target statistics."""

    node: np.ndarray
    row: np.ndarray
    stats: np.ndarray

    def within(self, node_mask: np.ndarray) -> "_Samples":
        """Return the samples in the selected nodes, reindexing those nodes from 0."""
        if node_mask.all():
            return self
        indices = np.flatnonzero(node_mask[self.node])
        node = (node_mask.cumsum() - 1)[self.node[indices]]
        return _Samples(node, self.row[indices], self.stats.take(indices, axis=1))


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = 0
) -> np.ndarray:
    """Return ``values[indices]`` without the cost of bounds checking. Indices must be valid."""
    return values.take(indices, axis, None, "wrap")


def joint_answers(ensembles: Sequence[Trees], x: np.ndarray) -> np.ndarray:
    """Return the concatenated per-tree predictions of several ensembles in a single traversal."""
    roots, feature, threshold, value = map(np.concatenate, zip(*ensembles))
    n_roots, sizes = np.array(
        [(len(trees.roots), len(trees.feature)) for trees in ensembles]
    ).T
    is_split = feature != LEAF
    left_child = n_roots.cumsum().repeat(sizes) + 2 * (is_split.cumsum() - 1)
    node = (roots + (sizes.cumsum() - sizes).repeat(n_roots)).repeat(len(x))
    row_start = np.tile(np.arange(len(x)) * x.shape[1], len(roots))
    x_flat = x.ravel()
    active = take_unchecked(is_split, node).nonzero()[0]
    while active.size:
        current = take_unchecked(node, active)
        feature_values = take_unchecked(
            x_flat, take_unchecked(row_start, active) + take_unchecked(feature, current)
        )
        node[active] = current = take_unchecked(left_child, current) + (
            feature_values > take_unchecked(threshold, current)
        )
        active = active.compress(take_unchecked(is_split, current))
    return value.take(node.reshape(len(roots), len(x)), axis=0)


def bin_features(x: np.ndarray, n_bins: int = MAX_BINS) -> BinnedFeatures:
    """Bin each feature by approximate quantiles, with cuts midway between adjacent values."""
    cells = np.empty(x.shape, np.intp)
    cuts = np.full((x.shape[1], n_bins), np.inf)
    for feature, sorted_values in enumerate(np.sort(x, axis=0).T):
        boundaries = (
            np.flatnonzero(
                np.diff(sorted_values) > EPSILON * np.abs(sorted_values).mean()
            )
            + 1
        )
        if len(boundaries) >= n_bins:
            boundaries = boundaries[
                np.diff(boundaries * n_bins // len(x), append=n_bins - 1) > 0
            ]
        cuts[feature, : len(boundaries)] = (
            sorted_values[boundaries - 1] + sorted_values[boundaries]
        ) / 2
        cells[:, feature] = feature * n_bins + np.searchsorted(
            cuts[feature], x[:, feature]
        )
    return BinnedFeatures(cells, cuts)


def grow(
    binned: BinnedFeatures,
    weights: np.ndarray,
    targets: np.ndarray,
    criteria: SplitCriteria,
) -> Trees:
    """Grow one tree per row of ``weights``, building all trees together level by level.

    ``weights`` has shape (trees, rows) and ``targets`` has shape (targets, trees, rows).
    """
    n_features, n_bins = binned.cuts.shape
    node, row = np.nonzero(weights)
    samples = _Samples(
        node, row, np.vstack([weights[node, row], targets[:, node, row]])
    )
    n_nodes, levels, parent_histograms = len(weights), [], None
    while n_nodes:
        totals = np.array(
            [np.bincount(samples.node, stat, n_nodes) for stat in samples.stats]
        )
        feature = np.full(n_nodes, LEAF)
        split_bin = np.zeros(n_nodes, np.intp)
        can_split = (totals[1:] != totals[0]).all(axis=0) | (not criteria.to_purity)
        if len(levels) < criteria.max_depth:
            histograms = _level_histograms(binned, samples, n_nodes, parent_histograms)
            feature, split_bin = _best_splits(histograms, criteria)
            feature[~can_split] = LEAF
            parent_histograms = histograms[:, feature != LEAF]
        is_split = feature != LEAF
        value = totals[1:] / (totals[0] + criteria.l2) * ~is_split
        levels.append((feature, binned.cuts[feature, split_bin], value.T))

        node, row, stats = samples.within(is_split)
        last_left_bin = (feature * n_bins + split_bin)[is_split][node]
        goes_right = (
            binned.cells.take(row * n_features + feature[is_split][node])
            > last_left_bin
        )
        samples, n_nodes = (
            _Samples(2 * node + goes_right, row, stats),
            2 * is_split.sum(),
        )
    return Trees(np.arange(len(weights)), *map(np.concatenate, zip(*levels)))


def _cumulative_histograms(
    binned: BinnedFeatures, samples: _Samples, node_mask: np.ndarray
) -> np.ndarray:
    """Return the selected nodes' cumulative histograms, with shape (stats, nodes, features, bins)."""
    n_features, n_bins = binned.cuts.shape
    node, row, stats = samples.within(node_mask)
    cells = binned.cells.take(row, axis=0)
    cells += (node * (n_features * n_bins))[:, None]
    cumulative = np.empty((len(stats), node_mask.sum(), n_features, n_bins))
    for stat, out in zip(stats, cumulative):
        histogram = np.bincount(cells.ravel(), stat.repeat(n_features), out.size)
        histogram.reshape(out.shape).cumsum(axis=2, out=out)
    return cumulative


def _level_histograms(
    binned: BinnedFeatures,
    samples: _Samples,
    n_nodes: int,
    parent_histograms: np.ndarray | None,
) -> np.ndarray:
    """Return ``_cumulative_histograms`` for every node at one level.

    Uses histogram subtraction: the larger sibling is computed as its parent minus the smaller one.
    """
    if parent_histograms is None:
        return _cumulative_histograms(binned, samples, np.ones(n_nodes, bool))
    sibling_sizes = np.bincount(samples.node, minlength=n_nodes).reshape(-1, 2)
    is_smaller = (sibling_sizes.argmin(axis=1)[:, None] == (0, 1)).ravel()
    histograms = np.empty(
        (len(parent_histograms), n_nodes, *parent_histograms.shape[2:])
    )
    histograms[:, is_smaller] = smaller_histograms = _cumulative_histograms(
        binned, samples, is_smaller
    )
    histograms[:, ~is_smaller] = parent_histograms - smaller_histograms
    return histograms


def _best_splits(
    left_stats: np.ndarray, criteria: SplitCriteria
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature (or ``LEAF``) and bin, breaking ties by lowest index."""

    def score_child(stats: np.ndarray) -> np.ndarray:
        squares = np.einsum("s...,s...->...", stats[1:], stats[1:])
        squares /= stats[0] + (criteria.l2 or 1e-100)
        return squares

    _, n_nodes, n_features, n_bins = left_stats.shape
    right_stats = left_stats[:, :, :1, -1:] - left_stats
    score = score_child(left_stats)
    baseline_score = 0.0 if criteria.to_purity else score[:, 0, -1] * (1 + EPSILON)
    score += score_child(right_stats)
    score *= np.minimum(left_stats[0], right_stats[0]) > criteria.min_weight
    score = score.reshape(n_nodes, n_features * n_bins)
    best_score = score.max(axis=1)
    feature, split_bin = np.divmod(
        (score >= best_score[:, None] * (1 - EPSILON)).argmax(axis=1), n_bins
    )
    return np.where(best_score > baseline_score, feature, LEAF), split_bin
