"""Tree construction for random forests.

Most nodes of a fully grown tree contain few rows and leave most bins empty, so only non-empty bins
are scored. The counts of all classes are bit-packed into one integer, so they can be summed in a
single pass.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from barloom.columns import SIGNAL_CLASSES
from barloom.learning.trees import LEAF, EPSILON, BinnedFeatures, Trees, take_unchecked

# Bit fields of this width can be viewed as signed integers without shifting or masking.
SHORT_FIELD_BITS = 16


class _FlatBins(NamedTuple):
    """Flattened bin indices for all rows, and a bit field width large enough for the row count."""

    bins: np.ndarray
    n_bins: int
    bits: int

    def counts(self, packed_counts: np.ndarray) -> np.ndarray:
        """Unpack the counts into one row per class."""
        if self.bits == SHORT_FIELD_BITS:
            fields = (
                packed_counts.astype("<i8", copy=False)
                .view("<i2")
                .reshape(len(packed_counts), 4)
            )
            return fields.T[: len(SIGNAL_CLASSES)].astype(np.int32, order="C")
        fields = [
            (packed_counts >> label * self.bits) & (2**self.bits - 1)
            for label in SIGNAL_CLASSES
        ]
        return np.array(fields, np.int64)


class _Samples(NamedTuple):
    """The node index, row offset into the bins and packed counts of each sample at a tree level."""

    node: np.ndarray
    row_start: np.ndarray
    tally: np.ndarray

    def within(self, node_mask: np.ndarray) -> "_Samples":
        """Filter to samples in the selected nodes, and renumber those nodes from 0."""
        if node_mask.all():
            return self
        sample_idx = take_unchecked(node_mask, self.node).nonzero()[0]
        node, *rest = (take_unchecked(values, sample_idx) for values in self)
        return _Samples(take_unchecked(node_mask.cumsum() - 1, node), *rest)


def grow_random_trees(
    data: BinnedFeatures,
    y: np.ndarray,
    sample_counts: np.ndarray,
    max_depth: int,
    sample_features: Callable[[int], np.ndarray],
) -> Trees:
    """Grow one Gini tree per row of ``sample_counts``, until its leaves are pure or at ``max_depth``.

    ``sample_counts`` gives the number of times each training row occurs in each tree's sample.
    ``sample_features(n)`` returns the candidate features for each of ``n`` nodes. A node falls back
    to all features if its candidates are constant.
    """
    n_features, n_bins = data.cuts.shape
    bins = (data.cells % n_bins).astype(np.min_scalar_type(n_bins)).ravel()
    bits = int(sample_counts.sum(axis=1).max()).bit_length()
    flat_bins = _FlatBins(
        bins,
        n_bins,
        (
            SHORT_FIELD_BITS
            if bits < SHORT_FIELD_BITS
            else max(bits, SHORT_FIELD_BITS + 1)
        ),
    )
    packed_counts = (
        sample_counts.astype(
            np.int64 if len(SIGNAL_CLASSES) * flat_bins.bits < 64 else object
        )
        << y * flat_bins.bits
    )
    in_bag_idx = np.flatnonzero(sample_counts > 0)
    tree = in_bag_idx // len(y)
    samples = _Samples(
        tree, (in_bag_idx - tree * len(y)) * n_features, packed_counts.take(in_bag_idx)
    )
    totals, levels = packed_counts.sum(axis=1), []
    while len(totals):
        counts = flat_bins.counts(totals)
        node_size = counts.sum(axis=0)
        left_counts = np.zeros_like(totals)
        feature = np.full(len(totals), LEAF)
        cut = np.zeros(len(totals), bins.dtype)
        is_splittable = (counts.max(axis=0) < node_size) & (len(levels) < max_depth)
        samples = samples.within(is_splittable)
        node_idx = is_splittable.nonzero()[0]
        if len(node_idx):
            splits = _best_splits(
                flat_bins, samples, sample_features(len(node_idx)), totals[node_idx]
            )
            feature[node_idx], cut[node_idx], left_counts[node_idx] = splits
        needs_fallback = feature[node_idx] == LEAF
        if needs_fallback.any():
            node_idx = node_idx[needs_fallback]
            all_features = np.tile(np.arange(n_features), (needs_fallback.sum(), 1))
            splits = _best_splits(
                flat_bins,
                samples.within(needs_fallback),
                all_features,
                totals[node_idx],
            )
            feature[node_idx], cut[node_idx], left_counts[node_idx] = splits
        has_split = feature != LEAF
        levels.append(
            (feature, data.cuts[feature, cut], (counts / node_size * ~has_split).T)
        )

        samples = samples.within(has_split[is_splittable])
        node_idx = has_split.nonzero()[0]
        sample_bins = take_unchecked(
            bins, samples.row_start + take_unchecked(feature[node_idx], samples.node)
        )
        samples = samples._replace(
            node=(samples.node << 1)
            + (sample_bins > take_unchecked(cut[node_idx], samples.node))
        )
        totals = np.column_stack(
            [left_counts[node_idx], totals[node_idx] - left_counts[node_idx]]
        ).ravel()
    return Trees(np.arange(len(sample_counts)), *map(np.concatenate, zip(*levels)))


def _best_splits(
    flat_bins: _FlatBins, samples: _Samples, features: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate feature (or ``LEAF``), split bin and packed left counts.

    Ties go to the first feature and the first bin.
    """
    n_nodes, n_candidates = features.shape
    cells = take_unchecked(np.ascontiguousarray(features.T), samples.node, axis=1)
    cells += samples.row_start
    sample_bins = take_unchecked(flat_bins.bins, cells)
    np.add(
        samples.node * (n_candidates * flat_bins.n_bins),
        np.arange(n_candidates)[:, None] * flat_bins.n_bins,
        out=cells,
    )
    cells += sample_bins
    histogram = np.zeros(features.size * flat_bins.n_bins, totals.dtype)
    for feature_cells in cells:
        np.add.at(histogram, feature_cells, samples.tally)
    nonempty_cells = (histogram != 0).nonzero()[0]

    # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum.
    group_idx = nonempty_cells // flat_bins.n_bins
    last_bin_idx = np.append(
        (group_idx[1:] != group_idx[:-1]).nonzero()[0], len(nonempty_cells) - 1
    )
    left_counts = take_unchecked(histogram, nonempty_cells)
    group_idx = group_idx // n_candidates
    left_counts[last_bin_idx] -= totals.repeat(n_candidates)
    left_counts.cumsum(out=left_counts)

    def compute_gini_score(packed_counts: np.ndarray) -> np.ndarray:
        hold, sell, buy = flat_bins.counts(packed_counts)
        return (hold * hold + sell * sell + buy * buy) / np.maximum(
            hold + sell + buy, 1
        )

    score = compute_gini_score(left_counts)
    score += compute_gini_score(take_unchecked(totals, group_idx) - left_counts)
    score[last_bin_idx] = 0
    node_starts = np.append(0, last_bin_idx[n_candidates - 1 :: n_candidates] + 1)[
        :n_nodes
    ]
    best_score = np.maximum.reduceat(score, node_starts)
    tied_idx = (
        score >= take_unchecked(best_score * (1 - EPSILON), group_idx)
    ).nonzero()[0]
    best_idx = tied_idx[tied_idx.searchsorted(node_starts)]
    candidate_idx, cut = np.divmod(nonempty_cells[best_idx], flat_bins.n_bins)
    return (
        np.where(best_score > 0, features.take(candidate_idx), LEAF),
        cut,
        left_counts[best_idx],
    )
