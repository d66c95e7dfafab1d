"""Split finding for boosting, where every round reweights the same training rows.

The rows therefore only need to be sorted once. Pairs of sums that are always used together are
packed into one complex number, which halves the number of passes over the data.
"""

import numpy as np

from barloom.columns import SIGNAL_CLASSES
from barloom.learning.trees import (
    LEAF,
    EPSILON,
    BinnedFeatures,
    SplitCriteria,
    Trees,
    take_unchecked,
)

# NumPy copies a broadcast operand if several of its rows fit in the buffer.
SMALL_BUFFER_SIZE = 1024
THRESHOLDS_PER_BLOCK = 16
CLASS_VERTICES = np.exp(2j * np.pi / 3 * np.array(SIGNAL_CLASSES))


class NewtonTreeBuilder:
    """Builds ``n_trees`` trees at a time, each equivalent to ``trees.grow`` on a single target.

    Histograms store the weight in the real part and the weighted target in the imaginary part.
    A split's *balance* is its left sum minus its right sum, so the balance at the last threshold is
    the node total. Balances have shape (2, nodes, cells): weights first, then targets. A cell is a
    flattened (feature, bin) index.
    """

    def __init__(
        self, data: BinnedFeatures, n_trees: int, criteria: SplitCriteria
    ) -> None:
        n_bins = data.cuts.shape[1]
        bins = data.cells % n_bins
        # Deduplicate features with identical bins, since ties always go to the first feature.
        unique_features = {}
        for feature, column in enumerate(bins.T):
            unique_features.setdefault(column.tobytes(), feature)
        self.features = np.array(list(unique_features.values()))
        self.growth = criteria
        self.cuts = data.cuts[self.features]
        max_pairs = n_trees * min(len(bins), 2 ** max(criteria.max_depth - 2, 0))
        self.most_nodes = 2 * n_trees * min(len(bins), 2**criteria.max_depth)
        cells = (
            take_unchecked(bins, self.features, axis=1)
            + np.arange(len(self.cuts)) * n_bins
        )
        cells = cells.astype(np.min_scalar_type(max_pairs * self.cuts.size))
        self.cells = np.tile(cells, (n_trees, 1))
        self.row_start = np.arange(len(self.cells)) * len(self.cuts)
        offsets = np.arange(max_pairs, dtype=cells.dtype) * self.cuts.size
        self.histogram_starts = offsets[:, None].repeat(len(self.cuts), axis=1)
        self.rows_by_cell = cells.ravel().argsort(kind="stable") // len(self.cuts)
        cell_counts = np.bincount(cells.ravel())
        self.filled = cell_counts.nonzero()[0]
        self.cell_starts = (cell_counts.cumsum() - cell_counts)[self.filled]
        self.sides = 2 * np.triu(np.ones((n_bins, n_bins))) - 1

    def grow(
        self, weights: np.ndarray, targets: np.ndarray
    ) -> tuple[Trees, np.ndarray]:
        """Return the fitted trees and each row's leaf index. Arrays have shape (trees, rows)."""
        # Without L2 regularisation, a split with an empty side divides by zero, but is never chosen.
        # Exiting the context manager also restores the buffer size.
        with np.errstate(divide="ignore", invalid="ignore"):
            np.setbufsize(SMALL_BUFFER_SIZE)
            return self._grow(weights, targets)

    def _grow(
        self, weights: np.ndarray, targets: np.ndarray
    ) -> tuple[Trees, np.ndarray]:
        criteria, (n_trees, n_rows), n_bins = (
            self.growth,
            weights.shape,
            self.cuts.shape[1],
        )
        stats = np.empty(weights.shape, complex)
        stats.real, stats.imag = weights, targets
        # A leaf routes all its rows left and is its own left child.
        column = np.zeros(self.most_nodes, np.intp)
        left_child = np.arange(self.most_nodes)
        split_cell = np.full(self.most_nodes, self.cuts.size - 1, self.cells.dtype)
        node, n_nodes = np.arange(n_trees).repeat(n_rows), n_trees
        frontier = range(n_trees)
        balances = self._root_balances(stats)
        for depth in range(1, criteria.max_depth + 1):
            splits = []
            for parent, (parent_idx, cell) in sorted(
                zip(frontier, enumerate(self._best_cells(balances)))
            ):
                if cell != LEAF:
                    column[parent], split_cell[parent], left_child[parent] = (
                        cell // n_bins,
                        cell,
                        n_nodes,
                    )
                    splits.append((parent_idx, cell, n_nodes))
                    n_nodes += 2
            if not splits:
                break
            row_cells = take_unchecked(
                self.cells.ravel(), self.row_start + take_unchecked(column, node)
            )
            node = take_unchecked(left_child, node) + (
                row_cells > take_unchecked(split_cell, node)
            )
            if depth < criteria.max_depth:
                frontier, balances = self._children(
                    stats.ravel(), node, n_nodes, splits, balances
                )
        # Recompute leaf sums in row order, because floating-point rounding breaks ties between classes.
        weight_sum, target_sum = (
            np.bincount(node, stat.ravel(), n_nodes) for stat in (weights, targets)
        )
        is_leaf = left_child[:n_nodes] == np.arange(n_nodes)
        value = np.divide(
            target_sum, weight_sum + criteria.l2, out=np.zeros(n_nodes), where=is_leaf
        )
        feature = np.where(
            is_leaf, LEAF, take_unchecked(self.features, column[:n_nodes])
        )
        threshold = self.cuts.take(split_cell[:n_nodes])
        trees = Trees(np.arange(n_trees), feature, threshold, value[:, None])
        return trees, node.reshape(weights.shape)

    def _root_balances(self, stats: np.ndarray) -> np.ndarray:
        """Compute the balances of each tree's root node."""
        histograms = np.zeros((len(stats), self.cuts.size), complex)
        for stat, out in zip(stats, histograms):
            out[self.filled] = np.add.reduceat(
                take_unchecked(stat, self.rows_by_cell), self.cell_starts
            )
        return self._balances(histograms, len(stats))

    def _children(
        self,
        stats: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        splits: list[tuple[int, int, int]],
        parent_balances: np.ndarray,
    ) -> tuple[list[int], np.ndarray]:
        """Return the child nodes with enough weight to split, and their balances.

        Each split is (index into ``parent_balances``, cell, left child). Uses histogram subtraction:
        only the smaller sibling is aggregated, and the larger is the parent minus the smaller.
        """
        sizes = np.bincount(node, minlength=n_nodes).tolist()
        min_split_weight = 2 * self.growth.min_weight
        # Group pairs by which sibling can be split. This order keeps splittable nodes contiguous.
        only_larger, both, only_smaller = [], [], []
        for parent_idx, cell, child in splits:
            total = parent_balances.item(0, parent_idx, -1)
            balance = parent_balances.item(0, parent_idx, cell)
            pair = (parent_idx, child, child + 1)
            if sizes[child] > sizes[child + 1]:
                pair = (parent_idx, child + 1, child)
                balance = -balance
            if (total - balance) / 2 > min_split_weight:
                (
                    both if (total + balance) / 2 > min_split_weight else only_larger
                ).append(pair)
            elif (total + balance) / 2 > min_split_weight:
                only_smaller.append(pair)
        pairs = only_larger + both + only_smaller
        n_larger = len(only_larger) + len(both)
        if not pairs:
            return [], parent_balances[:, :0]
        parent_indices, smaller, larger = map(list, zip(*pairs))

        histogram_idx = np.full(n_nodes, -1)
        histogram_idx[smaller] = np.arange(len(pairs))
        row_idx = take_unchecked(histogram_idx >= 0, node).nonzero()[0]
        cells = take_unchecked(self.cells, row_idx)
        cells += take_unchecked(
            self.histogram_starts,
            take_unchecked(histogram_idx, take_unchecked(node, row_idx)),
        )
        histograms = np.zeros((len(pairs), self.cuts.size), complex)
        increments = take_unchecked(stats, row_idx).repeat(len(self.cuts))
        np.add.at(histograms.ravel(), cells.astype(np.intp).ravel(), increments)
        balances = self._balances(histograms, len(pairs) + n_larger)
        selected_parents = take_unchecked(
            parent_balances, parent_indices[:n_larger], axis=1
        )
        np.subtract(
            selected_parents, balances[:, :n_larger], out=balances[:, len(pairs) :]
        )
        return (smaller + larger[:n_larger])[len(only_larger) :], balances[
            :, len(only_larger) :
        ]

    def _balances(self, histograms: np.ndarray, n_nodes: int) -> np.ndarray:
        """Allocate balances for ``n_nodes`` nodes and fill the leading entries from ``histograms``."""
        balances = np.empty((2, n_nodes, self.cuts.size))
        feature_shape = (-1, len(self.sides))
        for part, out in zip(
            (histograms.real, histograms.imag), balances[:, : len(histograms)]
        ):
            np.matmul(
                part.copy().reshape(feature_shape),
                self.sides,
                out=out.reshape(feature_shape),
            )
        return balances

    def _best_cells(self, balances: np.ndarray) -> list[int]:
        """Return each node's best split cell (the first on ties), or ``LEAF`` if there is no gain.

        For a node with regularised weight w and mean target m, a split with weight balance d and
        target balance e scores ``w * (m**2 + (d * m - e)**2 / (w**2 - d**2))``.
        """
        l2 = self.growth.l2
        weight_sum = balances[0, :, -1]
        target_sum = balances[1, :, -1]
        reg_weight = weight_sum + 2 * l2
        mean = target_sum / reg_weight
        max_imbalance = weight_sum - 2 * self.growth.min_weight
        gain = balances[0] * mean[:, None]
        gain -= balances[1]
        np.square(gain, out=gain)
        imbalance_sq = np.square(balances[0])
        gain *= imbalance_sq < (max_imbalance * abs(max_imbalance))[:, None]
        gain /= np.subtract(
            (reg_weight * reg_weight)[:, None], imbalance_sq, out=imbalance_sq
        )
        max_gain = np.fmax.reduce(gain, axis=1)
        score = mean * mean + max_gain
        has_gain = (max_gain > 0) & (
            score * reg_weight
            > target_sum * target_sum / (weight_sum + l2) * (1 + EPSILON)
        )
        best_cell = (gain >= (max_gain - EPSILON * score)[:, None]).argmax(axis=1)
        return np.where(has_gain, best_cell, LEAF).tolist()


class StumpSearch:
    """Finds the three-class split that minimises Gini impurity over all thresholds.

    Classes are encoded as the vertices of an equilateral triangle. Gini impurity is then two thirds
    of the variance in that plane, so the class sums reduce to one complex sum. Each feature's
    thresholds are grouped into blocks, and a block is pruned if its upper bound on the gain shows
    that it cannot contain the best split.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        columns = np.ascontiguousarray(x.T)
        order = columns.argsort(axis=1, kind="stable")
        sorted_values = np.take_along_axis(columns, order, axis=1)
        tolerance = EPSILON * np.abs(sorted_values).mean(axis=1, keepdims=True)
        width = len(y) + -len(y) % THRESHOLDS_PER_BLOCK

        def to_blocks(values: np.ndarray, fill_value: int = 0) -> np.ndarray:
            padded = np.pad(
                values,
                [(0, 0), (0, width - values.shape[1])],
                constant_values=fill_value,
            )
            return padded.reshape(-1, THRESHOLDS_PER_BLOCK)

        # Pad each feature's last block with a zero-weight sentinel row, appended after the data.
        self.order = to_blocks(order, len(y))
        self.corners = np.append(CLASS_VERTICES[y], 0)
        self.cuts = to_blocks((sorted_values[:, :-1] + sorted_values[:, 1:]) / 2)
        self.is_cut = to_blocks(np.diff(sorted_values) > tolerance)
        positions = np.empty_like(order)
        offsets = np.arange(len(order))[:, None] * width
        np.put_along_axis(positions, order, offsets + np.arange(len(y)), axis=1)
        self.cells = (y * len(self.order) + positions // THRESHOLDS_PER_BLOCK).T.ravel()
        self.n_features = len(order)

    def best_split(self, weights: np.ndarray) -> tuple[int, float]:
        """Return the best feature (``LEAF`` if no gain) and threshold. Weights must sum to 1."""
        mean = (weights * self.corners[:-1]).sum()
        parent_score = 0.5 + abs(mean) ** 2
        blocks, centred_sum, left_weight = self._open_blocks(
            weights, mean, parent_score
        )
        rows = take_unchecked(self.order, blocks)
        row_weights = take_unchecked(np.append(weights, 0), rows)
        centred_sum = centred_sum[:, None] + (
            row_weights * (take_unchecked(self.corners, rows) - mean)
        ).cumsum(axis=1)
        gain = np.square(abs(centred_sum)) / _split_balance(
            left_weight[:, None] + row_weights.cumsum(axis=1)
        )
        gain *= take_unchecked(self.is_cut, blocks)
        max_gain = gain.max(initial=0)
        if max_gain <= EPSILON * parent_score:
            return LEAF, np.inf
        block, cut = divmod(
            int((gain >= max_gain - EPSILON * (parent_score + max_gain)).argmax()),
            gain.shape[1],
        )
        block = int(blocks[block])
        return block * self.n_features // len(self.order), float(self.cuts[block, cut])

    def _open_blocks(
        self, weights: np.ndarray, mean: complex, parent_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unpruned blocks, with the cumulative class sum and weight before each."""
        shape = (
            len(SIGNAL_CLASSES),
            self.n_features,
            len(self.order) // self.n_features,
        )
        sums = np.bincount(
            self.cells, weights.repeat(shape[1]), len(SIGNAL_CLASSES) * len(self.order)
        )
        prefix_sums = np.zeros((*shape[:2], shape[2] + 1))
        sums.reshape(shape).cumsum(axis=2, out=prefix_sums[:, :, 1:])
        deviations = CLASS_VERTICES - mean
        coeffs = np.array(
            [
                deviations.real,
                deviations.imag,
                abs(deviations),
                np.ones(len(deviations)),
            ]
        )
        real, imag, path_length, left_weight = (
            coeffs @ prefix_sums.reshape(len(deviations), -1)
        ).reshape(4, shape[1], -1)
        norm_sq = real * real + imag * imag
        weight_product = _split_balance(left_weight)
        lower_bound = (
            (norm_sq / weight_product)[:, 1:].ravel() * self.is_cut[:, -1]
        ).max()
        # Within a block, the norm of the class sum is bounded by its endpoints and its path length.
        norm = np.sqrt(norm_sq)
        max_norm = ((norm - path_length)[:, :-1] + (norm + path_length)[:, 1:]) / 2
        upper_bound = np.square(max_norm) / np.minimum(
            weight_product[:, :-1], weight_product[:, 1:]
        )
        blocks = np.flatnonzero(
            upper_bound >= lower_bound - 2 * EPSILON * (parent_score + lower_bound)
        )
        starts = blocks + blocks // shape[2]
        return (
            blocks,
            real.take(starts) + 1j * imag.take(starts),
            left_weight.take(starts),
        )


def _split_balance(left_weight: np.ndarray) -> np.ndarray:
    # Clamp to epsilon to avoid amplifying rounding error when one side has near-zero weight.
    return np.maximum(left_weight * (1 - left_weight), np.finfo(float).eps)
