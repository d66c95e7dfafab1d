"""Tests that boosting skips only redundant or suboptimal splits. No Spark session required."""

from unittest.mock import patch

import numpy as np
import pytest

from barloom.learning import boosting
from barloom.learning.boosting import NewtonTreeBuilder, StumpSearch
from barloom.learning.classifiers import one_hot
from barloom.learning.trees import MAX_BINS, SplitCriteria, bin_features, grow
from tests.test_classifiers import make_noisy_classes
from tests.test_fitting_shortcuts import assert_same_trees, make_tied_rows


@pytest.mark.parametrize("depth", [1, 2, 6, 30])
def test_duplicate_feature_is_searched_once(depth):
    x, y = make_tied_rows(400)
    binned = bin_features(x[:, [0, 4, 1, 2, 3]])
    criteria = SplitCriteria(depth, l2=1.0, min_weight=1.0)
    weights = np.full((3, len(y)), 4 / 9)
    targets = one_hot(y).T - 1 / 3
    builder = NewtonTreeBuilder(binned, 3, criteria)
    buffer_size = np.getbufsize()
    with patch.object(builder, "_best_cells", wraps=builder._best_cells) as search_spy:
        trees, _ = builder.grow(weights, targets)
    assert_same_trees(trees, grow(binned, weights, targets[None], criteria))
    assert {call.args[0].shape[-1] for call in search_spy.call_args_list} == {
        4 * MAX_BINS
    }
    assert np.getbufsize() == buffer_size


def test_stump_search_skips_most_thresholds():
    x, y = make_noisy_classes(2000, 1)
    with patch.object(boosting.np, "square", wraps=np.square) as square_spy:
        StumpSearch(x, y).best_split(np.full(len(y), 1 / len(y)))
    assert 0 < max(call.args[0].size for call in square_spy.call_args_list) < x.size / 4


@pytest.mark.parametrize("rows", [15, 16, 17, 500])
@pytest.mark.parametrize("evenness", [0.05, 1, 100])
@pytest.mark.parametrize("decimals", [0, 9])
def test_stump_search_matches_exhaustive_search(rows, evenness, decimals):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 4)).round(decimals)
    y = rng.integers(3, size=rows)
    search = StumpSearch(x, y)
    binned = bin_features(x, rows)
    for weights in rng.dirichlet(np.full(rows, evenness), (20, 1)):
        tree = grow(binned, weights, one_hot(y).T[:, None] * weights, SplitCriteria(1))
        threshold = tree.threshold[0] if len(tree.feature) > 1 else np.inf
        assert search.best_split(weights[0]) == (tree.feature[0], threshold)
