"""Tests that a decision tree uses the forest's fast split search. No Spark session required."""

import numpy as np
import pytest

from barloom.learning.classifiers import Hyperparameters, decision_tree, one_hot
from barloom.learning.trees import SplitCriteria, bin_features, grow
from tests.test_fitting_shortcuts import assert_same_trees, make_tied_rows


@pytest.mark.parametrize("rows", [1, 9, 400])
def test_tree_matches_reference_without_scoring_empty_bins(monkeypatch, rows):
    x, y = make_tied_rows(rows)
    expected = grow(
        bin_features(x),
        np.ones((1, rows)),
        one_hot(y).T[:, None],
        SplitCriteria(30, True),
    )
    monkeypatch.delattr("barloom.learning.trees._best_splits")
    assert_same_trees(*decision_tree.fit(x, y, Hyperparameters()), expected)
