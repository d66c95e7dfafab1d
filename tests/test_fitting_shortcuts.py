"""Test optimised split searches against the generic tree builder. No Spark session is required."""

import numpy as np
import pytest

from barloom.learning.boosting import NewtonTreeBuilder, StumpSearch
from barloom.learning.classifiers import one_hot
from barloom.learning.forests import grow_random_trees
from barloom.learning.trees import SplitCriteria, Trees, bin_features, grow


def make_tied_rows(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate samples with tied values, a constant feature and a duplicate feature."""
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, 5)).round(1)
    x[:, 1], x[:, 4] = 7, x[:, 0]
    return x, np.digitize(x[:, 0] + rng.normal(size=n_rows), [-0.6, 0.6])


def assert_same_trees(actual: Trees, expected: Trees) -> None:
    assert actual.feature.tolist() == expected.feature.tolist()
    is_split = actual.feature >= 0
    assert actual.threshold[is_split].tolist() == expected.threshold[is_split].tolist()
    np.testing.assert_allclose(actual.value, expected.value, atol=1e-12)


@pytest.mark.parametrize("rows", [1, 9, 400])
@pytest.mark.parametrize("l2", [0.0, 1.0])
def test_newton_trees_match_generic_builder(rows, l2):
    x, y = make_tied_rows(rows)
    probs = np.random.default_rng(0).dirichlet([1, 1, 1], rows).T
    weights = 2 * probs * (1 - probs)
    targets = one_hot(y).T - probs
    binned = bin_features(x)
    criteria = SplitCriteria(6, l2=l2, min_weight=1.0)
    trees, leaves = NewtonTreeBuilder(binned, 3, criteria).grow(weights, targets)
    expected = grow(binned, weights, targets[None], criteria)
    assert_same_trees(trees, expected)
    assert (trees.value == expected.value).all()
    assert (trees.value[leaves] == trees.answers(x)).all()


@pytest.mark.parametrize("rows", [1, 9, 400])
def test_stump_search_matches_generic_builder(rows):
    x, y = make_tied_rows(rows)
    weights = np.random.default_rng(0).dirichlet(np.full(rows, 0.2), 1)
    tree = grow(
        bin_features(x, rows),
        weights,
        one_hot(y).T[:, None] * weights,
        SplitCriteria(1),
    )
    assert StumpSearch(x, y).best_split(weights[0]) == (
        tree.feature[0],
        tree.threshold[0],
    )


@pytest.mark.parametrize("most_copies", [3, 1_000, 100_000])
@pytest.mark.parametrize("depth", [0, 3, 30])
def test_forests_match_generic_builder_for_small_and_large_bootstrap_counts(
    most_copies, depth
):
    x, y = make_tied_rows(300)
    binned = bin_features(x)
    counts = np.random.default_rng(0).integers(most_copies, size=(4, 300))
    actual = grow_random_trees(
        binned, y, counts, depth, lambda n: np.tile(np.arange(5), (n, 1))
    )
    expected = grow(
        binned,
        counts,
        one_hot(y).T[:, None] * counts,
        SplitCriteria(depth, to_purity=True),
    )
    assert_same_trees(actual, expected)
