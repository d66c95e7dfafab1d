"""Test the models' numerical routines against brute-force references. No Spark session needed."""

import math
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark import cloudpickle

from barloom.learning import classifiers
from barloom.learning.classifiers import CLASSIFIERS, Hyperparameters, one_hot
from barloom.learning.trees import MAX_BINS, LEAF, SplitCriteria, bin_features, grow
from barloom.learning.vectors import find_nearest_neighbours

deterministic_settings = settings(
    max_examples=50, deadline=None, derandomize=True, database=None
)


def make_noisy_classes(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 6))
    return x, np.digitize(x[:, 0] + x[:, 1] + rng.normal(0, 0.3, n_rows), [-0.6, 0.6])


def brute_force_tree_predictions(
    x, weight, target, depth, l2, min_weight
) -> np.ndarray:
    """Return per-row predictions using exhaustive split search. Ties go to the first split."""

    def score(mask):
        return np.square(target[mask].sum(axis=0)).sum() / (weight[mask].sum() + l2)

    masks = [
        x[:, feature] <= value
        for feature in range(x.shape[1])
        for value in x[:, feature]
    ]
    masks = [
        mask
        for mask in masks
        if min(weight[mask].sum(), weight[~mask].sum()) > min_weight
    ]
    best = max(
        masks, key=lambda mask: round(score(mask) + score(~mask), 10), default=None
    )
    predictions = np.tile(target.sum(axis=0) / (weight.sum() + l2), (len(x), 1))
    if depth and masks and score(best) + score(~best) > score(best | ~best) + 1e-12:
        for mask in (best, ~best):
            subset = (x[mask], weight[mask], target[mask])
            predictions[mask] = brute_force_tree_predictions(
                *subset, depth - 1, l2, min_weight
            )
    return predictions


@pytest.mark.parametrize("seed", range(4))
def test_gini_trees_match_exhaustive_search(seed):
    x, y = make_noisy_classes(70, seed)
    weights = np.random.default_rng(seed).uniform(0.5, 2, (2, len(y)))
    trees = grow(
        bin_features(x, len(x)),
        weights,
        one_hot(y).T[:, None] * weights,
        SplitCriteria(3),
    )
    for weight, predictions in zip(weights, trees.answers(x)):
        expected = brute_force_tree_predictions(
            x, weight, one_hot(y) * weight[:, None], 3, 0, 0
        )
        np.testing.assert_allclose(predictions, expected, atol=1e-12)


def test_gradient_boosting_matches_newton_steps_with_exhaustive_trees():
    x, y = make_noisy_classes(MAX_BINS, 5)
    margins = np.zeros((len(y), 3))
    for _ in range(3):
        probs = classifiers.softmax(margins)
        hessian, residual = 2 * probs * (1 - probs), one_hot(y) - probs
        trees = [
            brute_force_tree_predictions(x, hessian[:, c], residual[:, [c]], 6, 1, 1)
            for c in range(3)
        ]
        margins = margins + 0.3 * np.hstack(trees)
    actual = classifiers.gradient_boosting(x, y, x, Hyperparameters(boosting_rounds=3))
    np.testing.assert_allclose(actual, classifiers.softmax(margins))


@deterministic_settings
@given(
    arrays(
        float, st.tuples(st.integers(1, 90), st.just(2)), elements=st.floats(-1e6, 1e6)
    )
)
def test_splitting_by_bin_matches_splitting_by_value(x):
    bins, thresholds = bin_features(x)
    for feature in range(2):
        by_value = x[:, [feature]] <= thresholds[feature]
        assert (
            by_value == (bins[:, [feature]] <= feature * MAX_BINS + np.arange(MAX_BINS))
        ).all()


def test_bins_have_approximately_equal_counts():
    bins, _ = bin_features(np.random.default_rng(0).lognormal(size=(100 * MAX_BINS, 1)))
    assert np.abs(np.bincount(bins[:, 0], minlength=MAX_BINS) - 100).max() <= 1


def test_decision_tree_fits_xor_despite_zero_gain_root_split():
    x = np.array([[0.0, 0], [0, 1], [1, 0], [1, 1]])
    y = np.array([1, 2, 2, 1])
    assert (classifiers.decision_tree(x, y, x, Hyperparameters()) == one_hot(y)).all()


def test_identical_rows_with_different_labels_share_a_leaf():
    x, y = np.ones((4, 3)), np.array([0, 2, 2, 2])
    assert classifiers.decision_tree(x, y, x[:1], Hyperparameters()).tolist() == [
        [0.25, 0, 0.75]
    ]


def test_random_forest_splits_on_the_only_non_constant_feature():
    y = np.arange(90) % 3
    x = np.zeros((90, 24))
    x[:, 17] = y
    forest = list(classifiers.grow_forest(x, y, Hyperparameters()))
    assert sum(len(batch.roots) for batch in forest) == 100
    assert (classifiers.forest_probabilities(forest, x) == one_hot(y)).all()


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_accuracy(name):
    (x, y), (x_test, y_test) = make_noisy_classes(600, 1), make_noisy_classes(300, 2)
    probs = CLASSIFIERS[name](x, y, x_test, Hyperparameters())
    assert (probs >= 0).all()
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert (probs.argmax(axis=1) == y_test).mean() > 0.68


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize("rows", [1, 40])
def test_single_training_class_is_always_predicted(name, rows):
    x, _ = make_noisy_classes(rows, 3)
    probs = CLASSIFIERS[name](
        x, np.full(rows, 2), make_noisy_classes(9, 4)[0], Hyperparameters()
    )
    assert (probs.argmax(axis=1) == 2).all()


def test_pickled_classifiers_run_when_package_is_not_importable():
    worker_script = (
        "import pickle, sys; sys.modules['barloom'] = None;"
        "models, x, y, how = pickle.load(sys.stdin.buffer);"
        "[classify(x, y, x, how) for classify in models.values()]"
    )
    payload = cloudpickle.dumps(
        (CLASSIFIERS, *make_noisy_classes(20, 1), Hyperparameters())
    )
    subprocess.run(
        [sys.executable, "-c", worker_script], input=payload, check=True, timeout=120
    )


def test_boosted_stumps_match_brute_force_with_recomputed_weights():
    x, y = make_noisy_classes(60, 6)
    weight = np.full(len(y), 1 / len(y))
    stumps = list(classifiers.boosted_stumps(x, y, Hyperparameters()))
    assert len(stumps) == 50
    for stump in stumps:
        expected = brute_force_tree_predictions(
            x, weight, one_hot(y) * weight[:, None], 1, 0, 0
        ).argmax(axis=1)
        misclassified = stump.classes(x) != y
        assert stump.error == pytest.approx(weight[misclassified].sum())
        assert stump.error == pytest.approx(weight[expected != y].sum())
        assert stump.vote_weight == pytest.approx(
            math.log(2 * (1 - stump.error) / stump.error)
        )
        weight = weight * np.exp(stump.vote_weight * misclassified)
        weight /= weight.sum()


def test_boosted_stumps_stopping_conditions():
    def fit_stumps(values, labels):
        x = np.array(values, float)[:, None]
        return list(classifiers.boosted_stumps(x, np.array(labels), Hyperparameters()))

    assert fit_stumps([1, 3], [2, 1]) == [(0, 2, 2, 1, 0, 1)]
    assert fit_stumps([5, 5, 5], [0, 1, 2]) == []
    leaf_stump = fit_stumps([5, 5, 5, 5], [1, 1, 2, 2])[0]
    assert (leaf_stump.feature, leaf_stump.left_class, leaf_stump.right_class) == (
        LEAF,
        1,
        1,
    )


@deterministic_settings
@given(
    points=arrays(
        int, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(0, 2)
    ),
    offset=st.sampled_from([0, 1e8]),
    leave_out=st.booleans(),
)
def test_nearest_neighbours_match_brute_force_with_ties_and_cancellation(
    points, offset, leave_out
):
    x = points + float(offset)
    row_indices = np.arange(len(points))
    neighbours, distances = find_nearest_neighbours(
        x, x, 5, row_indices if leave_out else None
    )
    for row in row_indices:
        candidates = [
            other for other in row_indices if not (leave_out and other == row)
        ]
        expected = sorted(
            candidates, key=np.square(points - points[row]).sum(axis=1).item
        )[:5]
        assert neighbours[row].tolist() == expected
        assert distances[row] == pytest.approx(
            [math.dist(x[row], x[other]) for other in expected]
        )
