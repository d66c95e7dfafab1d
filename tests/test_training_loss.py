"""Tests for training-set probabilities yielded at each boosting round. No Spark session required."""

import numpy as np

from barloom.learning.classifiers import (
    Hyperparameters,
    iter_boosting_margins,
    iter_boosting_steps,
    softmax,
)
from tests.test_fitting_shortcuts import make_tied_rows


def test_probabilities_from_fit_match_rescoring_training_rows():
    x, y = make_tied_rows(300)
    steps, fit_probabilities = zip(
        *iter_boosting_steps(x, y, Hyperparameters(boosting_rounds=10))
    )
    _, *rescored_probabilities = map(softmax, iter_boosting_margins(steps, x))
    assert np.array_equal(fit_probabilities, rescored_probabilities)
