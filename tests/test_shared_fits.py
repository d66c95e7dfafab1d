"""Tests that hyperparameter candidates differing only in boosting rounds share one fit."""

from unittest.mock import Mock

import pytest

from barloom.learning.classifiers import CLASSIFIERS, Hyperparameters
from tests.test_classifiers import make_noisy_classes


@pytest.mark.parametrize(
    ("name", "field"),
    [("gradient_boosting", "boosting_rounds"), ("adaboost", "stumps")],
)
def test_shared_fit_predictions_match_independent_fits(name, field):
    (x, y), (x_test, _) = make_noisy_classes(90, 1), make_noisy_classes(20, 2)
    param_grid = [Hyperparameters(**{field: num_rounds}) for num_rounds in (2, 9, 5)]
    param_grid.append(param_grid[0]._replace(learning_rate=0.1))
    model = CLASSIFIERS[name]
    learn_spy = Mock(wraps=model.learn)
    predictions = model._replace(learn=learn_spy).under_each(x, y, x_test, param_grid)
    assert learn_spy.call_count == 2
    for params in param_grid:
        assert (predictions[params] == model(x, y, x_test, params)).all()
