"""Test batched scoring of boosting rounds against per-round scoring. No Spark session is required."""

from unittest.mock import Mock

import numpy as np
import pytest

from barloom.learning import classifiers
from barloom.learning.classifiers import (
    Hyperparameters,
    iter_boosting_margins,
    gradient_boosting,
)


@pytest.mark.parametrize("queries", [0, 1, 50])
def test_scores_all_rounds_in_one_call_for_small_inputs(monkeypatch, queries):
    x = np.random.default_rng(0).normal(size=(200, 3))
    y = np.digitize(x.sum(axis=1), [-0.5, 0.5])
    rounds = gradient_boosting.fit(x, y, Hyperparameters(boosting_rounds=30))
    expected = np.cumsum(
        [trees.answers(x[:queries])[:, :, 0].T for trees in rounds], axis=0
    )
    scoring_spy = Mock(wraps=classifiers.joint_answers)
    monkeypatch.setattr(classifiers, "joint_answers", scoring_spy)
    assert np.array_equal(
        list(iter_boosting_margins(rounds, x[:queries]))[1:], expected
    )
    assert scoring_spy.call_count == 1
