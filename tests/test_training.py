"""Tests for splitting, scaling, balancing and fitting in Spark, using well-separated classes."""

import hashlib
import math
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from barloom.columns import BASE_MODELS, FEATURES, MODELS, PROBABILITY_COLUMNS
from barloom.learning.balancing import find_class_neighbours
from barloom.learning.training import (
    fit_and_score,
    prepare_training_data,
    train_and_score,
)
from barloom.operators.splits import split_by_class, split_by_time
from barloom.operators.voting import to_predictions, with_soft_vote
from barloom.sources.workspace import materialize
from tests.made_up import make_clusters, make_design_df

FEATURE_COLUMNS = list(FEATURES)


@pytest.fixture(scope="module")
def split(spark):
    """Return a stratified split. DOWN reverses UP's class order to expose cross-symbol leakage."""
    symbol_clusters = [
        make_clusters("UP", (120, 40, 20), (0, 10, 20), 1),
        make_clusters("DOWN", (120, 40, 20), (20, 10, 0), 2),
        make_clusters("RARE", (16, 3, 1), (0, 10, 20), 3),
        make_clusters("PAIR", (0, 0, 2), (0, 0, 0), 4),
        make_clusters("SINGLE", (0, 1, 0), (0, 0, 0), 5),
    ]
    return materialize(split_by_class(make_design_df(spark, *symbol_clusters)))


@pytest.fixture(scope="module")
def data(split):
    return prepare_training_data(split)


@pytest.fixture(scope="module")
def predictions(data):
    return to_sorted_pandas(
        to_predictions(with_soft_vote(fit_and_score(data.balanced, data.scaled)))
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    sort_keys = [
        name for name in ("symbol", "bar_date", "model_name") if name in df.columns
    ]
    return df.toPandas().sort_values(sort_keys, ignore_index=True)


def test_stratified_split_holds_out_expected_count_per_class(split):
    test_counts = split.where("is_test").toPandas().value_counts(["symbol", "target"])
    assert test_counts["UP"].to_dict() == {0: 24, 1: 8, 2: 4}
    assert test_counts["RARE"].to_dict() == {0: 3, 1: 1}
    assert test_counts["SINGLE"].to_dict() == {1: 1}


def test_splits_respect_custom_test_percent_and_seed(split):
    df = split.where("symbol = 'UP'").withColumnRenamed("is_test", "by_default")
    assert split_by_class(df, seed=7).where("is_test != by_default").count() > 0
    assert split_by_class(df, test_percent=33).where("is_test").count() == 60
    assert (
        list(to_sorted_pandas(split_by_time(df, 33))["is_test"])
        == [False] * 120 + [True] * 60
    )


def test_smote_balances_classes_by_interpolating_between_class_neighbours(data):
    balanced = data.balanced.toPandas()
    for (symbol, _), class_rows in balanced.groupby(["symbol", "target"]):
        class_rows = class_rows.sort_values("row_no")
        expected_size = {"UP": 96, "DOWN": 96, "RARE": 13, "PAIR": 1}[symbol]
        assert list(class_rows["row_no"]) == list(range(1, expected_size + 1))
        assert class_rows["is_synthetic"].is_monotonic_increasing

    train_df = data.scaled.where("NOT is_test")
    originals = train_df.toPandas().set_index(["symbol", "target", "bar_date"])[
        FEATURE_COLUMNS
    ]
    synthetic = balanced[balanced["is_synthetic"]]
    base, neighbour = (
        originals.loc[
            list(zip(synthetic["symbol"], synthetic["target"], synthetic[date_col]))
        ].to_numpy()
        for date_col in ("base_date", "neighbour_date")
    )
    np.testing.assert_allclose(
        synthetic[FEATURE_COLUMNS],
        base + synthetic[["step"]].to_numpy() * (neighbour - base),
    )
    assert synthetic["step"].between(0, 1, inclusive="left").all()
    assert synthetic["step"].mean() == pytest.approx(0.5, abs=0.06)

    ranks = (
        find_class_neighbours(train_df)
        .withColumnRenamed("bar_date", "base_date")
        .toPandas()
    )
    ranked = synthetic.merge(ranks, how="left")
    is_singleton_class = (ranked["symbol"] == "RARE") & (ranked["target"] == 2)
    assert set(ranked[~is_singleton_class]["neighbour_rank"]) == {1, 2, 3, 4, 5}
    assert list(ranked["base_date"] == ranked["neighbour_date"]) == list(
        is_singleton_class
    )


def test_every_model_is_trained_per_symbol(predictions):
    held_out = predictions[predictions["held_out"] & (predictions["symbol"] != "RARE")]
    assert set(held_out["symbol"]) == {"UP", "DOWN", "PAIR"}
    assert set(held_out["model_name"]) == set(MODELS)
    assert (held_out["prediction"] == held_out["target"]).all()


def test_ensemble_averages_base_model_probabilities(predictions):
    is_base = predictions["model_name"].isin(BASE_MODELS)
    probability_cols = list(PROBABILITY_COLUMNS)
    means = (
        predictions[is_base].groupby(["symbol", "bar_date"])[probability_cols].mean()
    )
    np.testing.assert_allclose(predictions[~is_base][probability_cols], means)


def test_fits_ignore_test_rows_other_symbols_and_row_order(split, predictions):
    corrupted_cols = {name: expr(f"if(is_test, 1e6, {name})") for name in FEATURES}
    data = prepare_training_data(
        split.where("symbol = 'UP'").withColumns(corrupted_cols).repartition(7, "rsi")
    )
    scores_df = fit_and_score(data.balanced, data.scaled.where("NOT is_test"))
    expected = predictions[(predictions["symbol"] == "UP") & ~predictions["is_test"]]
    actual = to_sorted_pandas(to_predictions(with_soft_vote(scores_df)))
    pd.testing.assert_frame_equal(
        actual, expected.reset_index(drop=True), check_exact=True
    )


def test_task_retries_produce_identical_predictions(data, predictions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    balanced_df = data.balanced.mapInArrow(fail_first_attempt, data.balanced.schema)
    scores_df = fit_and_score(balanced_df, data.scaled)
    actual = to_sorted_pandas(
        to_predictions(
            with_soft_vote(scores_df.mapInArrow(fail_first_attempt, scores_df.schema))
        )
    )
    pd.testing.assert_frame_equal(actual, predictions, check_exact=True)


def test_symbol_missing_from_train_or_test_set_has_no_prediction(data):
    scores_df = fit_and_score(
        data.balanced.where("symbol = 'UP'"), data.test.where("symbol = 'DOWN'")
    )
    assert scores_df.select("symbol", "knn").distinct().collect() == [("DOWN", None)]


def test_single_pass_training_matches_separate_steps(split, predictions):
    actual = to_sorted_pandas(to_predictions(with_soft_vote(train_and_score(split))))
    pd.testing.assert_frame_equal(actual, predictions, check_exact=True)
