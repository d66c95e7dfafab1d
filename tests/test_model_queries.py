"""Test model training queries for held-out performance and consistency with each other."""

import numpy as np
import pandas as pd
import pytest

from barloom.columns import BASE_MODELS, SIGNAL_CLASSES, MODELS, PROBABILITY_COLUMNS
from barloom.plans import models, training_data, training_data_sql
from barloom.plans.catalogue import QUERIES
from barloom.plans.inputs import FIRST_SCORED_DAY
from tests.comparing import run_sql

KEY_COLUMNS = ["symbol", "bar_date"]
# Minimum acceptable macro recall over the three classes. The random baseline is 1/3.
MIN_RECALL_BY_MODEL = {
    "random_forest": 0.50,
    "decision_tree": 0.47,
    "gradient_boosting": 0.58,
    "knn": 0.45,
    "adaboost": 0.53,
    "ensemble": 0.54,
}


def compute_macro_recall(signals: pd.DataFrame) -> float:
    return (
        (signals["prediction"] == signals["target"])
        .groupby(signals["target"])
        .mean()
        .mean()
    )


def index_by_key(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index(KEY_COLUMNS, verify_integrity=True).sort_index()


def final_value(closes, signals) -> float:
    cash, holdings = 100.0, 0.0
    for close, signal in zip(closes, signals):
        equity = cash + holdings * close
        cash, holdings = {2: (0, equity / close), 1: (equity, 0)}.get(
            signal, (cash, holdings)
        )
    return equity


@pytest.fixture(scope="module")
def ensemble(spark, odd_dir):
    return models.ensemble_signals(spark, odd_dir).toPandas()


@pytest.fixture(scope="module")
def comparison(spark, odd_dir):
    return models.model_comparison(spark, odd_dir).toPandas()


@pytest.fixture(scope="module")
def best_signals(spark, odd_dir):
    return index_by_key(models.best_model_signals(spark, odd_dir).toPandas())


@pytest.fixture(scope="module")
def scaled(odd_dir):
    return index_by_key(run_sql(training_data_sql.SCALED_FEATURES, odd_dir).to_pandas())


def test_held_out_recall_meets_minimum_on_supplied_bars(spark, supplied):
    signals = models.ensemble_signals(spark, str(supplied / "sf0.01")).toPandas()
    for model, min_recall in MIN_RECALL_BY_MODEL.items():
        assert (
            compute_macro_recall(signals[signals["model_name"] == model]) >= min_recall
        ), model


def test_every_model_scores_every_test_row(ensemble, scaled):
    for model in MODELS:
        signals = index_by_key(ensemble[ensemble["model_name"] == model])
        pd.testing.assert_series_equal(
            signals["target"], scaled[scaled["is_test"]]["target"]
        )
        probs = signals[list(PROBABILITY_COLUMNS)].to_numpy()
        np.testing.assert_allclose(probs.sum(axis=1), 1)
        assert list(signals["prediction"]) == list(probs.argmax(axis=1))


@pytest.mark.parametrize("model", [model for model in BASE_MODELS if model != "knn"])
def test_standalone_model_matches_ensemble_member(spark, odd_dir, ensemble, model):
    standalone_pdf = QUERIES[f"{model}_signals"](spark, odd_dir).toPandas()
    member_pdf = ensemble[ensemble["model_name"] == model].drop(columns="model_name")
    pd.testing.assert_frame_equal(
        index_by_key(standalone_pdf), index_by_key(member_pdf), check_exact=True
    )


def test_model_comparison_confusion_matrices_match_predictions(
    ensemble, comparison, scaled
):
    counts = ensemble.value_counts(
        ["symbol", "model_name", "target", "prediction"]
    ).sort_index()
    assert len(comparison) == 6 * ensemble["symbol"].nunique()
    for _, row in comparison.iterrows():
        matrix = counts[row["symbol"], row["model_name"]]
        assert all(
            row[f"cm_{i}_{j}"] == matrix.get((i, j), 0)
            for i in SIGNAL_CLASSES
            for j in SIGNAL_CLASSES
        )
        assert row["n_test"] == matrix.sum()
        assert row["n_train"] + row["n_test"] == len(scaled.loc[row["symbol"]])


def test_best_base_model_scores_every_row(comparison, best_signals, scaled):
    accuracy = comparison.pivot(index="symbol", columns="model_name", values="accuracy")
    best_models = accuracy[list(BASE_MODELS)].idxmax(axis=1)
    pd.testing.assert_series_equal(best_signals["is_test"], scaled["is_test"])
    assert list(best_signals["model_name"]) == list(
        best_models[scaled.index.get_level_values("symbol")]
    )


def test_best_model_backtest_matches_reference_simulation(spark, odd_dir, best_signals):
    summary_df = models.best_model_backtest(spark, odd_dir).select(
        "symbol", "final_value"
    )
    expected = {
        symbol: final_value(group["close_price"], group["prediction"])
        for symbol, group in best_signals.groupby("symbol")
    }
    assert dict(summary_df.collect()) == pytest.approx(expected)


def test_out_of_time_backtest_trades_only_in_test_period(spark, odd_dir):
    result = index_by_key(models.out_of_time_backtest(spark, odd_dir).toPandas())
    split_pdf = index_by_key(
        run_sql(training_data_sql.CHRONOLOGICAL_SPLIT, odd_dir).to_pandas()
    )
    assert result.index.equals(
        split_pdf[split_pdf["is_test"] & (split_pdf["row_no"] > 1)].index
    )
    for _, group in result.groupby("symbol"):
        expected = final_value(group["close_price"], group["prediction"])
        assert group["portfolio_value"].iloc[-1] == pytest.approx(expected)


def test_boosting_loss_curve_uses_smote_balanced_training_data(
    spark, odd_dir, ensemble, scaled
):
    class_counts = scaled[~scaled["is_test"]].groupby(["symbol", "target"]).size()
    balanced_counts = class_counts.groupby("symbol").transform("max")
    balanced_pdf = training_data.smote_balance(spark, odd_dir).toPandas()
    assert balanced_pdf.groupby(["symbol", "target"]).size().equals(balanced_counts)

    final_round_pdf = (
        models.boosting_loss_curve(spark, odd_dir).where("round_no = 100").toPandas()
    )
    final_round_pdf = final_round_pdf.set_index("symbol").sort_index()
    boosting_pdf = ensemble[ensemble["model_name"] == "gradient_boosting"]
    losses = -np.log(
        boosting_pdf.apply(lambda row: row[PROBABILITY_COLUMNS[row["target"]]], axis=1)
    )
    assert final_round_pdf["n_train"].equals(balanced_counts.groupby("symbol").sum())
    np.testing.assert_allclose(
        final_round_pdf["test_loss"], losses.groupby(boosting_pdf["symbol"]).mean()
    )


def test_adaboost_errors_are_reproducible_from_reference_features(spark, odd_dir):
    stumps = models.adaboost_rounds(spark, odd_dir).orderBy("round_no").collect()
    train_pdf = (
        run_sql(training_data_sql.SPLIT_ROWS, odd_dir).to_pandas().query("not is_test")
    )
    assert {stump.symbol for stump in stumps} == set(train_pdf["symbol"])
    for symbol, group in train_pdf.groupby("symbol"):
        weight = np.ones(len(group))
        for stump in (stump for stump in stumps if stump.symbol == symbol):
            goes_left = (
                group[stump.feature] <= stump.threshold if stump.feature else True
            )
            misclassified = (
                np.where(goes_left, stump.left_class, stump.right_class)
                != group["target"].values
            )
            assert stump.error == pytest.approx(
                np.average(misclassified, weights=weight)
            )
            weight *= np.exp(stump.vote_weight * misclassified)


def test_pooled_forest_beats_random_baseline(spark, odd_dir, scaled):
    signals = index_by_key(models.pooled_forest_signals(spark, odd_dir).toPandas())
    assert signals.index.equals(scaled[scaled["is_test"]].index)
    assert compute_macro_recall(signals) >= 0.5


def test_pooled_approximate_neighbours_have_high_recall(spark, odd_dir, scaled):
    actual = models.pooled_approximate_neighbours(spark, odd_dir).toPandas()
    actual = (
        actual.sort_values([*KEY_COLUMNS, "neighbour_rank"])["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )
    vectors = scaled.drop(columns=["is_test", "target"]).to_numpy()
    is_test = scaled["is_test"]
    exact_distances = np.linalg.norm(
        vectors[is_test][:, None] - vectors[~is_test], axis=2
    )
    assert (actual <= np.sort(exact_distances, axis=1)[:, [4]] + 1e-6).mean() >= 0.9


def test_saved_best_models_score_rows_from_cutoff_and_beat_random_baseline(
    spark, odd_dir
):
    signals = index_by_key(models.score_with_saved_winners(spark, odd_dir).toPandas())
    reference_pdf = run_sql(training_data_sql.MODEL_ROWS, odd_dir).to_pandas()
    reference_pdf["earlier"] = reference_pdf["bar_date"] < FIRST_SCORED_DAY
    reference_pdf["has_model"] = (
        reference_pdf.groupby("symbol")["earlier"].transform("sum") >= 2
    )
    expected_pdf = index_by_key(reference_pdf[~reference_pdf["earlier"]])
    pd.testing.assert_series_equal(signals["has_model"], expected_pdf["has_model"])
    assert signals["model_name"].notna().equals(signals["has_model"])
    assert compute_macro_recall(signals[signals["has_model"]]) >= 0.45
