"""Compare query output on small synthetic datasets with hand-calculated results."""

import math
from datetime import date

import numpy as np
import pytest

from barloom.columns import BASE_MODELS, BUY, FEATURES, HOLD, SELL
from barloom.plans.catalogue import QUERIES
from barloom.plans.inputs import AS_OF
from barloom.sources import tables
from tests.made_up import (
    LATE_TIMESTAMP,
    NAN,
    make_bar,
    bars,
    day,
    default_fetch_time,
    walk,
    write_rows,
)

ONE_HOT_PROBABILITIES = {
    HOLD: [1.0, 0.0, 0.0],
    SELL: [0.0, 1.0, 0.0],
    BUY: [0.0, 0.0, 1.0],
}


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run queries by name."""

    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            write_rows(tmp_path, getattr(tables, name.upper()), rows)
        return lambda query_name: QUERIES[query_name](spark, str(tmp_path))

    return write_tables


def assert_rows(df, *expected):
    rows = df.orderBy(df.columns).collect()
    assert [tuple(row) for row in rows] == [pytest.approx(row) for row in expected]


def signals(symbol, *daily_signals):
    return [
        (symbol, day(offset), close, signal, LATE_TIMESTAMP)
        for offset, close, signal in daily_signals
    ]


def score(symbol, day_offset, model, prediction, held_out=True):
    probabilities = (
        ONE_HOT_PROBABILITIES[prediction]
        if prediction in (HOLD, SELL, BUY)
        else prediction
    )
    return (symbol, day(day_offset), model, probabilities, held_out, LATE_TIMESTAMP)


def test_price_history_and_bar_metrics(given):
    rising_bars = [
        ("A", day(i), 10 + i, 14 + i, 8 + i, 11 + i, 5, LATE_TIMESTAMP)
        for i in range(21)
    ]
    excluded_bars = [
        make_bar("A", date(2020, 6, 30), 999),
        make_bar("A", AS_OF, 1),
        make_bar("B", day(0), 1),
    ]
    run = given(daily_bars=rising_bars + excluded_bars, watchlist=[("A", "T")])

    history = run("load_price_history").orderBy("bar_date").collect()
    assert len(history) == 21
    metrics = [row[7:] for row in history[18:]]
    assert metrics == [(None, None, 6, 29), (33, 8, 6, 30), (34, 9, 6, 31)]
    shape_metrics_df = run("price_shape_metrics").where(
        f"symbol = 'A' AND bar_date = '{day(0)}'"
    )
    assert_rows(shape_metrics_df, ("A", day(0), 6, 11, 1.75, 1.1))
    assert_rows(
        run("rolling_high_low").dropna(),
        ("A", day(18), 999, 8),
        ("A", day(19), 33, 8),
        ("A", day(20), 34, 9),
        ("A", AS_OF, 34, 1),
    )


def test_bar_quality_audit_coverage_and_counts(given):
    dirty_bars = [
        *[make_bar("A", day(0), 5)] * 2,
        make_bar("A", day(1), 5),
        make_bar("A", day(1), NAN, LATE_TIMESTAMP),
        ("A", day(7), 5, 6, 4, 7, 10, LATE_TIMESTAMP),
        ("A", day(9), 5, 6, 4, 5, 0, LATE_TIMESTAMP),
    ]
    clean_bars = [*bars("FULL", walk(50, 1)), make_bar("STRAY", day(2), 1)]
    run = given(
        daily_bars=dirty_bars + clean_bars,
        watchlist=[("A", "T"), ("FULL", "T"), ("NONE", "T")],
    )

    audit_df = run("bar_quality_audit").where("symbol = 'A'")
    assert_rows(audit_df, ("A", 6, 2, 1, 3, 1, 1, day(0), day(9), 7))
    assert_rows(
        run("watchlist_coverage"),
        ("A", 3, day(0), day(9), "short"),
        ("FULL", 50, day(0), day(49), "ready"),
        ("NONE", 0, None, None, "missing"),
        ("STRAY", 1, day(2), day(2), "unlisted"),
    )
    counts_df = run("bar_counts").where("is_total OR symbol = 'A'")
    assert_rows(
        counts_df, (None, True, 54, day(0), day(49)), ("A", False, 3, day(0), day(9))
    )


def test_two_for_one_stock_split_triggers_no_signal(given):
    quotes = [
        ("T", day(0), 100, 104, 98, 100, 50, 7, LATE_TIMESTAMP),
        ("T", day(1), 50, 51, 49, 50, 50, 14, LATE_TIMESTAMP),
    ]
    run = given(raw_quotes=quotes, watchlist=[("A", "T")])
    assert_rows(
        run("adjust_prices"),
        ("T", day(0), 0.5, 50, 52, 49, 50, 7),
        ("T", day(1), 1, 50, 51, 49, 50, 14),
    )
    changes_df = run("adjusted_quote_indicators").select(
        "daily_change_percent", "target_label"
    )
    assert_rows(changes_df, (None, "Hold"), (0, "Hold"))


def test_price_file_audit_and_chart_series(given):
    # Intentionally malformed: one line has an invalid date and another has no close.
    csv_text = "Timestamp,Adj Close,Open\n2024-12-02,2,1\nnever,9,9\n2024-12-01,1,\n2024-12-03,,4\n"
    run = given(
        price_files=[(1, "a.csv", "A", LATE_TIMESTAMP, csv_text + "2024-12-02,3,5")]
    )
    expected_audit = (1, "A", "timestamp", "adj close", 5, 1, 1, 3, 1, day(0), day(1))
    assert_rows(run("price_file_audit"), expected_audit)
    closes_df = run("close_chart_series").drop("file_id", "symbol")
    assert_rows(closes_df, (1, day(0), 1), (2, day(1), 2), (3, day(1), 3))
    opens_df = run("ohlcv_chart_series").select("line_no", "field", "value")
    assert_rows(
        opens_df, (2, "Open", 1), (4, "Open", None), (5, "Open", 4), (6, "Open", 5)
    )


def test_class_balance_and_feature_scaling(given):
    # After the warm-up period, the open rises five times, falls twice and is flat three times.
    opens = [100] * 49 + [102, 104, 106, 108, 110, 107, 104, 104, 104, 104]
    closes = walk(59, 1)
    rows = [
        ("A", day(i), opens[i], 130, 70, closes[i], 5, LATE_TIMESTAMP)
        for i in range(59)
    ]
    run = given(daily_bars=rows)
    assert_rows(
        run("class_balance").drop("symbol"),
        (0, "Hold", 3, 0.3, 2),
        (1, "Sell", 5, 0.5, 0),
        (2, "Buy", 2, 0.2, 3),
    )

    training = run("scaled_features").where("NOT is_test").toPandas()
    np.testing.assert_allclose(training[list(FEATURES)].mean(), 0, atol=1e-9)
    assert set(training[list(FEATURES)].std(ddof=0).round(9)) == {0, 1}
    ratios = [
        closes[i] / opens[i] for i in range(59) if day(i) in set(training["bar_date"])
    ]
    assert_rows(
        run("scaler_statistics").where(
            "feature IN ('close_open_ratio', 'high_low_ratio')"
        ),
        ("A", "close_open_ratio", 8, np.mean(ratios), np.std(ratios)),
        ("A", "high_low_ratio", 8, 13 / 7, 1),
    )


def test_soft_vote_requires_latest_scores_from_all_five_models(given):
    predictions = ([0.5, 0.4, 0.1], [0.5, 0.4, 0.1], [0.5, 0.4, 0.1], SELL, BUY)
    scores = [
        score("A", 0, model, prediction, model != "knn")
        for model, prediction in zip(BASE_MODELS, predictions)
    ]
    scores += [
        (
            "A",
            day(0),
            "knn",
            ONE_HOT_PROBABILITIES[HOLD],
            True,
            default_fetch_time(day(0)),
        ),
        score("A", 1, "knn", BUY),
    ]
    assert_rows(
        given(model_scores=scores)("soft_vote"),
        ("A", day(0), 0.3, 0.44, 0.26, SELL, False),
    )


def test_evaluation_metrics_and_backtests_for_two_models(given):
    # Labelled Hold, Buy, Sell and Sell; the last day is in January.
    prices = {28: 100, 29: 80, 30: 100, 31: 120}
    predictions = {"knn": (HOLD, BUY, SELL, HOLD), "adaboost": (BUY, HOLD, HOLD, SELL)}
    run = given(
        daily_bars=[
            *(make_bar("A", day(i), price) for i, price in prices.items()),
            make_bar("B", day(0), 1),
        ],
        model_scores=[
            *(
                score("A", i, model, signal)
                for model in predictions
                for i, signal in zip(prices, predictions[model])
            ),
            score("A", 5, "knn", BUY),
            score("B", 0, "knn", SELL),
            score("B", 0, "adaboost", HOLD),
        ],
    )
    assert_rows(
        run("logged_predictions").where(f"symbol = 'A' AND bar_date <= '{day(28)}'"),
        ("A", day(28), "adaboost", BUY, True, HOLD, 100),
        ("A", day(28), "knn", HOLD, True, HOLD, 100),
    )
    assert_rows(
        run("model_leaderboard"),
        ("adaboost", 2, 5, 2 / 5, (1 / 4 + 1) / 2, (1 / 3 + 1) / 2, 1),
        ("knn", 2, 5, 3 / 5, 3 / 8, 3 / 8, 1),
    )
    assert_rows(
        run("monthly_signal_accuracy"),
        ("A", day(0), "knn", 3, 1, 1, 3, 1),
        ("A", day(31), "knn", 1, 0, 0, 0, 0),
        ("B", day(0), "adaboost", 1, 0, 0, 1, 1),
    )
    assert_rows(
        run("backtest_by_model").where("symbol = 'A'").drop("symbol", "sharpe_ratio"),
        ("adaboost", 4, 2, 120, 0.2, 0.2, False),
        ("knn", 4, 2, 125, 0.25, 0, True),
    )


def test_scorecard_pivots_metrics_by_model(given):
    # Labelled Hold, Buy, Sell and Sell.
    run = given(
        daily_bars=[
            make_bar("A", day(i), price) for i, price in enumerate((100, 80, 100, 120))
        ],
        model_scores=[
            *(
                score("A", i, "knn", signal)
                for i, signal in enumerate((HOLD, BUY, SELL, HOLD))
            ),
            score("A", 1, "adaboost", SELL),
        ],
    )
    expected = {
        "knn_accuracy": 3 / 4,
        "knn_precision": (1 / 2 + 1 + 2) / 4,
        "knn_f1": (2 / 3 + 1 + 2 * 2 / 3) / 4,
        "knn_cm_1_0": 1,
        "knn_cm_0_1": 0,
        "adaboost_accuracy": 0,
        "adaboost_cm_2_1": 1,
        "random_forest_accuracy": None,
    }
    assert_rows(run("model_scorecard").select(*expected), tuple(expected.values()))


def test_roc_curve_with_tied_scores(given):
    # Labelled Hold, Sell, Hold and Sell. Three of the four Sell/Hold pairs rank correctly; one ties.
    samples = [(100, 0.1), (110, 0.9), (110, 0.5), (120, 0.5 + 1e-12)]
    run = given(
        daily_bars=[
            make_bar("A", day(i), price) for i, (price, _) in enumerate(samples)
        ],
        model_scores=[
            score("A", i, "knn", [0.0, p_sell, 0.0])
            for i, (_, p_sell) in enumerate(samples)
        ],
    )
    assert_rows(
        run("model_roc_curves").where("class_code > 0").drop("model_name"),
        (SELL, 1, 0.9, 1, 0, 0.5, 0, 0.875),
        (SELL, 2, 0.5, 2, 1, 1, 0.5, 0.875),
        (SELL, 3, 0.1, 2, 2, 1, 1, 0.875),
        (BUY, 1, 0, 0, 4, None, 1, None),
    )


def test_period_performance_buy_and_hold_and_top_strategies(given):
    profitable_signals = signals(
        "GOOD", (29, 10, BUY), (30, 12, HOLD), (31, 15, SELL), (32, 6, HOLD)
    )
    other_signals = [
        *signals("BAD", (0, 10, BUY), (1, 9, HOLD)),
        *signals("IDLE", (0, 10, HOLD)),
    ]
    run = given(trade_signals=profitable_signals + other_signals)
    assert_rows(
        run("period_performance").where("symbol = 'GOOD' AND period_type = 'quarter'"),
        ("GOOD", "quarter", date(2024, 10, 1), 2, 1, 100, 120, 20, 0.2),
        ("GOOD", "quarter", date(2025, 1, 1), 2, 1, 120, 150, 30, 0.25),
    )
    comparison_df = run("strategy_versus_holding").where("symbol = 'GOOD'")
    assert_rows(comparison_df, ("GOOD", 0.5, 0, -0.4, 0.6, 0.9, 0.5))
    returns = np.array([0, 0.2, 0.25, 0])
    assert_rows(
        run("top_strategies"),
        (1, "GOOD", 2, 0.5, returns.mean() / returns.std() * math.sqrt(252), 0),
        (2, "BAD", 1, -0.1, -math.sqrt(252), 0.1),
    )


def test_outlier_close_leaves_no_rounding_error_in_combined_portfolio(given):
    outlier_signals = signals("A", (0, 10, BUY), (1, 1e17, HOLD), (4, 11, SELL))
    run = given(
        trade_signals=[
            *outlier_signals,
            *signals("B", (0, 5, BUY)),
            *signals("C", (2, 1, HOLD)),
        ]
    )
    assert_rows(
        run("combined_portfolio").drop("total_return"),
        (day(0), 2, 2, 2, 200),
        (day(1), 2, 2, 0, 1e18),
        (day(2), 3, 2, 0, 1e18),
        (day(4), 3, 1, 1, 310),
    )


def test_wider_thresholds_ignore_smaller_price_moves(given):
    # The open falls by 2.5%, and then rises by 1.5% and by 10%.
    opens = [200, 195, 198, 217.8]
    run = given(
        daily_bars=[make_bar("A", day(i), price) for i, price in enumerate(opens)]
    )
    sweep_df = run("threshold_sweep").where(
        "buy_threshold <= -2 AND sell_threshold IN (1, 2)"
    )
    assert_rows(
        sweep_df.select(sweep_df.columns[1:8]),
        (-3, 1, 0, 2, 4, 0, 100),
        (-3, 2, 0, 1, 4, 0, 100),
        (-2, 1, 1, 2, 4, 2, 100 * 198 / 195),
        (-2, 2, 1, 1, 4, 2, 100 * 217.8 / 195),
    )
