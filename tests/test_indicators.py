"""Test indicators and labels against hand-calculated values and check their invariants."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barloom.columns import FEATURES
from barloom.functions import formulas
from barloom.functions.signals import class_label, rule_signal
from barloom.operators.features import build_design_matrix, build_feature_table
from barloom.operators.indicators import (
    IndicatorPeriods,
    add_indicators,
    add_smoothed_indicators,
)
from barloom.sources.tables import DAILY_BARS
from barloom.sources.workspace import materialize
from tests.comparing import assert_same_rows
from tests.made_up import LATE_TIMESTAMP, make_bar, bars, day, make_df, walk

# Expected values for rows 50 and 60 of ``build_example_bars``, computed with exact fractions.
EXPECTED_VALUES = {
    "sma_20": (115.325, 117.425),
    "sma_50": (111.515, 113.835),
    "ema_12": (116.638752, 118.503871),
    "ema_26": (114.733220, 116.866949),
    "macd": (1.905531, 1.636921),
    "macd_signal": (1.628071, 1.662810),
    "rsi": (55.312301, 50.192207),
    "stoch_k": (86.792453, 33.333333),
    "stoch_d": (59.748428, 62.745098),
    "stddev": (3.676114, 3.676114),
    "bb_upper": (122.491066, 124.591066),
    "bb_width": (12.427602, 12.205350),
    "bb_percent": (0.930850, 0.470346),
    "ichimoku_tenkan": (116.625, 119.125),
    "ichimoku_kijun": (115.0, 117.75),
    "ichimoku_senkou_b": (112.5, 113.625),
    "atr": (6.240999, 6.164198),
    "volume_ratio": (0.842912, 1.085271),
    "daily_change_percent": (6.783370, -3.917526),
}
FIRST_NON_NULL_ROW = {
    1: "price_range typical_price high_low_ratio close_open_ratio ichimoku_senkou_b atr target",
    2: "daily_return daily_change_percent",
    9: "ichimoku_tenkan",
    12: "ema_12",
    14: "rsi stoch_k",
    16: "stoch_d",
    20: "highest_price_period lowest_price_period sma_20 stddev volume_ratio bb_lower bb_percent",
    26: "ema_26 macd ichimoku_kijun ichimoku_senkou_a",
    34: "macd_signal macd_histogram",
    50: "sma_50",
}


def build_example_bars() -> list[tuple]:
    rows = []
    for i in range(1, 61):
        close = 100 + 7 * i % 11 + i / 4
        open_price = close + (i % 3 - 1) / 2
        high = max(open_price, close) + 1
        low = min(open_price, close) - 1
        rows.append(
            (
                "WORKED",
                day(i),
                open_price,
                high,
                low,
                close,
                1000 + 100 * (i % 7),
                LATE_TIMESTAMP,
            )
        )
    return rows


@pytest.fixture(scope="module")
def features(spark):
    flat_bars = [make_bar("FLAT", day(i), 0.1) for i in range(60)]
    rows = build_example_bars() + flat_bars + bars("SHORT", walk(49, 1))
    return materialize(build_feature_table(make_df(spark, DAILY_BARS, rows[::-1])))


def get_symbol_features(features, symbol) -> pd.DataFrame:
    return features.where(col("symbol") == symbol).orderBy("bar_date").toPandas()


def test_indicators_match_hand_calculated_values(features):
    example_pdf = get_symbol_features(features, "WORKED")
    for name, expected in EXPECTED_VALUES.items():
        assert tuple(example_pdf[name].iloc[[49, 59]]) == pytest.approx(
            expected, abs=1e-6
        ), name


def test_indicators_are_populated_only_after_warm_up(features):
    example_pdf = get_symbol_features(features, "WORKED")
    for first_row, names in FIRST_NON_NULL_ROW.items():
        for name in names.split():
            assert list(example_pdf[name].notna()) == [
                row >= first_row for row in range(1, 61)
            ], name
    assert list(example_pdf["atr"] > 0) == [row >= 14 for row in range(1, 61)]


def test_flat_prices(features):
    last_row = get_symbol_features(features, "FLAT").iloc[-1]
    assert (last_row["rsi"], last_row["stddev"], last_row["bb_width"]) == (100, 0, 0)
    assert last_row[["stoch_k", "stoch_d", "bb_percent"]].isna().all()


def test_design_matrix_excludes_warm_up_rows_and_flat_prices(features):
    design_pdf = build_design_matrix(features).toPandas()
    assert len(FEATURES) == 24
    assert set(design_pdf["symbol"]) == {"WORKED"}
    assert sorted(design_pdf["bar_date"]) == [day(i) for i in range(50, 61)]


def test_features_do_not_depend_on_future_bars_or_other_symbols(spark, features):
    subset_df = build_feature_table(
        make_df(spark, DAILY_BARS, build_example_bars()[:55])
    )
    assert_same_rows(
        subset_df, features.where(f"symbol = 'WORKED' AND bar_date <= '{day(55)}'")
    )


def test_custom_indicator_periods(spark):
    close = pd.Series(walk(40, 2))
    bars_df = make_df(spark, DAILY_BARS, bars("A", close))
    result = get_symbol_features(
        add_indicators(
            add_smoothed_indicators(
                bars_df, periods=IndicatorPeriods(fast=3, slow=5, signal=2)
            ),
            formulas.bollinger(length=5, deviations=1.5),
        ),
        "A",
    )
    fast, slow = (close.ewm(span=n, min_periods=n, adjust=False).mean() for n in (3, 5))
    signal = (fast - slow).ewm(span=2, min_periods=2, adjust=False).mean()
    upper = close.rolling(5).mean() + 1.5 * close.rolling(5).std(ddof=0)
    np.testing.assert_allclose(result["ema_3"], fast)
    np.testing.assert_allclose(result["macd_signal"], signal)
    np.testing.assert_allclose(result["bb_upper"], upper)
    assert not [name for name in result.columns if name.startswith("_")]


def test_rule_signal_uses_strict_thresholds_and_sells_on_price_rise(spark):
    changes_df = make_df(
        spark, "change double", [(None,), (1.0,), (-1.0,), (1.01,), (-1.01,), (0.0,)]
    )
    labels = changes_df.select(class_label(rule_signal(col("change")))).collect()
    assert [row[0] for row in labels] == ["Hold", "Hold", "Hold", "Sell", "Buy", "Hold"]
