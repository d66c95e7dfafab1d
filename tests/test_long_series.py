"""Test that series split across smoothing blocks, segments and days match single-pass results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from barloom.functions.series import INTRADAY, Series
from barloom.operators.backtest import is_trade, with_drawdowns, with_equity
from barloom.operators.indicators import add_smoothed_indicators
from barloom.operators.intraday import backtest_by_day, with_bar_date
from barloom.operators.long_series import (
    apply_in_segments,
    add_segmented_smoothed_indicators,
    add_segmented_window_indicators,
)
from barloom.operators.smoothing import SmoothingSpec, underflow_horizon, smooth
from barloom.sources.tables import INTRADAY_BARS
from tests.comparing import assert_same_rows
from tests.made_up import bars, make_df, make_bar_times, walk


def compute_reference_ema(
    values: pd.Series, alpha: float, min_periods: int = 0
) -> pd.Series:
    return values.ewm(alpha=alpha, min_periods=min_periods, adjust=False).mean()


def test_smoothing_matches_recursive_ema_across_blocks(spark):
    values = pd.Series(walk(9000, 1, step=0.05))
    rows = [("A", n + 1, x) for n, x in values.items()]
    df = make_df(spark, "symbol string, n int, x double", rows)
    alphas = {"quick": 0.6, "usual": 2 / 13, "slow": 0.05}
    specs = {name: SmoothingSpec(col("x"), alpha) for name, alpha in alphas.items()}
    result = smooth(df, Series(order="n"), col("n"), specs).orderBy("n").toPandas()
    for name, alpha in alphas.items():
        np.testing.assert_allclose(
            result[name], compute_reference_ema(values, alpha), rtol=1e-13
        )


@pytest.mark.parametrize("alpha", [0.2, 2 / 27, 1 / 14])
def test_weights_underflow_to_zero_at_horizon(alpha):
    assert (1 - alpha) ** underflow_horizon(alpha) == 0.0


@pytest.mark.parametrize("alpha", [0, 1, -0.1])
def test_rejects_invalid_alpha(spark, alpha):
    with pytest.raises(ValueError, match="alpha"):
        SmoothingSpec(lit(1), alpha)


def test_segmented_recursive_indicators_match_reference_with_long_flat_period(spark):
    initial_prices = walk(9000, 2, step=0.001)
    close = pd.Series(
        initial_prices + initial_prices[-1:] * 8000 + walk(9000, 3, step=0.001)
    )
    bars_df = make_df(
        spark, INTRADAY_BARS, bars("A", close, make_bar_times([5, 12000, 0, 1, 13994]))
    )
    result = (
        add_segmented_smoothed_indicators(bars_df, segment_rows=4000)
        .orderBy("bar_time")
        .toPandas()
    )

    macd = compute_reference_ema(close, 2 / 13) - compute_reference_ema(
        close, 2 / 27, 26
    )
    delta = close.diff().fillna(0)
    gain, loss = (
        compute_reference_ema(change.clip(lower=0), 1 / 14, 14)
        for change in (delta, -delta)
    )
    true_ranges = result["true_range"].copy()
    true_ranges[13], true_ranges[:13] = true_ranges[:14].mean(), np.nan
    assert len(result) == len(close)
    np.testing.assert_allclose(
        result["ema_26"], compute_reference_ema(close, 2 / 27, 26), rtol=1e-13
    )
    np.testing.assert_allclose(
        result["macd_signal"], compute_reference_ema(macd, 0.2, 9), atol=1e-11
    )
    np.testing.assert_allclose(result["rsi"], 100 * gain / (gain + loss), atol=1e-9)
    np.testing.assert_allclose(
        result["atr"], compute_reference_ema(true_ranges, 1 / 14).fillna(0), rtol=1e-12
    )


@pytest.fixture(scope="module")
def ragged(spark):
    times = make_bar_times([1, 2, 300, 1, 1, 0, 7, 64, 3, 221])
    rows = bars("HOT", walk(600, 4, step=0.001), times) + bars(
        "B", walk(60, 5, step=0.001), times
    )
    return make_df(spark, INTRADAY_BARS, rows)


@pytest.mark.parametrize("segment_rows", [7, 64])
def test_segment_size_does_not_change_window_indicators(ragged, segment_rows):
    expected_df = add_segmented_window_indicators(ragged, segment_rows=10**6)
    assert_same_rows(add_segmented_window_indicators(ragged, segment_rows), expected_df)


def test_window_partition_size_is_bounded_by_segment_plus_look_back(ragged):
    def add_partition_size(segments_df, series):
        return segments_df.withColumn("held", count("*").over(series.whole))

    sizes_df = apply_in_segments(
        ragged, add_partition_size, look_back=10, segment_rows=50
    )
    assert sizes_df.agg(count("*"), F.max("held")).first() == (660, 60)


@pytest.mark.parametrize("threshold", [0.1, 0.38])
def test_backtest_by_day_matches_single_pass_backtest(ragged, threshold):
    previous_open = INTRADAY.previous("open_price")
    change = (col("open_price") - previous_open) / previous_open * 100
    signal = when(change > threshold, 1).when(change < -threshold, 2)
    equity_df = with_equity(ragged.withColumn("signal_code", signal), INTRADAY)
    drawdowns_df = with_drawdowns(equity_df, INTRADAY)
    expected_df = (
        with_bar_date(drawdowns_df)
        .groupBy("symbol", "bar_date")
        .agg(
            count("*").alias("n_bars"),
            count_if(is_trade()).alias("n_trades"),
            (max_by("position", "bar_time") == 1).alias("invested"),
            max_by("portfolio_value", "bar_time").alias("portfolio_value"),
            F.max("max_drawdown").alias("max_drawdown"),
        )
    )
    assert_same_rows(backtest_by_day(ragged, -threshold, threshold), expected_df)


def test_rsi_stays_constant_for_flat_prices_across_segments(spark):
    prices = walk(300, 6, step=0.001)
    bars_df = make_df(
        spark,
        INTRADAY_BARS,
        bars("A", prices + prices[-1:] * 50_000, make_bar_times([50_300])),
    )
    result_df = add_segmented_smoothed_indicators(bars_df, segment_rows=4000).select(
        "bar_time", "rsi"
    )
    rsi = result_df.toArrow().sort_by("bar_time")
    delta = pd.Series(prices).diff().fillna(0)
    gain, loss = (
        compute_reference_ema(change.clip(lower=0), 1 / 14).iloc[-1]
        for change in (delta, -delta)
    )
    np.testing.assert_allclose(rsi["rsi"][299:], 100 * gain / (gain + loss), rtol=1e-12)


def test_segment_size_does_not_change_recursive_indicators(ragged):
    expected_df = add_smoothed_indicators(ragged, INTRADAY)
    assert_same_rows(
        add_segmented_smoothed_indicators(ragged, segment_rows=150), expected_df
    )
