"""Indicators and a backtest over one-second bars, which may be heavily skewed by symbol."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.intraday import backtest_by_day
from barloom.operators.long_series import (
    add_segmented_smoothed_indicators,
    add_segmented_window_indicators,
)
from barloom.plans.inputs import intraday_bars


def intraday_window_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling-window indicators for every bar, without resetting between days."""
    return add_segmented_window_indicators(intraday_bars(spark, data_dir)).select(
        "symbol",
        "bar_time",
        "sma_20",
        "sma_50",
        "highest_price_period",
        "lowest_price_period",
        "bb_upper",
        "bb_lower",
        "stoch_k",
        "volume_ratio",
    )


def intraday_smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD, RSI and ATR for every bar, without resetting between days."""
    return add_segmented_smoothed_indicators(intraday_bars(spark, data_dir)).select(
        "symbol", "bar_time", "ema_12", "ema_26", "macd", "macd_signal", "rsi", "atr"
    )


def intraday_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying 0.1% dips and selling 0.1% rises, returning end-of-day portfolio state."""
    return backtest_by_day(intraday_bars(spark, data_dir))
