"""Backtests of a long-only strategy that is either fully invested or fully in cash.

Trades fill at the signal bar's close, in fractional units and without fees. The position therefore
follows the last Buy or Sell and the portfolio value is a cumulative product, so window functions
replace a trade ledger. The input has one row per series and date, with a positive ``close_price``
and a signal class code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    last,
    lit,
    max_by,
    product,
    raise_error,
    stddev_pop,
    try_divide,
    when,
)

from barloom.columns import BUY, SELL
from barloom.functions.numbers import is_valid_price
from barloom.functions.series import DAILY, Series
from barloom.functions.signals import rule_signal

INITIAL_CAPITAL = 100.0
TRADING_DAYS_PER_YEAR = 252
# Added to the standard deviation of returns, so a strategy that never trades has Sharpe ratio 0.
MIN_STDDEV = 1e-10
# Schema of the state needed to resume a backtest from a signal, besides that signal's close.
PORTFOLIO_STATE = {
    "position": "int",
    "n_trades": "bigint",
    "portfolio_value": "double",
    "running_peak": "double",
    "max_drawdown": "double",
}


def target_position(signal: Column) -> Column:
    """Return 1 for a Buy, 0 for a Sell, and null to keep the current position."""
    return when(signal == BUY, 1).when(signal == SELL, 0)


def is_trade() -> Column:
    """Return true for rows where the position changes."""
    return col("trading_action") != "Hold"


def with_positions(
    signals: DataFrame, series: Series = DAILY, signal: str = "signal_code"
) -> DataFrame:
    """Add the ``position`` after each row, and the ``trading_action`` that led to it."""
    return signals.withColumns(_position_columns(series, signal)).withColumn(
        "trading_action", _trading_action()
    )


def with_equity(
    signals: DataFrame,
    series: Series = DAILY,
    signal: str = "signal_code",
    capital: float | Column = INITIAL_CAPITAL,
) -> DataFrame:
    """Add the portfolio's position, cash, holdings, value, returns and profit after each row.

    Fails the job if a close is not finite and positive, since it would corrupt all later values.
    """
    value = col("portfolio_value")
    position = col("position")
    close = col("close_price")
    price_ratio = when(
        is_valid_price(close), try_divide(close, series.previous(close))
    ).otherwise(
        raise_error("A backtest needs a finite, positive close_price on every row")
    )
    growth_factor = when(col("previous_position") == 1, col("_move")).otherwise(1.0)
    return (
        signals.withColumns({"_move": price_ratio, **_position_columns(series, signal)})
        .withColumn(
            "portfolio_value", capital * product(growth_factor).over(series.so_far)
        )
        .withColumns(
            {
                "trading_action": _trading_action(),
                "cash": value * (1 - position),
                "holdings": value * position / close,
                "strategy_return": growth_factor - 1,
                "profit_loss": value - series.previous(value),
                "cumulative_return": (value / capital - 1) * 100,
            }
        )
        .drop("_move")
    )


def drawdown(value_col: str, series: Series = DAILY) -> Column:
    """Return the fractional decline of ``value_col`` from its running peak."""
    return 1 - col(value_col) / F.max(value_col).over(series.so_far)


def with_drawdowns(equity: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the portfolio's ``running_peak``, ``drawdown`` and running ``max_drawdown``."""
    return equity.withColumns(
        {
            "running_peak": F.max("portfolio_value").over(series.so_far),
            "drawdown": drawdown("portfolio_value", series),
        }
    ).withColumn("max_drawdown", F.max("drawdown").over(series.so_far))


def update_portfolio_state(
    signals: DataFrame, capital: float = INITIAL_CAPITAL
) -> DataFrame:
    """Compute the ``PORTFOLIO_STATE`` columns after each daily signal.

    If a symbol's first row already has its state populated, the backtest resumes from that state.
    """
    is_new = col("_resumed_as").isNull()
    resume_signal = when(col("position") == 1, BUY).when(col("position") == 0, SELL)
    initial_value = coalesce(first("portfolio_value").over(DAILY.so_far), lit(capital))
    trade_count = when(is_new, is_trade().cast("bigint")).otherwise(col("n_trades"))
    peak = F.max(greatest("running_peak", "portfolio_value")).over(DAILY.so_far)
    current_drawdown = 1 - col("portfolio_value") / col("running_peak")
    return (
        signals.withColumns({"_resumed_as": resume_signal, "_start": initial_value})
        .withColumn("_signal", coalesce("_resumed_as", "signal_code"))
        .transform(with_equity, DAILY, "_signal", col("_start"))
        .withColumns(
            {"n_trades": F.sum(trade_count).over(DAILY.so_far), "running_peak": peak}
        )
        .withColumn(
            "max_drawdown",
            F.max(greatest("max_drawdown", current_drawdown)).over(DAILY.so_far),
        )
        .select(signals.columns)
    )


def performance_metrics(
    series: Series = DAILY,
    capital: float = INITIAL_CAPITAL,
    window: WindowSpec | None = None,
) -> dict[str, Column]:
    """Build backtest metrics for ``with_drawdowns`` output, as aggregates or over ``window``."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    final_value = apply_window(max_by("portfolio_value", series.order))
    volatility = apply_window(stddev_pop("strategy_return")) + MIN_STDDEV
    return {
        "total_return": final_value / capital - 1,
        "sharpe_ratio": apply_window(avg("strategy_return"))
        / volatility
        * math.sqrt(TRADING_DAYS_PER_YEAR),
        "max_drawdown": apply_window(F.max("drawdown")),
        "final_value": final_value,
    }


def summarize_backtest(
    signals: DataFrame,
    series: Series = DAILY,
    signal: str = "signal_code",
    capital: float = INITIAL_CAPITAL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per series: the ``also`` aggregates, then trade, return and risk metrics."""
    metrics = performance_metrics(series, capital)
    metric_names = ("final_value", "total_return", "sharpe_ratio", "max_drawdown")
    return (
        with_drawdowns(with_equity(signals, series, signal, capital), series)
        .groupBy(*series.keys)
        .agg(
            *also,
            count("*").alias("n_bars"),
            count_if(is_trade()).alias("n_trades"),
            *(metrics[name].alias(name) for name in metric_names),
        )
    )


def sweep_thresholds(
    changes: DataFrame,
    buy_thresholds: Sequence[float],
    sell_thresholds: Sequence[float],
) -> DataFrame:
    """Backtest the labelling rule for every pair of thresholds, from ``daily_change_percent``.

    The rows are multiplied after the shuffle that computed the changes, not before it.
    """
    signal = col("signal_code")
    signal_expr = rule_signal(
        col("daily_change_percent"), col("buy_threshold"), col("sell_threshold")
    )
    signals = (
        changes.withColumn(
            "buy_threshold", explode(lit(list(map(float, buy_thresholds))))
        )
        .withColumn("sell_threshold", explode(lit(list(map(float, sell_thresholds)))))
        .withColumn("signal_code", signal_expr)
    )
    signal_counts = [
        count_if(signal == BUY).alias("n_buy_signals"),
        count_if(signal == SELL).alias("n_sell_signals"),
    ]
    return summarize_backtest(
        signals, DAILY.within("buy_threshold", "sell_threshold"), also=signal_counts
    )


def _position_columns(series: Series, signal: str) -> dict[str, Column]:
    last_target = last(target_position(col(signal)), ignorenulls=True)
    return {
        "position": coalesce(last_target.over(series.so_far), lit(0)),
        "previous_position": coalesce(last_target.over(series.earlier), lit(0)),
    }


def _trading_action() -> Column:
    position = col("position")
    previous = col("previous_position")
    return (
        when(position > previous, "Buy")
        .when(position < previous, "Sell")
        .otherwise("Hold")
    )
