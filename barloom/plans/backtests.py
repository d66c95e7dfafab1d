"""Backtests of the trading desks' signals and of the labelling rule itself."""

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BAR_KEY
from barloom.operators import backtest, performance
from barloom.operators.features import label_bars
from barloom.plans.inputs import daily_bars, trade_signals
from barloom.sources.sizing import repartition_by_symbol

# Absolute price changes, in percent, used as buy and sell thresholds in the parameter sweep.
SWEPT_MOVES = (0.5, 1.0, 2.0, 3.0)


def trading_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position after each signal and the trade executed, if any."""
    positions = backtest.with_positions(trade_signals(spark, data_dir))
    return positions.select(*BAR_KEY, "signal_code", "position", "trading_action")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily equity curve, starting with 100 in cash."""
    return backtest.with_equity(trade_signals(spark, data_dir)).select(
        *BAR_KEY,
        "trading_action",
        "cash",
        "holdings",
        "portfolio_value",
        "strategy_return",
        "profit_loss",
        "cumulative_return",
    )


def drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's daily drawdown and running maximum drawdown."""
    curve = backtest.with_drawdowns(
        backtest.with_equity(trade_signals(spark, data_dir))
    )
    return curve.select(
        *BAR_KEY, "portfolio_value", "running_peak", "drawdown", "max_drawdown"
    )


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's final value, total return, Sharpe ratio and maximum drawdown."""
    return backtest.summarize_backtest(trade_signals(spark, data_dir))


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List round-trip trades with their entry and exit prices, holding period and return."""
    return performance.build_round_trips(trade_signals(spark, data_dir))


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's portfolio performance by month, quarter and year."""
    return performance.performance_by_period(trade_signals(spark, data_dir))


def strategy_versus_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's strategy with a buy-and-hold benchmark."""
    return performance.compare_with_buy_and_hold(trade_signals(spark, data_dir))


def top_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten symbols by backtested Sharpe ratio."""
    return performance.rank_strategies(backtest_summary(spark, data_dir))


def combined_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all symbols' portfolios into one daily equity curve."""
    return performance.combine_portfolios(trade_signals(spark, data_dir))


def label_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol return and risk of buying after a 1% fall and selling after a 1% rise."""
    return backtest.summarize_backtest(
        label_bars(daily_bars(spark, data_dir)), signal="target"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the labelling rule for 16 pairs of buy and sell thresholds."""
    labelled = label_bars(repartition_by_symbol(daily_bars(spark, data_dir)))
    return backtest.sweep_thresholds(
        labelled, [-move for move in SWEPT_MOVES], SWEPT_MOVES
    )
