"""Daily backtest reports: by trade, by period, against buy-and-hold, and across all symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from barloom.functions.series import DAILY, Series
from barloom.operators.backtest import (
    INITIAL_CAPITAL,
    drawdown,
    is_trade,
    summarize_backtest,
    with_equity,
    with_positions,
)
from barloom.operators.ranking import top_n_rows

PERIOD_TYPES = ("month", "quarter", "year")


def build_round_trips(signals: DataFrame) -> DataFrame:
    """Return one row per Buy, paired with its Sell. Open trades are valued at the last close."""
    current_bar = struct("bar_date", "close_price", "row_no")
    trades = (
        with_positions(signals.withColumn("row_no", DAILY.row_no()))
        .withColumn("final_row", last(current_bar).over(DAILY.whole))
        .filter(is_trade())
        .withColumn("sale", lead(current_bar).over(DAILY.window))
        .filter(col("trading_action") == "Buy")
    )
    exit_bar = coalesce("sale", "final_row")
    return trades.select(
        "symbol",
        DAILY.row_no().alias("trade_no"),
        col("bar_date").alias("entry_date"),
        col("close_price").alias("entry_price"),
        exit_bar["bar_date"].alias("exit_date"),
        exit_bar["close_price"].alias("exit_price"),
        col("sale").isNull().alias("is_open"),
        (exit_bar["row_no"] - col("row_no")).alias("bars_held"),
        (exit_bar["close_price"] / col("close_price") - 1).alias("trade_return"),
    )


def performance_by_period(
    signals: DataFrame, capital: float = INITIAL_CAPITAL
) -> DataFrame:
    """Compute each symbol's monthly performance and roll it up to quarters and years."""
    periods = array(
        *(
            struct(
                lit(unit).alias("period_type"),
                trunc("month", unit).alias("period_start"),
            )
            for unit in PERIOD_TYPES
        )
    )
    start = col("start_value")
    end = col("end_value")
    previous_end = Series(("symbol", "period_type"), "period_start").previous(
        end, capital
    )
    keys = ("symbol", "period_type", "period_start")
    return (
        with_equity(signals, capital=capital)
        .groupBy("symbol", trunc("bar_date", "month").alias("month"))
        .agg(
            count("*").alias("n_bars"),
            count_if(is_trade()).alias("n_trades"),
            max_by("portfolio_value", "bar_date").alias("end_value"),
        )
        .select("*", inline(periods))
        .groupBy(*keys)
        .agg(
            F.sum("n_bars").alias("n_bars"),
            F.sum("n_trades").alias("n_trades"),
            max_by(end, "month").alias("end_value"),
        )
        .select(*keys, "n_bars", "n_trades", previous_end.alias("start_value"), end)
        .withColumns({"profit_loss": end - start, "period_return": end / start - 1})
    )


def compare_with_buy_and_hold(signals: DataFrame) -> DataFrame:
    """Compare the strategy's return and drawdown with a buy-and-hold benchmark, per symbol."""
    hold_growth = max_by("close_price", "bar_date") / min_by("close_price", "bar_date")
    benchmark_aggs = [
        (hold_growth - 1).alias("hold_return"),
        F.max("hold_drawdown").alias("hold_max_drawdown"),
        avg("position").alias("time_invested"),
    ]
    with_drawdown = signals.withColumn("hold_drawdown", drawdown("close_price"))
    return summarize_backtest(with_drawdown, also=benchmark_aggs).select(
        "symbol",
        "total_return",
        "max_drawdown",
        "hold_return",
        "hold_max_drawdown",
        (col("total_return") - col("hold_return")).alias("excess_return"),
        "time_invested",
    )


def rank_strategies(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` traded symbols by Sharpe ratio.

    The sort key is rounded so that floating-point noise does not affect the ranking.
    """
    traded = summary.filter(col("n_trades") > 0).select(
        "symbol", "n_trades", "total_return", "sharpe_ratio", "max_drawdown"
    )
    return top_n_rows(traded, n, "place", F.round("sharpe_ratio", 6).desc(), "symbol")


def combine_portfolios(
    signals: DataFrame, capital: float = INITIAL_CAPITAL
) -> DataFrame:
    """Sum all symbols' portfolios by date, forward-filling each across its gaps.

    A portfolio is repeated for each calendar day until its next signal. After its last signal it
    is included in a running total, which has one row per day regardless of the number of symbols.
    Nothing is subtracted, so an outlier close leaves no rounding error in later totals.
    """
    prior_days = Series(keys=()).earlier
    is_last = col("next_date").isNull()
    is_signal_date = col("day") == col("bar_date")
    fill_end = coalesce(date_sub("next_date", 1), "bar_date")
    metrics = {
        "n_symbols": lit(1),
        "n_invested": col("position"),
        "total_value": col("portfolio_value"),
    }
    totals = {
        name: col(name) + zeroifnull(F.sum(f"last_{name}").over(prior_days))
        for name in metrics
    }
    return (
        with_equity(signals, capital=capital)
        .withColumn("next_date", lead("bar_date").over(DAILY.window))
        .withColumn("offset", explode(sequence(lit(0), datediff(fill_end, "bar_date"))))
        .withColumn("day", date_add("bar_date", "offset"))
        .groupBy("day")
        .agg(
            bool_or(is_signal_date).alias("has_signal"),
            count_if(is_signal_date & is_trade()).alias("n_trades"),
            *(F.sum(expr).alias(name) for name, expr in metrics.items()),
            *(
                F.sum(when(is_last, metrics[name])).alias(f"last_{name}")
                for name in metrics
            ),
        )
        .filter("has_signal")
        .withColumnRenamed("day", "bar_date")
        .withColumns(totals)
        .select("bar_date", "n_symbols", "n_invested", "n_trades", "total_value")
        .withColumn(
            "total_return", col("total_value") / (capital * col("n_symbols")) - 1
        )
    )
