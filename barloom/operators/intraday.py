"""Daily results from intraday bars, which are partitioned by symbol and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from barloom.columns import BAR_KEY, BUY, SELL
from barloom.functions.series import DAILY, INTRADAY
from barloom.functions.signals import percent_change, rule_signal
from barloom.operators.backtest import (
    INITIAL_CAPITAL,
    drawdown,
    is_trade,
    target_position,
    with_equity,
)

INTRADAY_BY_DATE = INTRADAY.within("bar_date")


def with_bar_date(bars: DataFrame) -> DataFrame:
    """Add ``bar_date``, the calendar date of ``bar_time``."""
    return bars.withColumn("bar_date", col("bar_time").cast("date"))


def roll_up_to_days(bars: DataFrame) -> DataFrame:
    """Aggregate valid intraday bars into daily bars, including each day's bar count."""
    return (
        with_bar_date(bars)
        .groupBy(*BAR_KEY)
        .agg(
            min_by("open_price", "bar_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "bar_time").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_bars"),
        )
    )


def backtest_by_day(
    bars: DataFrame,
    buy_below: float = -0.1,
    sell_above: float = 0.1,
    capital: float = INITIAL_CAPITAL,
) -> DataFrame:
    """Backtest buying dips and selling rises in the open price, and return end-of-day results.

    A day depends on earlier days only through the position after its first bar. Each day is
    therefore simulated independently from both possible positions, and a pass over the daily
    summaries selects and compounds the matching outcomes. This equals one bar-by-bar backtest.
    """
    overnight_change = percent_change(col("first_open"), DAILY.previous("last_open"))
    daily_outcomes = _daily_outcomes_by_position(
        bars, buy_below, sell_above
    ).withColumns(
        {
            "first_wish": target_position(
                rule_signal(overnight_change, buy_below, sell_above)
            ),
            "first_move": col("first_close") / DAILY.previous("last_close"),
        }
    )
    first_target = col("first_wish")
    # Both outcomes end in the same position if and only if a bar after the first gave a signal.
    last_target = when(
        col("from_cash.position") == col("from_invested.position"),
        col("from_cash.position"),
    )
    end_pos = last(coalesce(last_target, first_target), ignorenulls=True).over(
        DAILY.so_far
    )
    start_pos = coalesce(first_target, "carried")
    outcome = when(start_pos == 1, col("from_invested")).otherwise(col("from_cash"))
    growth = when(col("carried") == 1, col("first_move")).otherwise(1.0) * col(
        "day.growth"
    )
    start_value = col("portfolio_value") / col("day.growth")
    prior_peak_drawdown = 1 - start_value * col("day.lowest") / DAILY.previous(
        "peak", capital
    )
    return (
        daily_outcomes.withColumn("position", coalesce(end_pos, lit(0)))
        .withColumn("carried", DAILY.previous("position", 0))
        .withColumn("day", outcome)
        .withColumn("portfolio_value", capital * product(growth).over(DAILY.so_far))
        .withColumn("peak", F.max(start_value * col("day.highest")).over(DAILY.so_far))
        .withColumn("drawdown", greatest("day.drawdown", prior_peak_drawdown))
        .select(
            *BAR_KEY,
            "n_bars",
            (col("day.n_trades") + F.abs(start_pos - col("carried"))).alias("n_trades"),
            (col("position") == 1).alias("invested"),
            "portfolio_value",
            F.max("drawdown").over(DAILY.so_far).alias("max_drawdown"),
        )
    )


def _daily_outcomes_by_position(
    bars: DataFrame, buy_below: float, sell_above: float
) -> DataFrame:
    """Simulate each day with one unit of capital, starting both in cash and invested.

    Returns one row per symbol and day, with its first and last prices and both outcomes.
    """
    is_first = col("previous_open").isNull()
    starts_invested = col("starts_invested")
    change = percent_change(col("open_price"), col("previous_open"))
    signal = (
        when(~is_first, rule_signal(change, buy_below, sell_above))
        .when(starts_invested, BUY)
        .otherwise(SELL)
    )
    scenario_series = INTRADAY_BY_DATE.within("starts_invested")
    daily_aggs = {
        "n_bars": count("*"),
        "first_open": min_by("open_price", "bar_time"),
        "last_open": max_by("open_price", "bar_time"),
        "first_close": min_by("close_price", "bar_time"),
        "last_close": max_by("close_price", "bar_time"),
    }
    outcome = struct(
        max_by("position", "bar_time").alias("position"),
        count_if(is_trade() & ~is_first).alias("n_trades"),
        max_by("portfolio_value", "bar_time").alias("growth"),
        F.max("portfolio_value").alias("highest"),
        F.min("portfolio_value").alias("lowest"),
        F.max("drawdown").alias("drawdown"),
    )
    return (
        with_bar_date(bars)
        .withColumn("previous_open", INTRADAY_BY_DATE.previous("open_price"))
        .withColumn("starts_invested", explode(lit([False, True])))
        .withColumn("signal_code", signal)
        .transform(with_equity, scenario_series, capital=1.0)
        .withColumn("drawdown", drawdown("portfolio_value", scenario_series))
        .groupBy(*scenario_series.keys)
        .agg(
            *(expr.alias(name) for name, expr in daily_aggs.items()),
            outcome.alias("outcome"),
        )
        .groupBy(*BAR_KEY, *daily_aggs)
        .agg(
            min_by("outcome", starts_invested).alias("from_cash"),
            max_by("outcome", starts_invested).alias("from_invested"),
        )
    )
