"""Intraday queries in DuckDB SQL, computed over each full series without segmentation."""

from barloom.plans.backtests_sql import TRADE_COUNTS, ledger_sql
from barloom.plans.indicators_sql import smoothed_indicators_sql, window_indicators_sql
from barloom.plans.inputs_sql import VALID_INTRADAY_BARS

WINDOWED_INTRADAY_BARS = window_indicators_sql(VALID_INTRADAY_BARS, "bar_time")

INTRADAY_WINDOW_INDICATORS = f"""
SELECT symbol, bar_time, sma_20, sma_50, highest_price_period, lowest_price_period, bb_upper,
    bb_lower, stoch_k, volume_ratio
FROM ({WINDOWED_INTRADAY_BARS})
"""

INTRADAY_SMOOTHED_INDICATORS = f"""
SELECT symbol, bar_time, ema_12, ema_26, macd, macd_signal, rsi, atr
FROM ({smoothed_indicators_sql(VALID_INTRADAY_BARS, "bar_time")})
"""

DIP_AND_RISE_SIGNALS = f"""
SELECT symbol, bar_time, close_price,
    CASE WHEN daily_change_percent < -0.1 THEN 2 WHEN daily_change_percent > 0.1 THEN 1 END
        AS signal_code
FROM ({WINDOWED_INTRADAY_BARS})
"""

INTRADAY_RULE_BACKTEST = f"""
SELECT symbol, bar_time::DATE AS bar_date, {TRADE_COUNTS}, arg_max(position, step) = 1 AS invested,
    arg_max(portfolio_value, step) AS portfolio_value, max(max_drawdown) AS max_drawdown
FROM ({ledger_sql(DIP_AND_RISE_SIGNALS, time="bar_time")})
GROUP BY ALL
"""
