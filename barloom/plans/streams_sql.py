"""Expected output of each streaming query after all input is processed, in DuckDB SQL."""

from barloom.plans.backtests_sql import SIGNAL_LEDGER
from barloom.plans.evaluation_sql import HELD_OUT_PREDICTIONS
from barloom.plans.indicators_sql import INDICATOR_TABLE, WINDOWED_BARS
from barloom.plans.inputs_sql import VALID_BARS, VALID_INTRADAY_BARS
from barloom.plans.price_files_sql import MERGE_PRICE_FILES

STREAM_BAR_STORE = VALID_BARS

STREAM_PRICE_FILES = MERGE_PRICE_FILES

STREAM_LATEST_INDICATORS = f"""
SELECT symbol, count(*) OVER (PARTITION BY symbol) AS n_bars, * EXCLUDE (symbol)
FROM ({INDICATOR_TABLE})
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)
"""

STREAM_SIGNAL_ALERTS = f"""
SELECT symbol, bar_date, previous_date, daily_change_percent, target_label
FROM ({WINDOWED_BARS}) WHERE target_label <> 'Hold'
"""

STREAM_MODEL_ACCURACY = f"""
SELECT model_name, date_trunc('month', bar_date)::DATE AS month_start, count(*) AS n_rows,
    count(*) FILTER (prediction = target) AS n_correct, n_correct / n_rows AS accuracy
FROM ({HELD_OUT_PREDICTIONS}) WHERE model_name <> 'ensemble'
GROUP BY model_name, month_start
"""

STREAM_PORTFOLIO_STATE = f"""
SELECT symbol, bar_date AS last_date, position,
    count(*) FILTER (trading_action <> 'Hold') OVER (PARTITION BY symbol) AS n_trades,
    cash, holdings, portfolio_value, max_drawdown
FROM ({SIGNAL_LEDGER})
QUALIFY step = max(step) OVER (PARTITION BY symbol)
"""

STREAM_INTRADAY_ROLLUP = f"""
SELECT symbol, bar_time::DATE AS bar_date, first(open_price ORDER BY bar_time) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY bar_time) AS close_price, sum(volume)::BIGINT AS volume,
    count(*) AS n_bars
FROM ({VALID_INTRADAY_BARS}) GROUP BY ALL
"""
