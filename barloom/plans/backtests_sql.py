"""The backtest queries in DuckDB SQL. Portfolios are modelled as ledgers of cash and holdings."""

from barloom.plans.indicators_sql import WINDOWED_BARS
from barloom.plans.inputs_sql import VALID_SIGNALS


def ledger_sql(signals_sql: str, keys: str = "symbol", time: str = "bar_date") -> str:
    """Build SQL for the portfolio after each signal. ``signals_sql`` must have ``signal_code``."""
    return f"""
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {keys}) AS account,
        row_number() OVER (PARTITION BY {keys} ORDER BY {time}) AS step
    FROM ({signals_sql})
), book AS (
    SELECT DISTINCT account, 0::BIGINT AS step, 100::DOUBLE AS cash, 0::DOUBLE AS holdings,
        'Hold' AS trading_action
    FROM calls
    UNION ALL
    SELECT calls.account, calls.step,
        CASE signal_code WHEN 2 THEN 0 WHEN 1 THEN cash + holdings * close_price ELSE cash END,
        CASE signal_code WHEN 1 THEN 0 WHEN 2 THEN holdings + cash / close_price ELSE holdings END,
        CASE WHEN signal_code = 2 AND cash > 0 THEN 'Buy'
             WHEN signal_code = 1 AND holdings > 0 THEN 'Sell' ELSE 'Hold' END
    FROM book JOIN calls ON calls.account = book.account AND calls.step = book.step + 1
), valued AS (
    SELECT *, (holdings > 0)::INT AS position, cash + holdings * close_price AS portfolio_value
    FROM calls JOIN book USING (account, step)
), compared AS (
    SELECT *,
        if(lag(holdings) OVER so_far > 0, close_price / lag(close_price) OVER so_far - 1, 0)
            AS strategy_return,
        portfolio_value - lag(portfolio_value) OVER so_far AS profit_loss,
        portfolio_value - 100 AS cumulative_return,
        max(portfolio_value) OVER so_far AS running_peak,
        1 - portfolio_value / max(portfolio_value) OVER so_far AS drawdown
    FROM valued WINDOW so_far AS (PARTITION BY account ORDER BY step)
)
SELECT *, max(drawdown) OVER (PARTITION BY account ORDER BY step) AS max_drawdown FROM compared
"""


TRADE_COUNTS = (
    "count(*) AS n_bars, count(*) FILTER (trading_action <> 'Hold') AS n_trades"
)

PERFORMANCE_METRICS = f"""{TRADE_COUNTS},
    arg_max(portfolio_value, step) AS final_value,
    arg_max(portfolio_value, step) / 100 - 1 AS total_return,
    avg(strategy_return) / (stddev_pop(strategy_return) + 1e-10) * sqrt(252) AS sharpe_ratio,
    max(drawdown) AS max_drawdown"""

SIGNAL_LEDGER = ledger_sql(VALID_SIGNALS)

TRADING_POSITIONS = f"""
SELECT symbol, bar_date, signal_code, position, trading_action FROM ({SIGNAL_LEDGER})
"""

EQUITY_CURVE = f"""
SELECT symbol, bar_date, trading_action, cash, holdings, portfolio_value, strategy_return,
    profit_loss, cumulative_return
FROM ({SIGNAL_LEDGER})
"""

DRAWDOWN_CURVE = f"""
SELECT symbol, bar_date, portfolio_value, running_peak, drawdown, max_drawdown
FROM ({SIGNAL_LEDGER})
"""

BACKTEST_SUMMARY = (
    f"SELECT symbol, {PERFORMANCE_METRICS} FROM ({SIGNAL_LEDGER}) GROUP BY symbol"
)

ROUND_TRIP_TRADES = f"""
SELECT symbol, trade_no::INT AS trade_no,
    min(bar_date) AS entry_date, arg_min(close_price, step) AS entry_price,
    max(bar_date) AS exit_date, arg_max(close_price, step) AS exit_price,
    bool_and(position = 1) AS is_open, (count(*) - 1)::INT AS bars_held,
    exit_price / entry_price - 1 AS trade_return
FROM (
    SELECT *, count(*) FILTER (trading_action = 'Buy') OVER (PARTITION BY symbol ORDER BY step)
        AS trade_no
    FROM ({SIGNAL_LEDGER})
)
WHERE position = 1 OR trading_action = 'Sell'
GROUP BY symbol, trade_no
"""

PERIOD_PERFORMANCE = f"""
SELECT symbol, period_type, date_trunc(period_type, bar_date)::DATE AS period_start, {TRADE_COUNTS},
    arg_min(value_before, step) AS start_value, arg_max(portfolio_value, step) AS end_value,
    end_value - start_value AS profit_loss, end_value / start_value - 1 AS period_return
FROM (
    SELECT *, portfolio_value - coalesce(profit_loss, 0) AS value_before,
        unnest(['month', 'quarter', 'year']) AS period_type
    FROM ({SIGNAL_LEDGER})
)
GROUP BY symbol, period_type, period_start
"""

STRATEGY_VERSUS_HOLDING = f"""
SELECT symbol, arg_max(portfolio_value, step) / 100 - 1 AS total_return,
    max(drawdown) AS max_drawdown,
    arg_max(close_price, step) / arg_min(close_price, step) - 1 AS hold_return,
    max(1 - close_price / highest_close) AS hold_max_drawdown,
    total_return - hold_return AS excess_return, avg(position) AS time_invested
FROM (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY step) AS highest_close
    FROM ({SIGNAL_LEDGER})
)
GROUP BY symbol
"""

TOP_STRATEGIES = f"""
SELECT (row_number() OVER (ORDER BY round(sharpe_ratio, 6) DESC, symbol))::INT AS place,
    symbol, n_trades, total_return, sharpe_ratio, max_drawdown
FROM ({BACKTEST_SUMMARY}) WHERE n_trades > 0 QUALIFY place <= 10
"""

COMBINED_PORTFOLIO = f"""
WITH spans AS MATERIALIZED (
    SELECT *, lead(bar_date, 1, DATE '9999-12-31') OVER (PARTITION BY symbol ORDER BY step)
        AS next_date
    FROM ({SIGNAL_LEDGER})
)
SELECT day AS bar_date, count(*) AS n_symbols, sum(position)::BIGINT AS n_invested,
    count(*) FILTER (trading_action <> 'Hold' AND spans.bar_date = day) AS n_trades,
    sum(portfolio_value) AS total_value, avg(portfolio_value) / 100 - 1 AS total_return
FROM (SELECT DISTINCT bar_date AS day FROM spans)
JOIN spans ON day >= spans.bar_date AND day < next_date
GROUP BY day
"""

LABELS_AS_SIGNALS = f"""
SELECT symbol, bar_date, close_price, target AS signal_code FROM ({WINDOWED_BARS})
"""

LABEL_RULE_BACKTEST = f"""
SELECT symbol, {PERFORMANCE_METRICS} FROM ({ledger_sql(LABELS_AS_SIGNALS)}) GROUP BY symbol
"""

SWEPT_SIGNALS = f"""
SELECT symbol, buy_threshold, sell_threshold, bar_date, close_price,
    CASE WHEN daily_change_percent < buy_threshold THEN 2
         WHEN daily_change_percent > sell_threshold THEN 1 END AS signal_code
FROM (
    SELECT *, unnest([0.5, 1, 2, 3]::DOUBLE[]) AS sell_threshold
    FROM (SELECT *, unnest([-0.5, -1, -2, -3]::DOUBLE[]) AS buy_threshold FROM ({WINDOWED_BARS}))
)
"""

THRESHOLD_SWEEP = f"""
SELECT symbol, buy_threshold, sell_threshold, count(*) FILTER (signal_code = 2) AS n_buy_signals,
    count(*) FILTER (signal_code = 1) AS n_sell_signals, {PERFORMANCE_METRICS}
FROM ({ledger_sql(SWEPT_SIGNALS, "symbol, buy_threshold, sell_threshold")})
GROUP BY symbol, buy_threshold, sell_threshold
"""
