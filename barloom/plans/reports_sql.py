"""Report queries over logged model scores in DuckDB SQL."""

from barloom.columns import INDICATORS, OHLCV, PRICE_METRICS
from barloom.plans.backtests_sql import PERFORMANCE_METRICS, ledger_sql
from barloom.plans.evaluation_sql import (
    BEST_MODELS,
    LOGGED_PREDICTIONS,
    MODEL_SCORECARD,
)
from barloom.plans.indicators_sql import CALENDAR_DIMENSION
from barloom.plans.training_data_sql import COMPLETE_ROWS

TRADED_ROWS = f"""
WITH logged AS MATERIALIZED ({LOGGED_PREDICTIONS})
SELECT features.*, base.prediction AS signal_code, exported.prediction AS predicted_signal
FROM ({COMPLETE_ROWS}) AS features
LEFT JOIN ({BEST_MODELS}) AS best ON best.symbol = features.symbol
LEFT JOIN logged AS base ON base.symbol = features.symbol AND base.bar_date = features.bar_date
    AND base.model_name = best_base_model
LEFT JOIN (SELECT * FROM logged WHERE held_out) AS exported ON exported.symbol = features.symbol
    AND exported.bar_date = features.bar_date AND exported.model_name = best_overall_model
"""

DASHBOARD_REPORT = f"""
WITH traded AS MATERIALIZED ({ledger_sql(TRADED_ROWS)})
SELECT bar_date, {", ".join((*OHLCV, *PRICE_METRICS, *INDICATORS))}, target, target_label, symbol,
    predicted_signal, card.* EXCLUDE (symbol),
    summary.total_return AS backtest_total_return, summary.sharpe_ratio AS backtest_sharpe_ratio,
    summary.max_drawdown AS backtest_max_drawdown, summary.final_value AS backtest_final_value,
    portfolio_value, trading_action, calendar.* EXCLUDE (bar_date),
    if(target = predicted_signal, 1, 0) AS signal_accuracy, profit_loss, cumulative_return
FROM traded
LEFT JOIN ({MODEL_SCORECARD}) AS card USING (symbol)
JOIN (SELECT symbol, {PERFORMANCE_METRICS} FROM traded GROUP BY symbol) AS summary USING (symbol)
JOIN ({CALENDAR_DIMENSION}) AS calendar USING (bar_date)
"""

REPORT_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY symbol, bar_date))::INT AS row_no, bar_date, symbol,
    close_price, rsi, target, predicted_signal, portfolio_value, cumulative_return
FROM ({DASHBOARD_REPORT}) QUALIFY row_no <= 10
"""
