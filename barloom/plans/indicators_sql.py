"""Indicator queries in DuckDB SQL. Smoothing is computed bar by bar with a recursive CTE."""

from barloom.columns import BAR_KEY, INDICATORS, OHLCV, PRICE_METRICS
from barloom.plans.inputs_sql import VALID_BARS


def window_indicators_sql(bars_sql: str, time_col: str) -> str:
    """Build SQL that adds rolling-window indicators and labels to bars ordered by ``time_col``."""
    frames = ", ".join(
        f"last_{size} AS (series ROWS {size - 1} PRECEDING)"
        for size in (3, 9, 14, 20, 26, 50, 52)
    )
    window_clause = (
        f"WINDOW series AS (PARTITION BY symbol ORDER BY {time_col}), {frames}"
    )
    return f"""
WITH numbered AS (
    SELECT *, row_number() OVER series AS n, lag({time_col}) OVER series AS previous_date,
        lag(open_price) OVER series AS previous_open, lag(close_price) OVER series AS previous_close
    FROM ({bars_sql}) {window_clause}
), rolled AS (
    SELECT *,
        high_price - low_price AS price_range,
        (high_price + low_price + close_price) / 3 AS typical_price,
        high_price / low_price AS high_low_ratio,
        close_price / open_price AS close_open_ratio,
        close_price / previous_close - 1 AS daily_return,
        (open_price - previous_open) / previous_open * 100 AS daily_change_percent,
        if(n < 20, NULL, max(high_price) OVER last_20) AS highest_price_period,
        if(n < 20, NULL, min(low_price) OVER last_20) AS lowest_price_period,
        if(n < 20, NULL, avg(close_price) OVER last_20) AS sma_20,
        if(n < 50, NULL, avg(close_price) OVER last_50) AS sma_50,
        CASE WHEN n < 20 THEN NULL
             WHEN min(close_price) OVER last_20 = max(close_price) OVER last_20 THEN 0
             ELSE stddev_samp(close_price) OVER last_20 END AS stddev,
        if(count(volume) OVER last_20 < 20, NULL, avg(volume) OVER last_20) AS volume_sma,
        if(n < 14, NULL, 100 * (close_price - min(low_price) OVER last_14)
            / nullif(max(high_price) OVER last_14 - min(low_price) OVER last_14, 0)) AS stoch_k,
        if(n < 9, NULL, max(high_price) OVER last_9 + min(low_price) OVER last_9) / 2
            AS ichimoku_tenkan,
        if(n < 26, NULL, max(high_price) OVER last_26 + min(low_price) OVER last_26) / 2
            AS ichimoku_kijun,
        (max(high_price) OVER last_52 + min(low_price) OVER last_52) / 2 AS ichimoku_senkou_b
    FROM numbered {window_clause}
)
SELECT *,
    volume / nullif(volume_sma, 0) AS volume_ratio,
    if(count(stoch_k) OVER last_3 < 3, NULL, avg(stoch_k) OVER last_3) AS stoch_d,
    sma_20 + 2 * stddev * sqrt(19 / 20) AS bb_upper,
    sma_20 AS bb_middle,
    sma_20 - 2 * stddev * sqrt(19 / 20) AS bb_lower,
    (bb_upper - bb_lower) / sma_20 * 100 AS bb_width,
    (close_price - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_percent,
    (ichimoku_tenkan + ichimoku_kijun) / 2 AS ichimoku_senkou_a,
    CASE WHEN daily_change_percent > 1 THEN 1 WHEN daily_change_percent < -1 THEN 2 ELSE 0 END
        AS target,
    ['Hold', 'Sell', 'Buy'][target + 1] AS target_label
FROM rolled {window_clause}
"""


def smoothed_indicators_sql(bars_sql: str, time_col: str) -> str:
    """Build SQL that selects the key and recursive indicators of bars ordered by ``time_col``."""
    return f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT symbol, {time_col}, close_price, row_number() OVER series AS n,
        close_price - lag(close_price) OVER series AS move,
        greatest(high_price - low_price, abs(high_price - lag(close_price) OVER series),
            abs(low_price - lag(close_price) OVER series)) AS true_range
    FROM ({bars_sql}) WINDOW series AS (PARTITION BY symbol ORDER BY {time_col})
), state AS (
    SELECT symbol, n, close_price AS fast, close_price AS slow, 0::DOUBLE AS signal,
        0::DOUBLE AS gain, 0::DOUBLE AS loss, true_range / 14 AS mean_range
    FROM steps WHERE n = 1
    UNION ALL
    SELECT bar.symbol, bar.n,
        (11 * fast + 2 * close_price) / 13 AS next_fast,
        (25 * slow + 2 * close_price) / 27 AS next_slow,
        if(bar.n <= 26, next_fast - next_slow, (4 * signal + (next_fast - next_slow)) / 5),
        (13 * gain + greatest(move, 0)) / 14,
        (13 * loss + greatest(-move, 0)) / 14,
        if(bar.n <= 14, mean_range + true_range / 14, (13 * mean_range + true_range) / 14)
    FROM state JOIN steps AS bar ON bar.symbol = state.symbol AND bar.n = state.n + 1
)
SELECT symbol, {time_col},
    if(n < 12, NULL, fast) AS ema_12,
    if(n < 26, NULL, slow) AS ema_26,
    if(n < 26, NULL, fast - slow) AS macd,
    if(n < 34, NULL, signal) AS macd_signal,
    macd - macd_signal AS macd_histogram,
    CASE WHEN n < 14 THEN NULL WHEN loss = 0 THEN 100 ELSE 100 - 100 / (1 + gain / loss) END AS rsi,
    true_range,
    if(n < 14, 0, mean_range) AS atr
FROM steps JOIN state USING (symbol, n)
"""


def features(bars_sql: str) -> str:
    """Build the feature table SQL for the daily bars selected by ``bars_sql``."""
    return f"""
SELECT {", ".join((*BAR_KEY, *OHLCV, *PRICE_METRICS, *INDICATORS))}, target, target_label
FROM ({window_indicators_sql(bars_sql, "bar_date")}) JOIN ({smoothed_indicators_sql(bars_sql, "bar_date")}) USING (symbol, bar_date)
"""


WINDOWED_BARS = window_indicators_sql(VALID_BARS, "bar_date")
SMOOTHED_BARS = smoothed_indicators_sql(VALID_BARS, "bar_date")


def _select_columns_sql(source_sql: str, columns: str) -> str:
    return f"SELECT symbol, bar_date, {columns} FROM ({source_sql})"


PRICE_SHAPE_METRICS = _select_columns_sql(
    WINDOWED_BARS, "price_range, typical_price, high_low_ratio, close_open_ratio"
)
ROLLING_HIGH_LOW = _select_columns_sql(
    WINDOWED_BARS, "highest_price_period, lowest_price_period"
)
SIMPLE_MOVING_AVERAGES = _select_columns_sql(
    WINDOWED_BARS, "close_price, sma_20, sma_50"
)
ROLLING_VOLATILITY = _select_columns_sql(WINDOWED_BARS, "stddev")
RELATIVE_VOLUME = _select_columns_sql(WINDOWED_BARS, "volume, volume_sma, volume_ratio")
DAILY_CHANGES = _select_columns_sql(WINDOWED_BARS, "daily_return, daily_change_percent")
STOCHASTIC_OSCILLATOR = _select_columns_sql(WINDOWED_BARS, "stoch_k, stoch_d")
BOLLINGER_BANDS = _select_columns_sql(
    WINDOWED_BARS, "bb_upper, bb_middle, bb_lower, bb_width, bb_percent"
)
ICHIMOKU_CLOUD = _select_columns_sql(
    WINDOWED_BARS,
    "ichimoku_tenkan, ichimoku_kijun, ichimoku_senkou_a, ichimoku_senkou_b",
)
LABEL_SIGNALS = _select_columns_sql(
    WINDOWED_BARS, "daily_change_percent, target, target_label"
)
EXPONENTIAL_MOVING_AVERAGES = _select_columns_sql(SMOOTHED_BARS, "ema_12, ema_26")
MACD_LINES = _select_columns_sql(SMOOTHED_BARS, "macd, macd_signal, macd_histogram")
RELATIVE_STRENGTH_INDEX = _select_columns_sql(SMOOTHED_BARS, "rsi")
AVERAGE_TRUE_RANGE = _select_columns_sql(SMOOTHED_BARS, "true_range, atr")

INDICATOR_TABLE = features(VALID_BARS)

REFRESH_INDICATOR_TABLE = INDICATOR_TABLE

CALENDAR_DIMENSION = """
SELECT DISTINCT bar_date, year(bar_date)::INT AS year, month(bar_date)::INT AS month,
    quarter(bar_date)::INT AS quarter, week(bar_date)::INT AS week,
    (isodow(bar_date) - 1)::INT AS day_of_week, dayname(bar_date) AS day_name
FROM daily_bars
"""
