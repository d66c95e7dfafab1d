"""Input cleaning queries in DuckDB SQL, run against views named after the input tables."""

HAS_VALID_PRICES = """coalesce(
    isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price)
    AND least(open_price, high_price, low_price, close_price) > 0, false)"""

FINITE_PRICES = """
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    if(isfinite(close_price), close_price, NULL) AS close_price"""

LATEST_DOWNLOADS = """
SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
"""

VALID_BARS = f"SELECT * FROM ({LATEST_DOWNLOADS}) WHERE {HAS_VALID_PRICES}"

VALID_INTRADAY_BARS = f"""
SELECT * FROM intraday_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC) = 1
    AND {HAS_VALID_PRICES}
"""

VALID_SIGNALS = """
SELECT * FROM trade_signals
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY issued_at DESC) = 1
    AND isfinite(close_price) AND close_price > 0
"""

CLASS_CODES = "(VALUES (0, 'Hold'), (1, 'Sell'), (2, 'Buy'))"
