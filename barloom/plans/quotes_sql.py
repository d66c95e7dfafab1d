"""Quote queries in DuckDB SQL."""

from barloom.plans.indicators_sql import features
from barloom.plans.inputs_sql import FINITE_PRICES, HAS_VALID_PRICES

CURRENT_QUOTES = f"""
SELECT ticker, bar_date, {FINITE_PRICES}, if(isfinite(adj_close), adj_close, NULL) AS adj_close,
    volume
FROM raw_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) = 1
"""

EXPORT_QUOTES_PER_SYMBOL = f"""
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume
FROM ({CURRENT_QUOTES}) JOIN watchlist USING (ticker)
WHERE bar_date >= DATE '2025-06-30' - 730 AND bar_date < DATE '2025-06-30'
"""

EXPORT_QUOTES_COMBINED = f"""
SELECT symbol, ticker, count(bar_date) AS n_rows, count(close_price) AS n_closes,
    min(bar_date) AS first_date, max(bar_date) AS last_date,
    (sum(count(bar_date)) OVER ())::BIGINT AS total_rows
FROM watchlist LEFT JOIN ({EXPORT_QUOTES_PER_SYMBOL}) USING (symbol)
GROUP BY symbol, ticker
"""

EXPORTED_CLOSE_SERIES = f"""
SELECT symbol, (count(close_price) OVER by_date)::INT AS point_no,
    (1 + row_number() OVER by_date)::INT AS line_no, bar_date, close_price
FROM ({EXPORT_QUOTES_PER_SYMBOL})
WINDOW by_date AS (PARTITION BY symbol ORDER BY bar_date)
QUALIFY close_price IS NOT NULL
"""

ADJUST_PRICES = f"""
SELECT ticker, bar_date, factor, open_price * factor AS open_price,
    high_price * factor AS high_price, low_price * factor AS low_price, adj_close AS close_price,
    volume
FROM (SELECT *, adj_close / nullif(close_price, 0) AS factor FROM ({CURRENT_QUOTES}))
"""

ADJUSTED_QUOTE_INDICATORS = features(
    f"SELECT * FROM ({ADJUST_PRICES}) JOIN watchlist USING (ticker) WHERE {HAS_VALID_PRICES}"
)
