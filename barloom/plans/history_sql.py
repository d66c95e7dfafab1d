"""The price history queries in DuckDB SQL."""

from barloom.plans.inputs_sql import FINITE_PRICES, LATEST_DOWNLOADS, VALID_BARS

LAST_FIVE_YEARS = f"""
SELECT * FROM ({VALID_BARS})
WHERE bar_date >= DATE '2025-06-30' - 1825 AND bar_date < DATE '2025-06-30'
"""

LOAD_PRICE_HISTORY = f"""
SELECT * EXCLUDE (fetched_at),
    if(count(*) OVER recent = 20, max(high_price) OVER recent, NULL) AS highest_price_period,
    if(count(*) OVER recent = 20, min(low_price) OVER recent, NULL) AS lowest_price_period,
    high_price - low_price AS price_range,
    (high_price + low_price + close_price) / 3 AS typical_price
FROM ({LAST_FIVE_YEARS})
WHERE symbol IN (SELECT symbol FROM watchlist)
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING)
"""

INGEST_DAILY_BARS = VALID_BARS

UPSERT_DAILY_BARS = f"""
WITH outcomes AS (
    SELECT symbol, bar_date,
        CASE WHEN min(fetched_at) >= TIMESTAMP '2025-01-01' THEN 'inserted'
             WHEN max(fetched_at) >= TIMESTAMP '2025-01-01' THEN 'updated'
             ELSE 'kept' END AS outcome
    FROM daily_bars GROUP BY ALL
)
SELECT symbol, bar_date, {FINITE_PRICES}, volume, fetched_at, outcome
FROM ({LATEST_DOWNLOADS}) JOIN outcomes USING (symbol, bar_date)
"""

BAR_QUALITY_AUDIT = f"""
WITH delivered AS (
    SELECT symbol, count(*) AS n_delivered, count(DISTINCT bar_date) AS n_days
    FROM daily_bars GROUP BY symbol
), bars AS (
    SELECT *, bar_date - lag(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS gap
    FROM ({VALID_BARS})
)
SELECT symbol, n_delivered, n_delivered - n_days AS n_superseded,
    n_days - count(bar_date) AS n_invalid, count(bar_date) AS n_bars,
    count(bar_date) FILTER (volume IS NULL OR volume = 0) AS n_no_volume,
    count(bar_date) FILTER (
        open_price NOT BETWEEN low_price AND high_price
        OR close_price NOT BETWEEN low_price AND high_price) AS n_inconsistent,
    min(bar_date) AS first_date, max(bar_date) AS last_date, max(gap)::INT AS longest_gap_days
FROM delivered LEFT JOIN bars USING (symbol)
GROUP BY symbol, n_delivered, n_days
"""

WATCHLIST_COVERAGE = f"""
SELECT symbol, count(bar_date) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    CASE WHEN symbol NOT IN (SELECT symbol FROM watchlist) THEN 'unlisted'
         WHEN count(bar_date) = 0 THEN 'missing'
         WHEN count(bar_date) < 50 THEN 'short'
         ELSE 'ready' END AS status
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM daily_bars)
LEFT JOIN ({LAST_FIVE_YEARS}) USING (symbol)
GROUP BY symbol
"""

BAR_COUNTS = f"""
SELECT symbol, grouping(symbol) = 1 AS is_total, count(*) AS n_rows,
    min(bar_date) AS first_date, max(bar_date) AS last_date
FROM ({VALID_BARS}) GROUP BY ROLLUP (symbol) HAVING count(*) > 0
"""
