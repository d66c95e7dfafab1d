"""Brute-force k-NN in DuckDB SQL. It is the only one of the models expressible in SQL."""

from barloom.plans.training_data_sql import SCALED_VECTORS

KNN_SIGNALS = f"""
WITH scaled AS MATERIALIZED ({SCALED_VECTORS}), neighbours AS (
    SELECT symbol, test.bar_date, test.target, known.target AS vote
    FROM scaled AS test JOIN scaled AS known USING (symbol)
    WHERE test.is_test AND NOT known.is_test
    QUALIFY row_number() OVER (PARTITION BY symbol, test.bar_date
        ORDER BY list_distance(test.vector, known.vector), known.bar_date) <= 5
), shares AS (
    SELECT symbol, bar_date, target,
        [avg((vote = 0)::INT), avg((vote = 1)::INT), avg((vote = 2)::INT)] AS p
    FROM neighbours GROUP BY symbol, bar_date, target
)
SELECT symbol, bar_date, target, (list_position(p, list_max(p)) - 1)::INT AS prediction,
    p[1] AS p_hold, p[2] AS p_sell, p[3] AS p_buy
FROM shares
"""
