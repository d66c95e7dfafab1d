"""Training data queries in DuckDB SQL. Nearest neighbours are found by brute force."""

from barloom.columns import FEATURES
from barloom.plans.indicators_sql import INDICATOR_TABLE
from barloom.plans.inputs_sql import CLASS_CODES

FEATURE_LIST = ", ".join(FEATURES)

COMPLETE_ROWS = f"SELECT * FROM ({INDICATOR_TABLE}) WHERE COLUMNS(*) IS NOT NULL"

MODEL_ROWS = f"SELECT symbol, bar_date, {FEATURE_LIST}, target FROM ({COMPLETE_ROWS})"

CLASS_BALANCE = f"""
SELECT symbol, code AS target, label AS target_label, n_rows, n_rows / n_all AS share,
    max(n_rows) OVER (PARTITION BY symbol) - n_rows AS shortfall
FROM (
    SELECT symbol, code, label, count(*) FILTER (target = code) AS n_rows, count(*) AS n_all
    FROM ({MODEL_ROWS}), {CLASS_CODES} AS classes(code, label) GROUP BY ALL
)
"""

SPLIT_ROWS = f"""
WITH design AS MATERIALIZED ({MODEL_ROWS}), sizes AS (
    SELECT symbol, target, count(*) AS c, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS n,
        (n + 4) // 5 AS t
    FROM design GROUP BY symbol, target
), quotas AS (
    SELECT symbol, target, t * c // n + (
        row_number() OVER (PARTITION BY symbol ORDER BY t * c % n DESC, target)
        <= t - sum(t * c // n) OVER (PARTITION BY symbol))::INT AS quota
    FROM sizes
)
SELECT design.*, row_number() OVER (
    PARTITION BY symbol, target ORDER BY md5('42|' || symbol || '|' || bar_date)
) <= quota AS is_test
FROM design JOIN quotas USING (symbol, target)
"""

STRATIFIED_SPLIT = f"SELECT symbol, bar_date, target, is_test FROM ({SPLIT_ROWS})"

CHRONOLOGICAL_SPLIT = f"""
SELECT symbol, bar_date,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS row_no, target,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC)
        <= (count(*) OVER (PARTITION BY symbol) + 4) // 5 AS is_test
FROM ({MODEL_ROWS})
"""

SCALER_STATISTICS = f"""
SELECT symbol, feature, count(*) AS n_train, avg(value) AS mean,
    if(stddev_pop(value) < 1e-10, 1, stddev_pop(value)) AS scale
FROM (
    SELECT symbol, unnest({list(FEATURES)}) AS feature, unnest([{FEATURE_LIST}]) AS value
    FROM ({SPLIT_ROWS}) WHERE NOT is_test
)
GROUP BY symbol, feature
"""


def _standardize_sql(feature: str) -> str:
    mean, stddev = (
        f"{aggregate}({feature}) FILTER (NOT is_test) OVER (PARTITION BY symbol)"
        for aggregate in ("avg", "stddev_pop")
    )
    return f"({feature} - {mean}) / if({stddev} < 1e-10, 1, {stddev}) AS {feature}"


SCALED_FEATURES = f"""
SELECT symbol, bar_date, is_test, target, {", ".join(map(_standardize_sql, FEATURES))}
FROM ({SPLIT_ROWS})
QUALIFY bool_or(NOT is_test) OVER (PARTITION BY symbol)
"""

SCALED_VECTORS = f"""
SELECT symbol, bar_date, is_test, target, [{FEATURE_LIST}] AS vector FROM ({SCALED_FEATURES})
"""

SAME_CLASS_NEIGHBOURS = f"""
WITH training AS MATERIALIZED (SELECT * FROM ({SCALED_VECTORS}) WHERE NOT is_test), pairs AS (
    SELECT symbol, target, one.bar_date, other.bar_date AS neighbour_date,
        list_distance(one.vector, other.vector) AS distance
    FROM training AS one JOIN training AS other USING (symbol, target)
    WHERE one.bar_date <> other.bar_date
)
SELECT symbol, bar_date, target, (row_number() OVER (
        PARTITION BY symbol, bar_date ORDER BY distance, neighbour_date))::INT AS neighbour_rank,
    neighbour_date, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""
