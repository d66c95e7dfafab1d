"""Price file queries in DuckDB SQL."""


def _parse_number_sql(header_expr: str) -> str:
    field = f"fields[list_position(names, {header_expr})]"
    return rf"""if(regexp_full_match({field}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({field} AS DOUBLE)), try_cast({field} AS DOUBLE), NULL)"""


SPLIT_LINES = r"""
SELECT * EXCLUDE (raw), list_transform(raw, lambda field: if(field LIKE '"%"',
    regexp_replace(replace(field[2:-2], '""', '"'), '^\s+|\s+$', '', 'g'), field)) AS fields
FROM (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1),
        lambda field: regexp_replace(field, '^\s+|\s+$', '', 'g')) AS raw
    FROM (
        SELECT file_id, symbol, saved_at, unnest(lines) AS line,
            generate_subscripts(lines, 1)::INT AS line_no
        FROM (
            SELECT *, string_split(ltrim(csv_text, chr(65279)), chr(10)) AS lines FROM price_files
        )
    )
)
"""

HEADERS = f"""
SELECT file_id, names,
    list_filter(['date', 'timestamp'], lambda name: name IN names)[1] AS date_column,
    list_filter(['close', 'adj close', 'adj_close', 'adjclose'], lambda name: name IN names)[1]
        AS close_column
FROM (
    SELECT file_id, list_transform(fields, lambda name: lower(name)) AS names
    FROM ({SPLIT_LINES}) WHERE line_no = 1
)
"""

PARSED_LINES = rf"""
SELECT file_id, symbol, line_no,
    CASE WHEN regexp_matches(written, '^(0000|../../0000)') THEN NULL
         WHEN regexp_matches(written, '^\d\d\d\d-\d\d-\d\d(\D|$)')
            THEN try_strptime(written[:10], '%Y-%m-%d')
         WHEN regexp_matches(written, '^\d\d/\d\d/\d\d\d\d(\D|$)')
            THEN try_strptime(written[:10], '%m/%d/%Y') END::DATE AS bar_date,
    {_parse_number_sql("'open'")} AS open_price,
    {_parse_number_sql("'high'")} AS high_price,
    {_parse_number_sql("'low'")} AS low_price,
    {_parse_number_sql("close_column")} AS close_price,
    {_parse_number_sql("'volume'")} AS volume,
    saved_at, names
FROM (
    SELECT *, fields[list_position(names, date_column)] AS written
    FROM ({SPLIT_LINES}) JOIN ({HEADERS}) USING (file_id)
    WHERE line_no > 1 AND regexp_matches(line, '\S')
)
"""

VALID_LINES = f"""
SELECT * FROM ({PARSED_LINES}) WHERE bar_date IS NOT NULL AND close_price IS NOT NULL
"""

READ_PRICE_FILES = f"SELECT * EXCLUDE (saved_at, names) FROM ({PARSED_LINES})"

PRICE_FILE_AUDIT = f"""
WITH lines AS (
    SELECT file_id, line_no, bar_date, if(close_price IS NULL, NULL, bar_date) AS usable
    FROM ({PARSED_LINES})
)
SELECT file_id, symbol, date_column, close_column, count(line_no) AS n_lines,
    count(line_no) - count(bar_date) AS n_bad_date, count(bar_date) - count(usable) AS n_bad_close,
    count(usable) AS n_usable, count(usable) - count(DISTINCT usable) AS n_repeated_dates,
    min(usable) AS first_date, max(usable) AS last_date
FROM price_files LEFT JOIN ({HEADERS}) USING (file_id) LEFT JOIN lines USING (file_id)
GROUP BY ALL
"""

CLOSE_CHART_SERIES = f"""
SELECT file_id, symbol,
    (row_number() OVER (PARTITION BY file_id ORDER BY bar_date, line_no))::INT AS point_no,
    bar_date, close_price
FROM ({VALID_LINES})
"""

OHLCV_CHART_SERIES = f"""
SELECT file_id, symbol, line_no, bar_date, field, value
FROM (
    SELECT *, unnest(['Open', 'High', 'Low', 'Close', 'Volume']) AS field,
        unnest([open_price, high_price, low_price, close_price, volume]) AS value
    FROM ({PARSED_LINES})
)
WHERE bar_date IS NOT NULL AND lower(field) IN names
"""

MERGE_PRICE_FILES = f"""
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume, file_id
FROM ({VALID_LINES})
QUALIFY row_number() OVER (
    PARTITION BY symbol, bar_date ORDER BY saved_at DESC, file_id DESC, line_no DESC) = 1
"""
