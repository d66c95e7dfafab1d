"""Parsing of CSV price files from different tools, using each file's own header.

Spark's CSV reader applies one header to all files. Here each file is a row containing its text:
the header is resolved once per file, the lines are exploded, and fields are selected by position.
This handles any number of layouts in one stage, without a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    initcap,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from barloom.columns import BAR_KEY, OHLCV
from barloom.functions.parsing import (
    parse_date,
    parse_number,
    split_fields,
    strip,
    unquote,
)

Headers = Mapping[str, Sequence[str]]

# Accepted header names for each column, in order of preference.
HEADERS: Headers = {
    "bar_date": ("date", "timestamp"),
    "open_price": ("open",),
    "high_price": ("high",),
    "low_price": ("low",),
    "close_price": ("close", "adj close", "adj_close", "adjclose"),
    "volume": ("volume",),
}
FILE_COLUMNS = ("file_id", "file_name", "symbol", "saved_at")
# When deduplicating lines for the same day, keep the one that sorts highest on these columns.
LINE_PRECEDENCE = ("saved_at", "file_id", "line_no")


def parse_lines(files: DataFrame, headers: Headers = HEADERS) -> DataFrame:
    """Parse each non-blank line after the header into a typed row. Unparseable values are null.

    ``line_no`` starts at 1 with the header. ``<column>_header`` is the header name matched to the
    column, or null if none matched.
    """
    lines = _explode_lines(files, headers).filter(_is_data_line())
    return _parse_fields(lines, headers)


def conform_to_schema(df: DataFrame, headers: Headers = HEADERS) -> DataFrame:
    """Apply the same header matching and parsing to a DataFrame already split into columns.

    Use this for files too large to fit in one row: load them with Spark's CSV reader, one layout
    at a time. The results share a schema and can be unioned.
    """
    names = [name.lstrip("\ufeff").strip().lower() for name in df.columns]
    indexed_names = [f"_{position}" for position in range(len(names))]

    def resolve_column(candidates: Sequence[str]) -> Column:
        matches = (
            col(indexed_names[names.index(name)])
            for name in candidates
            if name in names
        )
        return strip(next(matches, lit(None)).cast("string"))

    return df.toDF(*indexed_names).select(
        *(
            _parse_column(name, resolve_column(candidates))
            for name, candidates in headers.items()
        )
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that have a symbol, a date and a close."""
    return lines.dropna(subset=["symbol", "bar_date", "close_price"])


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return raw lines lacking a valid date or close, with file, line number and ``reason``."""
    reason = when(col("bar_date").isNull(), "no readable date").when(
        col("close_price").isNull(), "no readable close"
    )
    return lines.select(
        *FILE_COLUMNS, "line_no", "line", reason.alias("reason")
    ).dropna(subset=["reason"])


def unlabelled_files(files: DataFrame) -> DataFrame:
    """Return one row for each file without a symbol.

    The schema matches ``get_rejected_lines``, with null ``line_no`` and ``line``.
    """
    return files.filter("symbol IS NULL").select(
        *FILE_COLUMNS,
        lit(None).cast("int").alias("line_no"),
        lit(None).cast("string").alias("line"),
        lit("the file has no label").alias("reason"),
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by symbol and day, taking all values from the newest file's last such line."""
    latest = F.max(struct(*LINE_PRECEDENCE, *OHLCV)).alias("newest")
    return lines.groupBy(*BAR_KEY).agg(latest).select(*BAR_KEY, "newest.*")


def audit_files(files: DataFrame) -> DataFrame:
    """Report the date and close headers and data quality counts per file, including empty files."""
    bar_date = col("bar_date")
    is_data = _is_data_line()
    valid_date = when(is_data & col("close_price").isNotNull(), bar_date)
    return (
        _parse_fields(_explode_lines(files, HEADERS), HEADERS)
        .groupBy(
            "file_id",
            "symbol",
            col("bar_date_header").alias("date_column"),
            col("close_price_header").alias("close_column"),
        )
        .agg(
            count_if(is_data).alias("n_lines"),
            count_if(is_data & bar_date.isNull()).alias("n_bad_date"),
            count_if(is_data & bar_date.isNotNull() & valid_date.isNull()).alias(
                "n_bad_close"
            ),
            count(valid_date).alias("n_usable"),
            (count(valid_date) - count_distinct(valid_date)).alias("n_repeated_dates"),
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
        )
    )


def close_points(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each file's close price chart points, numbered in date order, with ``extra_cols``."""
    point_no = row_number().over(
        Window.partitionBy("file_id").orderBy("bar_date", "line_no")
    )
    return filter_valid_lines(parse_lines(files)).select(
        "file_id",
        "symbol",
        point_no.alias("point_no"),
        *extra_cols,
        "bar_date",
        "close_price",
    )


def ohlcv_points(files: DataFrame) -> DataFrame:
    """Unpivot each dated line into one row per OHLCV column in its file. Nulls are chart gaps.

    There is no fallback to the adjusted close, which can fall outside the raw high-low range.
    """
    points = [
        struct(initcap(f"{name}_header").alias("field"), col(name).alias("value"))
        for name in OHLCV
    ]
    return (
        parse_lines(files, {**HEADERS, "close_price": ("close",)})
        .dropna(subset=["bar_date"])
        .select("file_id", "symbol", "line_no", "bar_date", inline(array(*points)))
        .dropna(subset=["field"])
    )


def _parse_column(name: str, text: Column) -> Column:
    return (parse_date(text) if name == "bar_date" else parse_number(text)).alias(name)


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (strip(col("line")) != "")


def _explode_lines(files: DataFrame, headers: Headers) -> DataFrame:
    """Explode files into lines, each with its file's matched headers and column positions.

    Null or empty text still yields one line, which is treated as the header.
    """
    text = regexp_replace(coalesce("csv_text", lit("")), "^\ufeff", "")
    header = split_fields(substring_index("text", "\n", 1))
    matched_headers = {
        f"{column}_header": coalesce(
            *(when(array_contains("names", name), name) for name in candidates)
        )
        for column, candidates in headers.items()
    }
    positions = {
        f"{column}_position": (
            array_position("names", col(f"{column}_header")) - 1
        ).cast("int")
        for column in headers
    }
    lines = posexplode(split("text", "\n")).alias("line_index", "line")
    return (
        files.withColumn("text", text)
        .withColumn("names", transform(header, lambda name: lower(unquote(name))))
        .withColumns(matched_headers)
        .withColumns(positions)
        .select(*FILE_COLUMNS, *matched_headers, *positions, lines)
        .withColumn("line_no", col("line_index") + 1)
    )


def _parse_fields(lines: DataFrame, headers: Headers) -> DataFrame:
    raw_values = {
        name: unquote(get("fields", col(f"{name}_position"))) for name in headers
    }
    typed_values = [_parse_column(name, col(name)) for name in headers]
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    parsed = inline(array(struct(*typed_values)))
    return (
        lines.withColumn("fields", split_fields(col("line")))
        .withColumns(raw_values)
        .select(
            *FILE_COLUMNS,
            *(f"{name}_header" for name in headers),
            "line_no",
            "line",
            parsed,
        )
    )
