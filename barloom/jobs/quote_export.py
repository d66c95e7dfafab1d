"""Export unadjusted watchlist quotes as CSV: one file per symbol, and one combined dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barloom.columns import BAR_KEY, OHLCV
from barloom.operators.quotes import EXPORT_DAYS, get_watchlist_quotes
from barloom.sources.csv_files import (
    label_written_files,
    read_csv,
    read_labels,
    write_csv,
    write_csv_per_symbol,
)
from barloom.sources.workspace import materialize

PER_SYMBOL_DIR = "quotes_per_symbol"
COMBINED_DIR = "quotes_combined"
LABELS_DIR = "quote_labels"
# Maps column names to CSV headers, in export order.
HEADERS = {
    "bar_date": "date",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "volume": "volume",
    "symbol": "symbol",
}
CSV_SCHEMA = "date date, open double, high double, low double, close double, volume bigint, symbol string"


def export_quotes(
    raw_quotes: DataFrame,
    watchlist: DataFrame,
    output_dir: str,
    as_of: date,
    days: int = EXPORT_DAYS,
    combined: bool = True,
) -> None:
    """Write quotes to ``PER_SYMBOL_DIR`` and optionally ``COMBINED_DIR``, overwriting on rerun."""
    quotes = get_watchlist_quotes(raw_quotes, watchlist, as_of, days)
    export_df = quotes.select(*HEADERS).withColumnsRenamed(HEADERS)
    if combined:
        export_df = materialize(export_df)
        write_csv(export_df, output_dir, COMBINED_DIR, ["symbol", "date"])
    write_csv_per_symbol(export_df, output_dir, PER_SYMBOL_DIR, "date")


def export_labels(watchlist: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``PER_SYMBOL_DIR`` file-to-symbol mapping to ``LABELS_DIR`` and read it back."""
    labels = label_written_files(watchlist, f"{output_dir}/{PER_SYMBOL_DIR}")
    return read_labels(
        watchlist.sparkSession, write_csv(labels, output_dir, LABELS_DIR, ["file"])
    )


def read_export(spark: SparkSession, output_dir: str, subdir: str) -> DataFrame:
    """Read ``PER_SYMBOL_DIR`` or ``COMBINED_DIR`` back as bars."""
    header_to_column = {header: column for column, header in HEADERS.items()}
    export_df = read_csv(spark, f"{output_dir}/{subdir}", CSV_SCHEMA)
    return export_df.withColumnsRenamed(header_to_column).select(*BAR_KEY, *OHLCV)


def summarize_export(export_df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the exported counts and date range per watchlist entry, plus the total row count."""
    stats = export_df.groupBy("symbol").agg(
        count("*").alias("n_rows"),
        count("close_price").alias("n_closes"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
    summary = materialize(
        watchlist.join(stats, "symbol", "left").fillna(0, ["n_rows", "n_closes"])
    )
    return summary.withColumn("total_rows", summary.agg(F.sum("n_rows")).scalar())
