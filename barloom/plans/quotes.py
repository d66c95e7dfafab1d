"""Queries for exporting and adjusting raw quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.close_series import read_close_series
from barloom.jobs.quote_export import (
    COMBINED_DIR,
    PER_SYMBOL_DIR,
    export_labels,
    export_quotes,
    read_export,
    summarize_export,
)
from barloom.operators.features import build_feature_table
from barloom.operators.quotes import (
    adjust_quotes,
    build_adjusted_bars,
    get_latest_quotes,
)
from barloom.plans.inputs import AS_OF
from barloom.sources.tables import RAW_QUOTES, WATCHLIST
from barloom.sources.workspace import new_run_path


def export_quotes_per_symbol(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export two years of quotes as one CSV per watchlist symbol, and read the files back."""
    export_dir = new_run_path(spark, "quotes")
    watchlist = WATCHLIST.read(spark, data_dir)
    export_quotes(
        RAW_QUOTES.read(spark, data_dir), watchlist, export_dir, as_of, combined=False
    )
    return read_export(spark, export_dir, PER_SYMBOL_DIR)


def export_quotes_combined(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export quotes per symbol and as a combined dataset, and summarize the combined export."""
    export_dir = new_run_path(spark, "quotes")
    watchlist = WATCHLIST.read(spark, data_dir)
    export_quotes(RAW_QUOTES.read(spark, data_dir), watchlist, export_dir, as_of)
    return summarize_export(read_export(spark, export_dir, COMBINED_DIR), watchlist)


def exported_close_series(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Export quotes per symbol with a list of labels, and read back their close price series."""
    export_dir = new_run_path(spark, "quotes")
    watchlist = WATCHLIST.read(spark, data_dir)
    export_quotes(
        RAW_QUOTES.read(spark, data_dir), watchlist, export_dir, as_of, combined=False
    )
    return read_close_series(
        f"{export_dir}/{PER_SYMBOL_DIR}",
        export_labels(watchlist, export_dir),
        export_dir,
    )


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest quotes to bars adjusted for splits and dividends."""
    return adjust_quotes(get_latest_quotes(RAW_QUOTES.read(spark, data_dir)))


def adjusted_quote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build watchlist features from adjusted quotes, so splits do not appear as price drops."""
    quotes = RAW_QUOTES.read(spark, data_dir)
    watchlist = WATCHLIST.read(spark, data_dir)
    return build_feature_table(build_adjusted_bars(quotes, watchlist))
