"""Cleaned inputs and default dates shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.series import INTRADAY
from barloom.operators.features import (
    build_design_matrix,
    build_feature_table,
    label_bars,
)
from barloom.operators.versions import get_valid_bars, get_valid_signals
from barloom.sources.sizing import repartition_by_symbol, repartition_for_dedup
from barloom.sources.store import BY_MONTH, StoredTable
from barloom.sources.tables import DAILY_BARS, INTRADAY_BARS, TRADE_SIGNALS
from barloom.sources.workspace import new_run_path

# Default end date for lookback windows. A fixed date keeps results reproducible.
AS_OF = date(2025, 6, 30)
# Saved models train on rows before this date and score rows on or after it.
FIRST_SCORED_DAY = date(2025, 4, 1)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid daily bars, deduplicated by symbol and date."""
    return get_valid_bars(repartition_for_dedup(DAILY_BARS.read(spark, data_dir)))


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid one-second bars, deduplicated by symbol and timestamp."""
    return get_valid_bars(INTRADAY_BARS.read(spark, data_dir), INTRADAY)


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trade signals with a valid close price, deduplicated by symbol and date."""
    return get_valid_signals(TRADE_SIGNALS.read(spark, data_dir))


def snapshot_labels(spark: SparkSession, data_dir: str) -> StoredTable:
    """Snapshot the current bar labels, partitioned by month, for repeated streaming lookups."""
    schema = "symbol string, bar_date date, target int"
    labels = StoredTable(
        spark, new_run_path(spark, "labels"), "labels", schema, BY_MONTH
    )
    labels.overwrite(label_bars(daily_bars(spark, data_dir)))
    return labels


def load_design_matrix(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Load the features and label of every bar with no missing indicators."""
    return build_design_matrix(
        build_feature_table(repartition_by_symbol(daily_bars(spark, data_dir))),
        *extra_cols
    )
