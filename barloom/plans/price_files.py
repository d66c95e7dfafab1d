"""Queries for reading, auditing, charting and merging CSV price files."""

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import OHLCV
from barloom.jobs.file_series import FileSeries
from barloom.operators.price_files import (
    audit_files,
    close_points,
    ohlcv_points,
    parse_lines,
)
from barloom.sources.tables import PRICE_FILES
from barloom.sources.workspace import new_run_path


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all price files into a common typed schema, regardless of their column layout."""
    lines = parse_lines(PRICE_FILES.read(spark, data_dir))
    return lines.select("file_id", "symbol", "line_no", "bar_date", *OHLCV)


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's detected date and close columns and rejected line counts by reason."""
    return audit_files(PRICE_FILES.read(spark, data_dir))


def close_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's cleaned close prices for charting, numbered in date order."""
    return close_points(PRICE_FILES.read(spark, data_dir))


def ohlcv_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's OHLCV values in long format for charting, including nulls."""
    return ohlcv_points(PRICE_FILES.read(spark, data_dir))


def merge_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each symbol's files into one stored series and return it, quarantining rejects."""
    store = FileSeries(spark, new_run_path(spark, "file-series"))
    store.rebuild(PRICE_FILES.read(spark, data_dir))
    return store.read()
