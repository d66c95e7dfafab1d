"""Deduplication and validation of feeds that contain duplicate and corrected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, when

from barloom.columns import BAR_KEY, PRICE_COLUMNS
from barloom.functions.numbers import all_of, finite_or_null, is_finite, is_valid_price
from barloom.functions.series import DAILY, Series


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], version: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` per key. Tied rows must be exact duplicates.

    Uses a hash aggregate rather than a ranking window, so a hot key's versions are partially
    aggregated before the shuffle, and a skewed symbol is distributed by the other key columns.
    ``extra_aggs`` adds named aggregates computed over all versions.
    """
    latest_values = {
        name: max_by(name, version) for name in df.columns if name not in keys
    }
    aggregates = {**latest_values, version: F.max(version), **extra_aggs}
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def has_valid_prices() -> Column:
    """Return a non-null predicate that is true if all four prices are finite and positive."""
    return coalesce(
        all_of(is_valid_price(col(name)) for name in PRICE_COLUMNS), lit(False)
    )


def get_valid_bars(downloads: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return each bar's latest download if it is valid, with no fallback to older versions."""
    return deduplicate_latest(
        downloads, (*series.keys, series.order), "fetched_at"
    ).filter(has_valid_prices())


def get_rejected_bars(bars: DataFrame) -> DataFrame:
    """Return bars with an invalid price, with every validation error listed in ``reason``."""
    errors = [
        when(col(name).isNull(), f"{name} is missing")
        .when(~is_finite(col(name)), f"{name} is not finite")
        .when(col(name) <= 0, f"{name} is not positive")
        for name in PRICE_COLUMNS
    ]
    return bars.filter(~has_valid_prices()).withColumn(
        "reason", concat_ws("; ", *errors)
    )


def get_valid_signals(signals: DataFrame) -> DataFrame:
    """Return the latest signal per symbol and day if it has a valid close price to fill at."""
    return deduplicate_latest(signals, BAR_KEY, "issued_at").filter(
        is_valid_price(col("close_price"))
    )


def null_non_finite(df: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Replace NaN and infinite values with nulls, keeping every row."""
    return df.withColumns({name: finite_or_null(col(name)) for name in columns})
