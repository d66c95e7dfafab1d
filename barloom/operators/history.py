"""Price history selection and data quality checks."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    grouping,
    least,
    lit,
    when,
)

from barloom.columns import BAR_KEY
from barloom.functions.dates import in_look_back
from barloom.functions.series import DAILY
from barloom.operators.versions import (
    has_valid_prices,
    deduplicate_latest,
    get_valid_bars,
)

ANALYSIS_DAYS = 5 * 365
# The longest warm-up of any indicator, in bars.
WARM_UP_BARS = 50


def select_history(
    downloads: DataFrame,
    symbols: DataFrame | Collection[str] | None,
    as_of: date,
    days: int = ANALYSIS_DAYS,
) -> DataFrame:
    """Return the valid bars from the ``days`` days before ``as_of``.

    ``symbols`` is a list, a DataFrame with a ``symbol`` column, or None for all symbols. The date
    and symbol list filters are pushed down to the scan.
    """
    bars = get_valid_bars(downloads.filter(in_look_back(col("bar_date"), as_of, days)))
    if isinstance(symbols, DataFrame):
        return bars.join(symbols, "symbol", "left_semi")
    return bars if symbols is None else bars.filter(col("symbol").isin(list(symbols)))


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report superseded, invalid and suspect row counts and the longest date gap per symbol."""
    is_valid = col("is_valid")
    bar_date = col("bar_date")
    body_cols = ("open_price", "close_price")
    high = col("high_price")
    low = col("low_price")
    is_out_of_range = (greatest(*body_cols) > high) | (least(*body_cols) < low)
    previous_valid_date = F.max(when(is_valid, bar_date)).over(DAILY.earlier)
    return (
        deduplicate_latest(downloads, BAR_KEY, "fetched_at", deliveries=count("*"))
        .withColumn("is_valid", has_valid_prices())
        .withColumn("gap", datediff(bar_date, previous_valid_date))
        .groupBy("symbol")
        .agg(
            F.sum("deliveries").alias("n_delivered"),
            F.sum(col("deliveries") - 1).alias("n_superseded"),
            count_if(~is_valid).alias("n_invalid"),
            count_if(is_valid).alias("n_bars"),
            count_if(is_valid & (coalesce("volume", lit(0)) == 0)).alias("n_no_volume"),
            count_if(is_valid & is_out_of_range).alias("n_inconsistent"),
            F.min(when(is_valid, bar_date)).alias("first_date"),
            F.max(when(is_valid, bar_date)).alias("last_date"),
            F.max(when(is_valid, col("gap"))).alias("longest_gap_days"),
        )
    )


def compute_coverage(
    downloads: DataFrame, watchlist: DataFrame, as_of: date, days: int = ANALYSIS_DAYS
) -> DataFrame:
    """Report history coverage for every symbol in the watchlist or the downloads.

    ``status`` is ``ready``, ``short``, ``missing`` or ``unlisted``.
    """
    bar_date = col("bar_date")
    n_bars = coalesce("n_bars", lit(0))
    covered_date = when(
        has_valid_prices() & in_look_back(bar_date, as_of, days), bar_date
    )
    status = (
        when(col("is_listed").isNull(), "unlisted")
        .when(n_bars == 0, "missing")
        .when(n_bars < WARM_UP_BARS, "short")
        .otherwise("ready")
    )
    return (
        deduplicate_latest(downloads, BAR_KEY, "fetched_at")
        .groupBy("symbol")
        .agg(
            count(covered_date).alias("n_bars"),
            F.min(covered_date).alias("first_date"),
            F.max(covered_date).alias("last_date"),
        )
        .join(
            watchlist.select("symbol", lit(True).alias("is_listed")), "symbol", "full"
        )
        .select(
            "symbol",
            n_bars.alias("n_bars"),
            "first_date",
            "last_date",
            status.alias("status"),
        )
    )


def count_by_symbol(df: DataFrame) -> DataFrame:
    """Return the row count and date range per symbol, plus a grand total flagged ``is_total``."""
    return df.rollup("symbol").agg(
        (grouping("symbol") == 1).alias("is_total"),
        count("*").alias("n_rows"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
