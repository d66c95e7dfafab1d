"""Loading, storing and auditing the daily price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.columns import BAR_KEY, OHLCV, PRICE_METRICS
from barloom.functions import formulas
from barloom.functions.dates import midnight
from barloom.jobs.bar_store import BarStore
from barloom.jobs.price_history import PriceHistory
from barloom.operators.history import (
    ANALYSIS_DAYS,
    audit_downloads,
    count_by_symbol,
    compute_coverage,
    select_history,
)
from barloom.operators.indicators import add_indicators
from barloom.plans.inputs import AS_OF, daily_bars
from barloom.sources.tables import DAILY_BARS, WATCHLIST
from barloom.sources.workspace import new_run_path


def load_price_history(
    spark: SparkSession,
    data_dir: str,
    symbols: list[str] | None = None,
    as_of: date = AS_OF,
    days: int = ANALYSIS_DAYS,
) -> DataFrame:
    """Load bars with the four price metrics for ``symbols`` or the watchlist (default: 5 years)."""
    selected_symbols = WATCHLIST.read(spark, data_dir) if symbols is None else symbols
    bars = select_history(
        DAILY_BARS.read(spark, data_dir), selected_symbols, as_of, days
    )
    enriched_df = add_indicators(bars, formulas.price_channel(), formulas.bar_metrics())
    return enriched_df.select(*BAR_KEY, *OHLCV, *PRICE_METRICS)


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid bars, quarantine the invalid ones, and return the stored bars."""
    store = BarStore(spark, new_run_path(spark, "ingest"))
    store.ingest(DAILY_BARS.read(spark, data_dir))
    return store.bars.read()


def upsert_daily_bars(
    spark: SparkSession,
    data_dir: str,
    incremental_from: date = date(2025, 1, 1),
    late_batch_end: date = date(2025, 4, 1),
) -> DataFrame:
    """Load the initial history, upsert two incremental batches, and return the table.

    Downloads from ``incremental_from`` to ``late_batch_end`` merge last, as a late-arriving batch.
    """
    downloads = DAILY_BARS.read(spark, data_dir)
    is_initial = col("fetched_at") < midnight(incremental_from)
    is_recent = col("fetched_at") >= midnight(late_batch_end)
    history = PriceHistory(spark, new_run_path(spark, "upsert"))
    history.start(downloads.filter(is_initial))
    history.merge(downloads.filter(is_recent))
    history.merge(downloads.filter(~is_initial & ~is_recent))
    return history.table.read()


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report superseded, invalid and suspect downloads and date gaps for each symbol."""
    return audit_downloads(DAILY_BARS.read(spark, data_dir))


def watchlist_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which watchlist symbols have enough history for analysis, and flag unlisted ones."""
    return compute_coverage(
        DAILY_BARS.read(spark, data_dir), WATCHLIST.read(spark, data_dir), as_of
    )


def bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of valid bars per symbol and in total."""
    return count_by_symbol(daily_bars(spark, data_dir))
