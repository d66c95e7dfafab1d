"""Technical indicators and labels for daily bars, queried individually or as a feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.columns import BAR_KEY
from barloom.functions import formulas
from barloom.functions.dates import calendar_parts, midnight
from barloom.jobs.feature_store import FeatureStore, write_features
from barloom.operators.distributions import yearly_change_quantiles
from barloom.operators.features import label_bars
from barloom.operators.indicators import add_indicators, add_smoothed_indicators
from barloom.plans.inputs import daily_bars
from barloom.sources.tables import DAILY_BARS
from barloom.sources.workspace import new_run_path


def price_shape_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's range, typical price, high-to-low ratio and close-to-open ratio."""
    return _select_window_indicators(spark, data_dir, formulas.bar_metrics())


def rolling_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar price channel."""
    return _select_window_indicators(spark, data_dir, formulas.price_channel())


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close price with its 20-bar and 50-bar simple moving averages."""
    averages = (formulas.simple_moving_average(length=length) for length in (20, 50))
    return _select_window_indicators(
        spark, data_dir, *averages, beside=("close_price",)
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar sample standard deviation of the close price."""
    return _select_window_indicators(spark, data_dir, formulas.volatility())


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of volume to its 20-bar moving average."""
    return _select_window_indicators(
        spark, data_dir, formulas.volume_ratio(), beside=("volume",)
    )


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close-to-close return and the open-to-open percentage change."""
    return _select_window_indicators(spark, data_dir, formulas.price_changes())


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar stochastic %K and its 3-bar moving average, %D."""
    return _select_window_indicators(spark, data_dir, formulas.stochastic())


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Bollinger bands, their width and the close's position within them."""
    return _select_window_indicators(spark, data_dir, formulas.bollinger())


def ichimoku_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Ichimoku conversion line, base line and both spans."""
    return _select_window_indicators(spark, data_dir, formulas.ichimoku())


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages of the close price."""
    return _select_smoothed_indicators(spark, data_dir, "ema_12", "ema_26")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return _select_smoothed_indicators(
        spark, data_dir, "macd", "macd_signal", "macd_histogram"
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return _select_smoothed_indicators(spark, data_dir, "rsi")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its 14-bar smoothed average (ATR)."""
    return _select_smoothed_indicators(spark, data_dir, "true_range", "atr")


def label_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar Buy after a fall of over 1%, Sell after a rise of over 1%, otherwise Hold."""
    labelled = label_bars(daily_bars(spark, data_dir))
    return labelled.select(*BAR_KEY, "daily_change_percent", "target", "target_label")


def change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of open-to-open changes per year, across all symbols."""
    return yearly_change_quantiles(daily_changes(spark, data_dir))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension for dashboards, with one row per trading day."""
    trading_days = DAILY_BARS.read(spark, data_dir).select("bar_date").distinct()
    return trading_days.withColumns(calendar_parts(col("bar_date")))


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the full feature table."""
    return write_features(
        DAILY_BARS.read(spark, data_dir), new_run_path(spark, "features")
    )


def refresh_indicator_table(
    spark: SparkSession, data_dir: str, incremental_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Store the feature table and return it refreshed with downloads since ``incremental_from``."""
    downloads = DAILY_BARS.read(spark, data_dir)
    is_new = col("fetched_at") >= midnight(incremental_from)
    store = FeatureStore(spark, new_run_path(spark, "features"))
    store.build(downloads.filter(~is_new))
    store.refresh(downloads.filter(is_new))
    return store.features.read()


def _select_window_indicators(
    spark: SparkSession,
    data_dir: str,
    *indicators: formulas.Indicator,
    beside: tuple[str, ...] = (),
) -> DataFrame:
    columns = [name for indicator in indicators for name in indicator.columns]
    enriched_df = add_indicators(daily_bars(spark, data_dir), *indicators)
    return enriched_df.select(*BAR_KEY, *beside, *columns)


def _select_smoothed_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return add_smoothed_indicators(daily_bars(spark, data_dir)).select(
        *BAR_KEY, *columns
    )
