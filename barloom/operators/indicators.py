"""Technical indicators over valid bars, one row per series and time.

All windows of a ``Series`` share one shuffle, and Spark prunes those that are not selected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, last, lit, try_divide, when

from barloom.functions.formulas import Indicator, true_range
from barloom.functions.series import DAILY, Series
from barloom.operators.smoothing import SmoothingSpec, smooth

AVERAGES = (
    "fast_average",
    "slow_average",
    "mean_gain",
    "mean_loss",
    "mean_range",
    "macd_average",
)
# Schema of the state needed, along with a bar's close, to resume the recursive indicators from it.
SMOOTHER_STATE = {
    "bar_no": "bigint",
    **dict.fromkeys((*AVERAGES, "strength"), "double"),
}


def add_indicators(bars: DataFrame, *indicators: Indicator) -> DataFrame:
    """Add rolling-window indicator columns, evaluating all their windows in one pass."""
    windows, columns = {}, {}
    for indicator in indicators:
        windows |= indicator.windows
        columns |= indicator.columns
    return bars.withColumns(windows).withColumns(columns).drop(*windows)


def span_alpha(span: int) -> float:
    """Return the smoothing factor of an exponential moving average (EMA) over ``span`` bars."""
    return 2 / (span + 1)


@dataclass(frozen=True)
class IndicatorPeriods:
    """The periods, in bars, of the recursive indicators."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    rsi: int = 14
    atr: int = 14


def add_smoothed_indicators(
    bars: DataFrame,
    series: Series = DAILY,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Add the fast and slow EMAs, the three MACD lines, RSI, true range and ATR.

    They are computed together because they share sorts; select the ones you need. Each is null
    during its warm-up period, except ATR, which is 0.
    """
    null_state = {name: lit(None).cast(dtype) for name, dtype in SMOOTHER_STATE.items()}
    numbered = bars.withColumns({**null_state, "bar_no": series.row_no()})
    return indicators_from_smoother_state(
        update_smoother_state(numbered, series, periods), periods
    )


def update_smoother_state(
    bars: DataFrame,
    series: Series = DAILY,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Compute the ``SMOOTHER_STATE`` after each numbered bar and add its ``true_range``.

    Each series must start either at bar 1 or at a bar whose state is already populated.
    """
    close = col("close_price")
    previous_close = col("_previous_close")
    change = close - previous_close
    macd = col("fast_average") - col("slow_average")

    def build_spec(
        name: str, value: Column, alpha: float, **seed: int
    ) -> dict[str, SmoothingSpec]:
        return {name: SmoothingSpec(value, alpha, carried=col(name), **seed)}

    price_specs = {
        **build_spec("fast_average", close, span_alpha(periods.fast)),
        **build_spec("slow_average", close, span_alpha(periods.slow)),
        **build_spec("mean_gain", greatest(change, lit(0.0)), 1 / periods.rsi),
        **build_spec("mean_loss", greatest(-change, lit(0.0)), 1 / periods.rsi),
        **build_spec(
            "mean_range", col("true_range"), 1 / periods.atr, seed_rows=periods.atr
        ),
    }
    macd_spec = build_spec(
        "macd_average", macd, span_alpha(periods.signal), first_row=periods.slow
    )
    # While the close is unchanged, gain and loss decay at the same rate until both underflow.
    # Compute their ratio only when the close changes, and forward-fill it.
    close_changed = ~close.eqNullSafe(previous_close)
    updated_rsi = when(
        close_changed, relative_strength(col("mean_gain"), col("mean_loss"))
    )
    rsi = last(coalesce("strength", updated_rsi), ignorenulls=True).over(series.so_far)
    return (
        bars.withColumn("_previous_close", series.previous(close))
        .withColumn("true_range", true_range(previous_close))
        .transform(smooth, series, col("bar_no"), price_specs, macd_spec)
        .withColumn("strength", rsi)
        .drop("_previous_close")
    )


def indicators_from_smoother_state(
    bars: DataFrame, periods: IndicatorPeriods = IndicatorPeriods()
) -> DataFrame:
    """Replace the ``SMOOTHER_STATE`` columns with the indicators derived from them."""
    bar_no = col("bar_no")
    fast = col("fast_average")
    slow = col("slow_average")
    signal = when(bar_no >= periods.slow + periods.signal - 1, col("macd_average"))
    indicators = {
        f"ema_{periods.fast}": when(bar_no >= periods.fast, fast),
        f"ema_{periods.slow}": when(bar_no >= periods.slow, slow),
        "macd": when(bar_no >= periods.slow, fast - slow),
        "macd_signal": signal,
        "macd_histogram": fast - slow - signal,
        "rsi": when(bar_no >= periods.rsi, col("strength")),
        "atr": when(bar_no >= periods.atr, col("mean_range")).otherwise(0.0),
    }
    return bars.withColumns(indicators).drop(*SMOOTHER_STATE)


def relative_strength(gain: Column, loss: Column) -> Column:
    """Return the RSI for a smoothed gain and loss, or 100 if the loss is zero."""
    return when(loss == 0, 100.0).otherwise(100 - 100 / (1 + try_divide(gain, loss)))
