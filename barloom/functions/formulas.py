"""Rolling-window indicators, applied to bars by ``operators.indicators.add_indicators``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from barloom.functions.series import DAILY, Series
from barloom.functions.signals import percent_change


@dataclass(frozen=True)
class Indicator:
    """An indicator's output ``columns`` and the window expressions (``windows``) they depend on.

    Window expressions are named after what they compute, so indicators share identical ones.
    """

    windows: dict[str, Column]
    columns: dict[str, Column]


class _WindowRegistry(dict[str, Column]):
    """Named window expressions, registered as an indicator's formula is built."""

    def __init__(self, series: Series) -> None:
        super().__init__()
        self.series = series

    def named(self, name: str, window_expr: Column) -> Column:
        self[name] = window_expr
        return col(name)

    def previous(self, column: str) -> Column:
        return self.named(f"_previous_{column}", self.series.previous(column))

    def up_to(
        self, agg_fn: Callable[[str], Column], column: str, length: int
    ) -> Column:
        """Aggregate the last ``length`` prices, allowing a partial window."""
        window_expr = agg_fn(column).over(self.series.last(length))
        return self.named(f"_{agg_fn.__name__}_{column}_{length}", window_expr)

    def full(self, agg_fn: Callable[[str], Column], column: str, length: int) -> Column:
        """Like ``up_to``, but null until the window is full. Valid bars have no null prices."""
        bar_no = self.named("_bar_no", self.series.row_no())
        return when(bar_no >= length, self.up_to(agg_fn, column, length))


def bar_metrics() -> Indicator:
    """Compute each bar's range, typical price, and high/low and close/open ratios."""
    high = col("high_price")
    low = col("low_price")
    close = col("close_price")
    return Indicator(
        {},
        {
            "price_range": high - low,
            "typical_price": (high + low + close) / 3,
            "high_low_ratio": try_divide(high, low),
            "close_open_ratio": try_divide(close, "open_price"),
        },
    )


def price_channel(series: Series = DAILY, length: int = 20) -> Indicator:
    """Compute the highest high and the lowest low of the last ``length`` bars."""
    windows = _WindowRegistry(series)
    highest = windows.full(F.max, "high_price", length)
    lowest = windows.full(F.min, "low_price", length)
    return Indicator(
        windows, {"highest_price_period": highest, "lowest_price_period": lowest}
    )


def price_changes(series: Series = DAILY) -> Indicator:
    """Compute the close-to-close return as a fraction and the open-to-open change in percent."""
    windows = _WindowRegistry(series)
    close_ratio = try_divide("close_price", windows.previous("close_price"))
    change = percent_change(col("open_price"), windows.previous("open_price"))
    return Indicator(
        windows, {"daily_return": close_ratio - 1, "daily_change_percent": change}
    )


def simple_moving_average(series: Series = DAILY, length: int = 20) -> Indicator:
    """Compute the mean of the last ``length`` closes as ``sma_<length>``."""
    windows = _WindowRegistry(series)
    mean = windows.full(F.sum, "close_price", length) / length
    return Indicator(windows, {f"sma_{length}": mean})


def volatility(series: Series = DAILY, length: int = 20) -> Indicator:
    """Compute the sample standard deviation of the last ``length`` closes."""
    windows = _WindowRegistry(series)
    sum_of_squares = windows.full(var_pop, "close_price", length) * length
    return Indicator(
        windows, {"stddev": sqrt(try_divide(sum_of_squares, lit(length - 1)))}
    )


def volume_ratio(series: Series = DAILY, length: int = 20) -> Indicator:
    """Compute the rolling mean volume (null if any is missing) and the volume-to-mean ratio."""
    windows = _WindowRegistry(series)
    mean = windows.named(
        f"_mean_volume_{length}", series.rolling(avg, "volume", length)
    )
    return Indicator(
        windows, {"volume_sma": mean, "volume_ratio": try_divide("volume", mean)}
    )


def stochastic(
    series: Series = DAILY, length: int = 14, signal_length: int = 3
) -> Indicator:
    """Compute stochastic %K (null if the high-low range is zero) and its moving average, %D."""
    windows = _WindowRegistry(series)
    highest = windows.full(F.max, "high_price", length)
    lowest = windows.full(F.min, "low_price", length)
    stoch_k = try_divide(100 * (col("close_price") - lowest), highest - lowest)
    return Indicator(
        windows,
        {"stoch_k": stoch_k, "stoch_d": series.rolling(avg, stoch_k, signal_length)},
    )


def bollinger(
    series: Series = DAILY, length: int = 20, deviations: float = 2.0
) -> Indicator:
    """Compute bands at ``deviations`` population standard deviations, plus bandwidth and %B."""
    windows = _WindowRegistry(series)
    middle = windows.full(F.sum, "close_price", length) / length
    band_offset = deviations * sqrt(windows.full(var_pop, "close_price", length))
    upper = middle + band_offset
    lower = middle - band_offset
    return Indicator(
        windows,
        {
            "bb_upper": upper,
            "bb_middle": middle,
            "bb_lower": lower,
            "bb_width": try_divide(upper - lower, middle) * 100,
            "bb_percent": try_divide(col("close_price") - lower, upper - lower),
        },
    )


def ichimoku(
    series: Series = DAILY, fast: int = 9, slow: int = 26, span: int = 52
) -> Indicator:
    """Compute the conversion line, base line and both cloud spans, with no forward shift.

    Span B uses a partial window until ``span`` bars are available.
    """
    windows = _WindowRegistry(series)
    conversion, base, span_b = (
        (rolling(F.max, "high_price", length) + rolling(F.min, "low_price", length)) / 2
        for rolling, length in (
            (windows.full, fast),
            (windows.full, slow),
            (windows.up_to, span),
        )
    )
    return Indicator(
        windows,
        {
            "ichimoku_tenkan": conversion,
            "ichimoku_kijun": base,
            "ichimoku_senkou_a": (conversion + base) / 2,
            "ichimoku_senkou_b": span_b,
        },
    )


def true_range(previous_close: Column) -> Column:
    """Compute the true range, falling back to high minus low if the previous close is null."""
    high = col("high_price")
    low = col("low_price")
    return greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )
