"""Indicators over intraday series, of which a single one may be too long for a task."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    sequence,
    when,
)

from barloom.functions import formulas
from barloom.functions.numbers import sum_columns
from barloom.functions.series import INTRADAY, Series
from barloom.operators.indicators import (
    AVERAGES,
    IndicatorPeriods,
    add_indicators,
    update_smoother_state,
    indicators_from_smoother_state,
    relative_strength,
    span_alpha,
)
from barloom.sources.workspace import materialize

# With a short look-back this stays below the 4,096 rows that a window buffers in plain memory.
MIN_SEGMENT_ROWS = 4000
# Segments are at least this many times their look-back, which limits the repeated work.
SEGMENT_TO_LOOK_BACK_RATIO = 4
# Most series fit into one such segment, and then need no pass for their borders.
SMOOTHING_SEGMENT_ROWS = 40_000


def apply_in_segments(
    bars: DataFrame,
    compute: Callable[[DataFrame, Series], DataFrame],
    look_back: int,
    series: Series = INTRADAY,
    segment_rows: int | None = None,
) -> DataFrame:
    """Run ``compute`` over series of any length, with a fixed number of rows per window partition.

    Each series is divided into segments of ``segment_rows`` bars. A segment also gets copies of
    the ``look_back`` bars before it, which are dropped again afterwards. So the result is that of
    the undivided series, provided that no row depends on more than ``look_back`` earlier ones.
    """
    size = segment_rows or max(MIN_SEGMENT_ROWS, SEGMENT_TO_LOOK_BACK_RATIO * look_back)
    segments = _split_into_segments(bars, series, size, look_back)
    return _drop_overlap_rows(compute(segments, series.within("_segment")))


def number_rows(bars: DataFrame, series: Series, name: str) -> DataFrame:
    """Number each series from 0 without sorting it in one place, and add its ``_series_rows``.

    Bars are ranked within their day; only the daily counts are accumulated along the series. They
    are joined to the bars where the ranking left them. Both steps read one checkpoint.
    """
    days = Series(series.keys, "_day")
    in_day = series.within("_day")
    bars = materialize(bars).withColumn("_day", col(series.order).cast("date"))
    offsets = (
        bars.groupBy(*in_day.keys)
        .count()
        .select(
            *in_day.keys,
            (F.sum("count").over(days.so_far) - col("count")).alias("_before"),
            F.sum("count").over(days.whole).alias("_series_rows"),
        )
    )
    return (
        bars.withColumn("_in_day", in_day.row_no() - 1)
        .join(offsets.hint("shuffle_hash"), list(in_day.keys))
        .withColumn(name, col("_before") + col("_in_day"))
        .drop("_day", "_before", "_in_day")
    )


def add_segmented_window_indicators(
    bars: DataFrame, segment_rows: int | None = None
) -> DataFrame:
    """Add averages, channel, Bollinger bands, stochastic and volume ratio to intraday bars."""
    longest = 50

    def compute(segments: DataFrame, series: Series) -> DataFrame:
        return add_indicators(
            segments,
            formulas.simple_moving_average(series, 20),
            formulas.simple_moving_average(series, longest),
            formulas.price_channel(series),
            formulas.bollinger(series),
            formulas.stochastic(series),
            formulas.volume_ratio(series),
        )

    return apply_in_segments(bars, compute, longest - 1, segment_rows=segment_rows)


def add_segmented_smoothed_indicators(
    bars: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
    segment_rows: int | None = None,
) -> DataFrame:
    """Add the recursive indicators to intraday bars, as one pass over each series would.

    The recursions are linear. So each segment first sums up what its own bars add, a pass over
    these summaries gives the state at every border, and each segment continues from there.
    """
    size = segment_rows or SMOOTHING_SEGMENT_ROWS
    if size < periods.slow:
        raise ValueError(f"A segment needs at least {periods.slow} rows")
    segments = _split_into_segments(bars, INTRADAY, size, 1)
    series = INTRADAY.within("_segment")

    def advance(rows: DataFrame, start: Callable[[str], Column]) -> DataFrame:
        carried = {
            name: when(col("_is_copy"), start(name)) for name in (*AVERAGES, "strength")
        }
        numbered = rows.withColumns({"bar_no": col("_position") + 1, **carried})
        return update_smoother_state(numbered, series, periods)

    followed = segments.filter((col("_segment") + 1) * size < col("_series_rows"))
    borders = _segment_initial_states(
        advance(followed, lambda _: lit(0.0)), periods, size
    )
    continued = advance(
        segments.join(borders.hint("shuffle_hash"), [*series.keys], "left"), col
    )
    return indicators_from_smoother_state(_drop_overlap_rows(continued), periods)


def _split_into_segments(
    bars: DataFrame, series: Series, size: int, look_back: int
) -> DataFrame:
    home = floor(col("_position") / size)
    last_reached = floor((col("_position") + look_back) / size)
    return (
        number_rows(bars, series, "_position")
        .withColumn("_segment", explode(sequence(home, last_reached)))
        .withColumn("_is_copy", col("_segment") != home)
    )


def _drop_overlap_rows(segments: DataFrame) -> DataFrame:
    return segments.filter("NOT _is_copy").drop(
        "_position", "_series_rows", "_segment", "_is_copy"
    )


def _segment_initial_states(
    from_zero: DataFrame, periods: IndicatorPeriods, size: int
) -> DataFrame:
    """The state with which each segment begins, given segments that each began from zero."""
    chain = Series(INTRADAY.keys, "_segment")
    close = col("close_price")
    moved = ~close.eqNullSafe(INTRADAY.within("_segment").previous(close)) & ~col(
        "_is_copy"
    )
    ends = (
        from_zero.withColumn("moved_at", when(moved, col("_position") % size + 1))
        .groupBy(*chain.keys, "_segment")
        .agg(
            *(max_by(name, "bar_no").alias(name) for name in AVERAGES),
            *(
                max_by(f"mean_{side}", "moved_at").alias(side)
                for side in ("gain", "loss")
            ),
            F.max("moved_at").alias("moved_at"),
        )
    )
    terms: dict[str, list[Column]] = {name: [] for name in AVERAGES}
    passed_on, back = np.eye(len(AVERAGES)), 0
    while passed_on.any():
        for to, source in np.argwhere(passed_on):
            earlier = lag(AVERAGES[source], back, 0.0).over(chain.window)
            terms[AVERAGES[to]].append(earlier * float(passed_on[to, source]))
        back += 1
        passed_on = np.linalg.matrix_power(_transition_matrix(periods), back * size)

    fading = F.pow(1 - 1 / periods.rsi, "moved_at")
    at_last_move = relative_strength(
        *(
            col(side) + chain.previous(f"mean_{side}", 0.0) * fading
            for side in ("gain", "loss")
        )
    )
    return ends.withColumns(
        {name: sum_columns(parts) for name, parts in terms.items()}
    ).select(
        *chain.keys,
        *AVERAGES,
        last(at_last_move, ignorenulls=True).over(chain.so_far).alias("strength"),
        (col("_segment") + 1).alias("_segment"),
    )


def _transition_matrix(periods: IndicatorPeriods) -> np.ndarray:
    """What the ``AVERAGES`` pass on to each other from one bar to the next."""
    fast, slow, signal = map(span_alpha, (periods.fast, periods.slow, periods.signal))
    alphas = np.array(
        [fast, slow, 1 / periods.rsi, 1 / periods.rsi, 1 / periods.atr, signal]
    )
    step = np.diag(1 - alphas)
    step[-1, :2] = signal * (1 - fast), -signal * (1 - slow)
    return step
