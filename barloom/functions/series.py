"""Window expressions over keyed time series."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import count, lag, row_number, when


@dataclass(frozen=True)
class Series:
    """A time series definition: partition columns (``keys``) and a time column (``order``).

    Frames are row-based rather than time-based, so weekends and trading halts leave no gaps. Spark
    processes each series in a single task. That suits daily bars, which number at most a few
    thousand per symbol; ``operators.long_series`` distributes longer series across many tasks.
    """

    keys: tuple[str, ...] = ("symbol",)
    order: str = "bar_date"

    def within(self, *keys: str) -> "Series":
        """Return a series further partitioned by ``keys``."""
        return Series((*self.keys, *keys), self.order)

    @cached_property
    def window(self) -> WindowSpec:
        """Time-ordered window for ranking and offset functions."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        """Cumulative frame up to and including the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def earlier(self) -> WindowSpec:
        """Frame of all preceding rows, excluding the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        """Unbounded frame, ordered by time so floating-point sums are exactly reproducible."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, length: int) -> WindowSpec:
        """Return a frame of up to ``length`` rows ending at the current row."""
        return self.window.rowsBetween(1 - length, Window.currentRow)

    def row_no(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.window)

    def previous(self, column: Column | str, default: float | None = None) -> Column:
        """Return the previous row's value, or ``default`` on the first row."""
        return lag(column, 1, default).over(self.window)

    def rolling(
        self, agg_fn: Callable[..., Column], column: Column | str, length: int
    ) -> Column:
        """Aggregate the last ``length`` values; null if the window is partial or contains nulls."""
        frame = self.last(length)
        return when(count(column).over(frame) == length, agg_fn(column).over(frame))


DAILY = Series()
INTRADAY = Series(order="bar_time")
