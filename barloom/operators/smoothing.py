"""Exponential smoothing using native window sums, in linear time and without Python workers.

With ``d = 1 - alpha``, the recurrence ``y[t] = d * y[t-1] + alpha * x[t]`` unrolls to

    y[t] = d**t * sum(alpha * x[i] / d**i for i <= t)

which is a running sum. ``d**t`` would underflow a double on a long series, so ``t`` is measured
from the midpoint of fixed-length blocks, and each block adds the carry-over from preceding
blocks. The lookback covers every block whose weight has not yet underflowed to exactly zero.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, max_by, when

from barloom.functions.series import Series

# exp(-746) is 0.0 in double precision.
UNDERFLOW_EXPONENT = 746
# Scale factors stay within exp(+-460), about 1e+-200, which leaves headroom for the values.
SCALE_EXPONENT = 460


@dataclass(frozen=True)
class SmoothingSpec:
    """A smoothing recurrence, seeded with the mean of ``seed_rows`` values from ``first_row`` on.

    To resume an earlier run, start from that run's last row and pass its result as ``carried``.
    """

    value: Column
    alpha: float
    first_row: int = 1
    seed_rows: int = 1
    carried: Column | None = None

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"alpha must lie strictly between 0 and 1, not {self.alpha}"
            )

    @property
    def decay(self) -> float:
        """The weight applied to the previous row's smoothed value."""
        return 1 - self.alpha

    @property
    def seeded_on(self) -> int:
        """The row number of the first valid result, where the seed is complete."""
        return self.first_row + self.seed_rows - 1

    def contribution(self, row_no: Column) -> Column:
        """Return a row's weighted term. After decay, the seed terms sum to the seed rows' mean."""
        seed_weight = F.pow(self.decay, row_no - self.seeded_on) / self.seed_rows
        term = (
            when(row_no > self.seeded_on, self.value * self.alpha)
            .when(row_no >= self.first_row, self.value * seed_weight)
            .otherwise(0.0)
        )
        return term if self.carried is None else coalesce(self.carried, term)


def underflow_horizon(alpha: float) -> int:
    """Return the number of rows after which a weight underflows to zero in double precision."""
    return math.ceil(UNDERFLOW_EXPONENT / -math.log1p(-alpha))


def smooth(
    rows: DataFrame,
    series: Series,
    row_no: Column,
    *stages: Mapping[str, SmoothingSpec],
) -> DataFrame:
    """Add one smoothed column per spec. Values are only partial sums until the seed is complete.

    ``row_no`` counts from the start of each series, and values must be non-null from ``first_row``
    on. A stage may smooth the output of earlier stages. Stages share one sort and add no shuffle.
    """
    max_alpha = max(spec.alpha for stage in stages for spec in stage.values())
    half_length = max(1, int(SCALE_EXPONENT / -math.log1p(-max_alpha)))
    length = 2 * half_length
    rows = rows.withColumns(
        {
            "_block": floor((row_no - 1) / length),
            "_step": (row_no - 1) % length - half_length,
        }
    )
    for stage in stages:
        rows = _smooth_blocks(rows, series, row_no, stage, length)
    return rows.drop("_block", "_step")


def _smooth_blocks(
    rows: DataFrame,
    series: Series,
    row_no: Column,
    stage: Mapping[str, SmoothingSpec],
    length: int,
) -> DataFrame:
    running_window = series.within("_block").so_far
    block_window = Window.partitionBy(*series.keys).orderBy("_block")
    scales, local_sums, results = {}, {}, {}
    for name, spec in stage.items():
        scale = col(f"_scale_{name}")
        local_sum = col(f"_own_{name}")
        scales[f"_scale_{name}"] = F.pow(spec.decay, "_step")
        scaled_sum = F.sum(spec.contribution(row_no) / scale).over(running_window)
        local_sums[f"_own_{name}"] = scaled_sum * scale
        decay_in_block = scale * spec.decay ** (length // 2 + 1)
        result = local_sum
        for lag in range(1, math.ceil(underflow_horizon(spec.alpha) / length) + 1):
            block_end = max_by(local_sum, "_step").over(
                block_window.rangeBetween(-lag, -lag)
            )
            carry_over = coalesce(block_end, lit(0.0)) * spec.decay ** (
                length * (lag - 1)
            )
            result += carry_over * decay_in_block
        results[name] = result
    for columns in (scales, local_sums, results):
        rows = rows.withColumns(columns)
    return rows.drop(*scales, *local_sums)
