"""Approximate market-wide quantiles, using mergeable sketches to avoid a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    percentile_approx,
    posexplode,
    year,
)

from barloom.columns import FEATURES

# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000
PERCENTILE_LEVELS = (1, 5, 25, 50, 75, 95, 99)


def feature_cut_points(scaled_df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Return the ``num_bins - 1`` cut points that split each feature into equal-frequency bins."""
    levels = [i / num_bins for i in range(1, num_bins)]
    values_df = scaled_df.unpivot([], list(FEATURES), "feature", "value")
    return _quantiles(values_df, "feature", levels).select(
        "feature",
        (col("level_no") + 1).alias("cut_no"),
        col("n_values").alias("n_rows"),
        col("quantile").alias("cut_value"),
    )


def yearly_change_quantiles(
    changes: DataFrame, percentiles: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """The spread of ``daily_change_percent`` per year, to hold against the label thresholds."""
    values_df = changes.select(
        year("bar_date").alias("year"), col("daily_change_percent").alias("value")
    )
    return _quantiles(values_df, "year", [level / 100 for level in percentiles]).select(
        "year",
        get(lit(list(percentiles)), col("level_no")).alias("percent_level"),
        col("n_values").alias("n_changes"),
        col("quantile").alias("change_percent"),
    )


def _quantiles(df: DataFrame, group_col: str, levels: list[float]) -> DataFrame:
    return (
        df.groupBy(group_col)
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", levels, PERCENTILE_ACCURACY).alias("quantiles"),
        )
        .select(
            group_col, "n_values", posexplode("quantiles").alias("level_no", "quantile")
        )
    )
