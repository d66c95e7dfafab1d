"""Labels, the feature table and the design matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, count_if, posexplode

from barloom.columns import (
    BAR_KEY,
    SIGNAL_CLASSES,
    FEATURES,
    INDICATORS,
    OHLCV,
    PRICE_METRICS,
)
from barloom.functions import formulas
from barloom.functions.numbers import sum_columns
from barloom.functions.signals import BUY_BELOW, SELL_ABOVE, class_label, rule_signal
from barloom.operators.indicators import (
    add_indicators,
    indicators_from_smoother_state,
    add_smoothed_indicators,
)

FEATURE_TABLE_COLUMNS = (
    *BAR_KEY,
    *OHLCV,
    *PRICE_METRICS,
    *INDICATORS,
    "target",
    "target_label",
)
# Length, in bars, of the longest rolling window in the feature table.
LONGEST_WINDOW = 52


def label_bars(
    bars: DataFrame, buy_below: float = BUY_BELOW, sell_above: float = SELL_ABOVE
) -> DataFrame:
    """Add price changes and a class label based on each bar's open-to-open change.

    The label describes the bar's own day. It is not a forecast.
    """
    return _with_labels(
        add_indicators(bars, formulas.price_changes()), buy_below, sell_above
    )


def build_feature_table(
    bars: DataFrame,
    buy_below: float = BUY_BELOW,
    sell_above: float = SELL_ABOVE,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add price metrics, indicators and labels to valid daily bars in a single shuffle.

    Other input columns are dropped unless listed in ``extra_cols``.
    """
    features = _with_window_indicators(add_smoothed_indicators(bars))
    return _with_labels(features, buy_below, sell_above).select(
        *FEATURE_TABLE_COLUMNS, *extra_cols
    )


def features_from_smoother_state(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the feature table from bars with ``SMOOTHER_STATE`` columns, keeping ``extra_cols``.

    A row is correct if the input covers its ``LONGEST_WINDOW``; older bars are not needed.
    """
    features = _with_window_indicators(indicators_from_smoother_state(bars))
    return _with_labels(features, BUY_BELOW, SELL_ABOVE).select(
        *FEATURE_TABLE_COLUMNS, *extra_cols
    )


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with nulls, which come from indicator warm-up, flat prices or missing volumes."""
    return features.dropna(subset=FEATURE_TABLE_COLUMNS)


def build_design_matrix(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key, features, label and ``extra_cols`` from the complete rows."""
    return drop_incomplete_rows(features).select(
        *BAR_KEY, *FEATURES, "target", *extra_cols
    )


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Compute each class's row count, share and shortfall from the majority class, per symbol.

    Classes with no rows are included.
    """
    sizes = col("sizes")
    class_counts = df.groupBy("symbol").agg(
        array(*(count_if(col("target") == code) for code in SIGNAL_CLASSES)).alias(
            "sizes"
        )
    )
    return class_counts.select("*", posexplode(sizes).alias("target", "n_rows")).select(
        "symbol",
        "target",
        class_label(col("target")).alias("target_label"),
        "n_rows",
        (col("n_rows") / sum_columns(sizes[code] for code in SIGNAL_CLASSES)).alias(
            "share"
        ),
        (array_max(sizes) - col("n_rows")).alias("shortfall"),
    )


def _with_window_indicators(bars: DataFrame) -> DataFrame:
    return add_indicators(
        bars,
        formulas.bar_metrics(),
        formulas.price_channel(),
        formulas.price_changes(),
        formulas.simple_moving_average(length=20),
        formulas.simple_moving_average(length=50),
        formulas.volatility(),
        formulas.volume_ratio(),
        formulas.stochastic(),
        formulas.bollinger(),
        formulas.ichimoku(span=LONGEST_WINDOW),
    )


def _with_labels(bars: DataFrame, buy_below: float, sell_above: float) -> DataFrame:
    target = rule_signal(col("daily_change_percent"), buy_below, sell_above)
    return bars.withColumns({"target": target, "target_label": class_label(target)})
