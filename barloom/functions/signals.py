"""Expressions that map price changes and probabilities to Hold, Sell and Buy signals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, greatest, lit, try_divide, when

from barloom.columns import BUY, CLASS_LABELS, HOLD, SELL

# Thresholds on the open-to-open percent change for labelling a daily bar Buy or Sell.
BUY_BELOW = -1.0
SELL_ABOVE = 1.0


def percent_change(current: Column, previous: Column) -> Column:
    """Compute the percent change. Labels at a threshold depend on this order of operations."""
    return try_divide(current - previous, previous) * 100


def rule_signal(
    change: Column,
    buy_below: Column | float = BUY_BELOW,
    sell_above: Column | float = SELL_ABOVE,
) -> Column:
    """Return Sell or Buy if the change is strictly past its threshold; Hold otherwise or if null."""
    return when(change > sell_above, SELL).when(change < buy_below, BUY).otherwise(HOLD)


def class_label(code: Column) -> Column:
    """Return the label for a class code, or null for an unknown code."""
    return get(lit(list(CLASS_LABELS)), code)


def argmax_class(probabilities: Sequence[Column], tolerance: float = 0.0) -> Column:
    """Return the lowest class code whose probability is within ``tolerance`` of the maximum."""
    max_prob = greatest(*probabilities)
    return coalesce(
        *(
            when(max_prob - prob <= tolerance, code)
            for code, prob in enumerate(probabilities)
        )
    )
