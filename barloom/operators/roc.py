"""Receiver operating characteristic (ROC) curves, pooled across all symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    posexplode,
    try_divide,
)

from barloom.columns import PROBABILITY_COLUMNS
from barloom.operators.running import with_running_sums

CURVE_KEY = ["model_name", "class_code"]
# Probabilities are rounded to this many decimal places to form the thresholds.
DECIMALS = 9


def compute_roc_curves(predictions: DataFrame) -> DataFrame:
    """Compute held-out true and false positives at every threshold, per model and class.

    ``auc`` is the share of positive-negative pairs in which the positive is ranked higher, with
    ties counting half. Rates and AUC are null where a curve lacks positives or negatives.

    A curve can have one point per input row, so its running sums are range-partitioned.
    """
    thresholds = array(*(F.round(name, DECIMALS) for name in PROBABILITY_COLUMNS))
    is_positive = col("target") == col("class_code")
    threshold_counts = (
        predictions.filter("held_out")
        .select(
            "model_name",
            "target",
            posexplode(thresholds).alias("class_code", "threshold"),
        )
        .groupBy(*CURVE_KEY, "threshold")
        .agg(
            count_if(is_positive).alias("hits"), count_if(~is_positive).alias("alarms")
        )
    )
    sum_exprs = {
        "point_no": lit(1),
        "true_positives": col("hits"),
        "false_positives": col("alarms"),
    }
    points = with_running_sums(
        threshold_counts, CURVE_KEY, [desc("threshold")], sum_exprs
    )
    positives = col("true_positives_total")
    negatives = col("false_positives_total")
    mean_height = try_divide(col("true_positives") - col("hits") / 2, positives)
    trapezoid_area = mean_height * try_divide("alarms", negatives)
    # One row per model and class, so broadcasting it is safe.
    auc_by_curve = points.groupBy(CURVE_KEY).agg(F.sum(trapezoid_area).alias("auc"))
    return points.join(broadcast(auc_by_curve), CURVE_KEY).select(
        *CURVE_KEY,
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", positives).alias("true_positive_rate"),
        try_divide("false_positives", negatives).alias("false_positive_rate"),
        "auc",
    )
