"""Class predictions and ensemble soft voting from model probabilities.

The shared format is a *wide score table*: one row per symbol and day, with one nullable struct
per model holding its three probabilities and whether the day was held out from training. Logged
scores and newly trained models both use this format, which allows voting without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from barloom.columns import BAR_KEY, BASE_MODELS, ENSEMBLE, MODELS, PROBABILITY_COLUMNS
from barloom.functions.numbers import sum_columns, all_of, is_finite
from barloom.functions.signals import argmax_class

SCORE_FIELDS = (*PROBABILITY_COLUMNS, "held_out")
SCORE_TYPE = "struct<p_hold: double, p_sell: double, p_buy: double, held_out: boolean>"
# Logged probabilities are rounded, so values within this tolerance of the maximum count as tied.
LOGGED_TOLERANCE = 1e-9


def unpack_scores(score_log: DataFrame) -> DataFrame:
    """Unpack the base models' logged probabilities into one column per class.

    Arrays without exactly three finite values yield nulls. Those rows still supersede older scores.
    """
    values = [get("probabilities", code) for code in range(len(PROBABILITY_COLUMNS))]
    is_valid = (size("probabilities") == len(values)) & all_of(map(is_finite, values))
    return score_log.filter(col("model_name").isin(*BASE_MODELS)).select(
        *BAR_KEY,
        "model_name",
        *(
            when(is_valid, value).alias(name)
            for name, value in zip(PROBABILITY_COLUMNS, values)
        ),
        coalesce("held_out", lit(False)).alias("held_out"),
        "scored_at",
    )


def pivot_latest_scores(scores: DataFrame) -> DataFrame:
    """Select each model's latest unpacked score and pivot to wide format in one aggregation."""

    def get_latest_score(model: str) -> Column:
        scored_at = when(col("model_name") == model, col("scored_at"))
        score = struct(*(max_by(name, scored_at).alias(name) for name in SCORE_FIELDS))
        return when(score["p_hold"].isNotNull(), score).alias(model)

    return scores.groupBy(*BAR_KEY).agg(*map(get_latest_score, BASE_MODELS))


def with_soft_vote(wide_df: DataFrame) -> DataFrame:
    """Add the ensemble score: the unweighted mean of the five base models, null if any is null."""
    scores = [col(model) for model in BASE_MODELS]
    vote = struct(
        *(
            (sum_columns(score[name] for score in scores) / len(scores)).alias(name)
            for name in PROBABILITY_COLUMNS
        ),
        all_of(score["held_out"] for score in scores).alias("held_out"),
    )
    return wide_df.withColumn(
        ENSEMBLE, when(all_of(score.isNotNull() for score in scores), vote)
    )


def to_predictions(
    wide_df: DataFrame, models: Sequence[str] = MODELS, tolerance: float = 0.0
) -> DataFrame:
    """Unpivot ``models`` to one row per score: ``model_name``, score fields and ``prediction``."""
    passthrough_cols = [name for name in wide_df.columns if name not in MODELS]
    prediction = argmax_class([col(name) for name in PROBABILITY_COLUMNS], tolerance)
    scores = [
        struct(
            lit(model).alias("model_name"),
            *(f"{model}.{name}" for name in SCORE_FIELDS),
        )
        for model in models
    ]
    return (
        wide_df.select(*passthrough_cols, inline(array(*scores)))
        .filter(col("held_out").isNotNull())
        .withColumn("prediction", prediction)
    )


def to_prediction_arrays(wide_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Replace scores with ``calls`` (predictions) and ``held_out`` arrays in ``MODELS`` order."""
    preds = [
        argmax_class([col(model)[name] for name in PROBABILITY_COLUMNS], tolerance)
        for model in MODELS
    ]
    flags = [col(model)["held_out"] for model in MODELS]
    return wide_df.withColumns(
        {"calls": array(*preds), "held_out": array(*flags)}
    ).drop(*MODELS)


def pivot_score_log(score_log: DataFrame) -> DataFrame:
    """Build the wide score table for all six models from a score log."""
    return with_soft_vote(pivot_latest_scores(unpack_scores(score_log)))


def build_labelled_predictions(
    score_log: DataFrame, labelled_bars: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join all six models' predictions from a score log to each bar's label and close price.

    Use ``extra_cols`` to include the probability columns.
    """
    labels = labelled_bars.select(*BAR_KEY, "target", "close_price")
    wide_df = pivot_score_log(score_log).join(labels, list(BAR_KEY))
    return to_predictions(wide_df, MODELS, LOGGED_TOLERANCE).select(
        *BAR_KEY,
        "model_name",
        "prediction",
        "held_out",
        "target",
        "close_price",
        *extra_cols,
    )
