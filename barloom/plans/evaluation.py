"""Ensemble voting, evaluation and backtesting on scores logged by externally run models."""

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BAR_KEY, ENSEMBLE, PROBABILITY_COLUMNS
from barloom.operators import evaluation, voting
from barloom.operators.features import label_bars
from barloom.operators.report import scorecard
from barloom.operators.roc import compute_roc_curves
from barloom.plans.inputs import daily_bars
from barloom.sources.tables import MODEL_SCORES


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's probabilities and prediction for days scored by all five models."""
    wide_df = voting.pivot_score_log(MODEL_SCORES.read(spark, data_dir))
    votes = voting.to_predictions(wide_df, [ENSEMBLE], voting.LOGGED_TOLERANCE)
    return votes.select(*BAR_KEY, *PROBABILITY_COLUMNS, "prediction", "held_out")


def logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six models' predictions with each bar's true label and close price."""
    labelled = label_bars(daily_bars(spark, data_dir))
    return voting.build_labelled_predictions(
        MODEL_SCORES.read(spark, data_dir), labelled
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair of true and predicted classes per symbol and model."""
    return evaluation.confusion_rows(logged_predictions(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per symbol and model."""
    return _metrics(spark, data_dir).select(
        *evaluation.MODEL_KEY, "n_rows", *evaluation.METRICS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per symbol, model and class (Hold, Sell, Buy)."""
    return evaluation.class_metrics(logged_predictions(spark, data_dir))


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a one-vs-rest ROC curve for each model and class."""
    scores = MODEL_SCORES.read(spark, data_dir)
    labelled = label_bars(daily_bars(spark, data_dir))
    return compute_roc_curves(
        voting.build_labelled_predictions(scores, labelled, *PROBABILITY_COLUMNS)
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all six models' metrics and confusion counts into one row per symbol."""
    return scorecard(_metrics(spark, data_dir))


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's most accurate base model and most accurate model overall."""
    return evaluation.winners(_metrics(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the six models across all symbols."""
    return evaluation.leaderboard(_metrics(spark, data_dir))


def monthly_signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly accuracy of each symbol's exported signal."""
    return evaluation.winner_by_month(logged_predictions(spark, data_dir))


def backtest_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every model to show whether the most accurate is also the most profitable."""
    return evaluation.backtest_models(logged_predictions(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.weighted_metrics(logged_predictions(spark, data_dir))
