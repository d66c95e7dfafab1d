"""Queries that train classifiers and generate trading signals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from barloom.columns import BAR_KEY, BASE_MODELS, ENSEMBLE, PROBABILITY_COLUMNS
from barloom.functions.series import DAILY
from barloom.jobs.saved_models import SavedModels
from barloom.learning.classifiers import Hyperparameters
from barloom.learning.inspection import loss_curves, stump_rules
from barloom.learning.pooled import (
    ROWS_PER_TREE,
    apply_pooled_forest,
    fit_pooled_forest,
)
from barloom.learning.similarity import find_similar_days
from barloom.learning.training import (
    TrainingData,
    prepare_training_data,
    train_and_score,
)
from barloom.learning.tuning import cross_validate
from barloom.operators import evaluation
from barloom.operators.backtest import summarize_backtest, with_equity
from barloom.operators.splits import split_by_class, split_by_time
from barloom.operators.voting import to_predictions, with_soft_vote
from barloom.plans.inputs import FIRST_SCORED_DAY, load_design_matrix
from barloom.sources.sizing import repartition_materialized_by_symbol
from barloom.sources.workspace import materialize, new_run_path

SIGNAL_COLUMNS = ("target", "prediction", *PROBABILITY_COLUMNS)


def decision_tree_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set signals with one decision tree per symbol."""
    return _signals(spark, data_dir, "decision_tree")


def random_forest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set signals with a 100-tree random forest per symbol."""
    return _signals(spark, data_dir, "random_forest")


def gradient_boosting_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set signals with 100 gradient boosting iterations per symbol."""
    return _signals(spark, data_dir, "gradient_boosting")


def adaboost_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set signals with up to 50 AdaBoost decision stumps per symbol."""
    return _signals(spark, data_dir, "adaboost")


def knn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set signals with per-symbol k-NN (k=5), without oversampling."""
    return _signals(spark, data_dir, "knn", balanced=False)


def ensemble_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set signals with all five models and their soft-voting ensemble."""
    scores = train_and_score(_load_stratified_split(spark, data_dir), test_only=True)
    return to_predictions(with_soft_vote(scores)).select(
        *BAR_KEY, "model_name", *SIGNAL_COLUMNS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five models and their ensemble per symbol, and compare them on the test set."""
    n_train = count_if(~col("is_test")).over(DAILY.whole)
    split = _load_stratified_split(spark, data_dir).withColumn("trained_on", n_train)
    scores = materialize(train_and_score(split, test_only=True))
    train_counts = scores.select(
        "symbol", col("trained_on").alias("n_train")
    ).distinct()
    metrics = evaluation.with_winners(
        evaluation.weighted_metrics(to_predictions(with_soft_vote(scores)))
    )
    return metrics.join(train_counts, "symbol").select(
        *evaluation.MODEL_KEY,
        "n_train",
        col("n_rows").alias("n_test"),
        *evaluation.METRICS,
        *evaluation.CELLS.values(),
        "is_best_base",
        "is_best_overall",
    )


def best_model_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict signals for all dates with each symbol's best base model, chosen on the test set."""
    scores = train_and_score(_load_stratified_split(spark, data_dir, "close_price"))
    predictions = to_predictions(scores, BASE_MODELS)
    return (
        evaluation.mark_winning_predictions(predictions)
        .filter("is_best_base")
        .select(
            *BAR_KEY, "close_price", "is_test", "target", "model_name", "prediction"
        )
    )


def best_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's best base model over all dates and summarize return and risk."""
    return summarize_backtest(best_model_signals(spark, data_dir), signal="prediction")


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each symbol's earlier dates and backtest the ensemble on its later dates."""
    split = split_by_time(load_design_matrix(spark, data_dir, "close_price"))
    predictions = to_predictions(
        with_soft_vote(train_and_score(split, test_only=True)), [ENSEMBLE]
    )
    return with_equity(predictions, signal="prediction").select(
        *BAR_KEY,
        "close_price",
        "target",
        "prediction",
        "trading_action",
        "portfolio_value",
    )


def score_with_saved_models(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a forest per symbol on rows before ``cutoff_date``, then score the rest."""
    design_matrix = materialize(load_design_matrix(spark, data_dir))
    model_dir = new_run_path(spark, "models")
    in_scoring_period = col("bar_date") >= cutoff_date
    SavedModels(spark, model_dir).train(design_matrix.filter(~in_scoring_period))
    return (
        SavedModels(spark, model_dir)
        .score(design_matrix.filter(in_scoring_period))
        .drop("model_name")
    )


def score_with_saved_winners(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Save each symbol's best base model fitted on rows before ``cutoff_date``; score the rest."""
    design_matrix = materialize(load_design_matrix(spark, data_dir))
    model_dir = new_run_path(spark, "winners")
    in_scoring_period = col("bar_date") >= cutoff_date
    SavedModels(spark, model_dir).train_winners(
        repartition_materialized_by_symbol(design_matrix.filter(~in_scoring_period))
    )
    return SavedModels(spark, model_dir).score(design_matrix.filter(in_scoring_period))


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 15 model configurations per symbol using five-fold cross-validation."""
    return cross_validate(_load_stratified_split(spark, data_dir).filter("NOT is_test"))


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's training and test loss curves for gradient boosting."""
    data = _training_data(spark, data_dir)
    return loss_curves(data.balanced, data.test)


def adaboost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's AdaBoost stumps as readable rules on the unscaled indicators."""
    return stump_rules(
        split_by_class(load_design_matrix(spark, data_dir)).filter("NOT is_test")
    )


def pooled_forest_signals(
    spark: SparkSession,
    data_dir: str,
    how: Hyperparameters = Hyperparameters(),
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Predict test set signals with one forest pooled across symbols, for short histories."""
    data = _training_data(spark, data_dir)
    signals = apply_pooled_forest(
        data.test, fit_pooled_forest(data.balanced, how, rows_per_tree)
    )
    return signals.select(*BAR_KEY, *SIGNAL_COLUMNS)


def pooled_approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per test row in all symbols' training rows."""
    data = _training_data(spark, data_dir)
    return find_similar_days(data.test, data.scaled.filter("NOT is_test"))


def _load_stratified_split(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    return split_by_class(load_design_matrix(spark, data_dir, *also))


def _training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return prepare_training_data(_load_stratified_split(spark, data_dir))


def _signals(
    spark: SparkSession, data_dir: str, model_name: str, balanced: bool = True
) -> DataFrame:
    scores = train_and_score(
        _load_stratified_split(spark, data_dir),
        [model_name],
        test_only=True,
        balanced=balanced,
    )
    return to_predictions(scores, [model_name]).select(*BAR_KEY, *SIGNAL_COLUMNS)
