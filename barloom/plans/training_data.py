"""Preprocessing steps that turn the feature table into training data."""

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BAR_KEY, FEATURES
from barloom.functions.series import DAILY
from barloom.learning.balancing import balance_classes, find_class_neighbours
from barloom.operators.distributions import feature_cut_points
from barloom.operators.features import compute_class_distribution
from barloom.operators.scaling import describe_scaling, fit_scaling, standardize
from barloom.operators.splits import split_by_class, split_by_time
from barloom.plans.inputs import load_design_matrix


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the design matrix: 24 features and a label per bar with no missing indicators."""
    return load_design_matrix(spark, data_dir)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's class distribution across Hold, Sell and Buy."""
    return compute_class_distribution(load_design_matrix(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split per symbol, stratified by class."""
    return split_by_class(load_design_matrix(spark, data_dir)).select(
        *BAR_KEY, "target", "is_test"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a chronological 80/20 train/test split per symbol."""
    row_no = DAILY.row_no().cast("bigint").alias("row_no")
    return split_by_time(load_design_matrix(spark, data_dir)).select(
        *BAR_KEY, row_no, "target", "is_test"
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and scale per symbol on the training set."""
    train_df = split_by_class(load_design_matrix(spark, data_dir)).filter("NOT is_test")
    return describe_scaling(fit_scaling(train_df))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize training and test features using each symbol's training set statistics."""
    scaled_df = standardize(split_by_class(load_design_matrix(spark, data_dir)))
    return scaled_df.select(*BAR_KEY, "is_test", "target", *FEATURES)


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each training row's five nearest training neighbours with the same symbol and class."""
    return find_class_neighbours(scaled_features(spark, data_dir).filter("NOT is_test"))


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the training set with SMOTE to equalize each symbol's class sizes."""
    return balance_classes(scaled_features(spark, data_dir).filter("NOT is_test"))


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cut points for 32 quantile bins per scaled feature across all symbols."""
    return feature_cut_points(scaled_features(spark, data_dir).filter("NOT is_test"))
