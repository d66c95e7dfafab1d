"""Standard scaling of the features, fitted per symbol on training rows only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit, posexplode

from barloom.columns import FEATURES

# A smaller standard deviation is floating-point noise in a constant feature; do not amplify it.
MIN_DEVIATION = 1e-10

# Summing in date order keeps the statistics, and every model fitted on them, deterministic.
SYMBOL_WINDOW = (
    "OVER (PARTITION BY symbol ORDER BY bar_date"
    " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
SCALING_SCHEMA = (
    "symbol string, n_train bigint, means array<double>, deviations array<double>"
)


def standardize(split_df: DataFrame, keep_unfitted: bool = False) -> DataFrame:
    """Standardize all rows using statistics from the training rows (``is_test`` is false).

    Uses window functions in a single pass to avoid a join. Symbols without training rows are
    dropped, or retained with null features if ``keep_unfitted`` is set.
    """
    fitted = _with_statistics(split_df, "NOT is_test")
    return _scale_features(
        fitted if keep_unfitted else fitted.filter(col("n_train") > 0)
    )


def fit_scaling(train_df: DataFrame) -> DataFrame:
    """Return one row per symbol with arrays of feature means and population standard deviations."""
    return (
        _with_statistics(train_df, "true")
        .select("symbol", "n_train", "means", "deviations")
        .dropDuplicates(["symbol"])
    )


def apply_scaling(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Scale features using fitted statistics. Symbols without statistics get null features."""
    return _scale_features(df.join(stats_df, "symbol", "left"))


def describe_scaling(stats_df: DataFrame) -> DataFrame:
    """Explode fitted scaling statistics into one row per symbol and feature."""
    position = col("position")
    features = posexplode(lit(list(FEATURES))).alias("position", "feature")
    return stats_df.select("*", features).select(
        "symbol",
        "feature",
        "n_train",
        get("means", position).alias("mean"),
        expr(_scale_divisor_sql("deviations[position]")).alias("scale"),
    )


def _with_statistics(df: DataFrame, train_predicate: str) -> DataFrame:
    def aggregate_features(agg_func: str) -> Column:
        values = (f"if({train_predicate}, {name}, NULL)" for name in FEATURES)
        agg_exprs = (f"{agg_func}({value}) {SYMBOL_WINDOW}" for value in values)
        return expr(f"array({', '.join(agg_exprs)})")

    return df.withColumns(
        {
            "n_train": expr(f"count_if({train_predicate}) {SYMBOL_WINDOW}"),
            "means": aggregate_features("avg"),
            "deviations": aggregate_features("stddev_pop"),
        }
    )


def _scale_divisor_sql(stddev_sql: str) -> str:
    return f"if({stddev_sql} < {MIN_DEVIATION}, 1, {stddev_sql})"


def _scale_features(df: DataFrame) -> DataFrame:
    scaled_cols = {
        name: expr(
            f"({name} - means[{position}]) / {_scale_divisor_sql(f'deviations[{position}]')}"
        )
        for position, name in enumerate(FEATURES)
    }
    return df.withColumns(scaled_cols).drop("n_train", "means", "deviations")
