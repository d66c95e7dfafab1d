"""Streaming daily and monthly aggregates, in which corrections supersede earlier row versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from barloom.columns import BAR_KEY, PROBABILITY_COLUMNS
from barloom.functions.signals import argmax_class
from barloom.operators.evaluation import monthly_tallies
from barloom.operators.intraday import roll_up_to_days, with_bar_date
from barloom.operators.versions import has_valid_prices
from barloom.operators.voting import LOGGED_TOLERANCE, unpack_scores
from barloom.sources.store import BY_DAY, BY_MONTH, Partitioning, StoredTable
from barloom.sources.tables import INTRADAY_BARS, PRICE_FIELDS
from barloom.sources.version_log import VersionLog
from barloom.streaming.runner import RecomputedTable

ROLLUP_SCHEMA = (
    f"symbol string, bar_date date, {PRICE_FIELDS}, volume bigint, n_bars bigint"
)
SCORE_SCHEMA = (
    "symbol string, month_start date, bar_date date, model_name string, p_hold double,"
    " p_sell double, p_buy double, held_out boolean, scored_at timestamp_ntz"
)
ACCURACY_COUNTS_SCHEMA = "symbol string, month_start date, model_name string, n_signals bigint, n_correct bigint"
ACCURACY_SCHEMA = "model_name string, month_start date, n_rows bigint, n_correct bigint, accuracy double"


class DailyRollup(RecomputedTable):
    """Daily bars from an intraday stream. Each batch recomputes only its (symbol, date) keys.

    Partition the log ``BY_DAY`` for a live feed, whose batches cover few days. Use ``BY_MONTH`` for
    a backfill, whose batches span years and would otherwise write thousands of small files. Files
    are sorted by date, so the scan still skips dates that are not in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        log_partitioning: Partitioning = BY_DAY,
    ) -> None:
        schema = f"{INTRADAY_BARS.schema}, bar_date date"
        sort_columns = ("bar_date", "symbol")
        log_table = StoredTable(
            spark, base_dir, "daily_rollup_log", schema, log_partitioning, sort_columns
        )
        log = VersionLog(log_table, (*BAR_KEY, "bar_time"), "fetched_at")
        super().__init__(base_dir, "daily_rollup", log, BAR_KEY)
        self.table = StoredTable(
            spark, base_dir, "daily_rollup", ROLLUP_SCHEMA, BY_MONTH
        )

    def apply(self, batch_df: DataFrame) -> None:
        super().apply(with_bar_date(batch_df))

    def recompute(self, keys_df: DataFrame, latest_df: DataFrame) -> None:
        affected_dates = [
            row.bar_date for row in keys_df.select("bar_date").distinct().collect()
        ]
        bars_df = latest_df.filter(
            col("bar_date").isin(affected_dates) & has_valid_prices()
        )
        self.table.replace(keys_df, roll_up_to_days(bars_df))

    def read(self) -> DataFrame:
        return self.table.read()


class ModelAccuracy(RecomputedTable):
    """Monthly held-out accuracy per base model, from a stream of scores and static ``labels``.

    Each batch recomputes the counts for its (symbol, month) keys and reads only the matching label
    partitions, which are stored ``BY_MONTH``. Accuracy is then aggregated from the stored counts.
    """

    def __init__(self, spark: SparkSession, base_dir: str, labels: StoredTable) -> None:
        keys = ("symbol", "month_start")
        by_month = Partitioning("month", "year(month_start) * 100 + month(month_start)")
        by_year = Partitioning("year", "year(month_start)")
        log_table = StoredTable(
            spark, base_dir, "model_accuracy_log", SCORE_SCHEMA, by_month
        )
        log = VersionLog(log_table, (*keys, "bar_date", "model_name"), "scored_at")
        super().__init__(base_dir, "model_accuracy", log, keys)
        self.labels = labels
        self.tallies = StoredTable(
            spark, base_dir, "model_tallies", ACCURACY_COUNTS_SCHEMA, by_year, keys
        )
        self.table = StoredTable(
            spark,
            base_dir,
            "model_accuracy",
            ACCURACY_SCHEMA,
            by_year,
            ("month_start",),
        )

    def apply(self, batch_df: DataFrame) -> None:
        scores_df = unpack_scores(batch_df).withColumn(
            "month_start", trunc("bar_date", "month")
        )
        super().apply(scores_df)

    def recompute(self, keys_df: DataFrame, latest_df: DataFrame) -> None:
        prediction = argmax_class(
            [col(name) for name in PROBABILITY_COLUMNS], LOGGED_TOLERANCE
        )
        labels_df = self.labels.read(self.log.table.partitions_of(keys_df))
        predictions_df = (
            latest_df.dropna(subset=list(PROBABILITY_COLUMNS))
            .withColumn("prediction", prediction)
            .join(labels_df, list(BAR_KEY))
        )
        self.tallies.replace(keys_df, monthly_tallies(predictions_df))

        affected_years = self.table.partitions_of(keys_df)
        accuracy_df = (
            self.tallies.read(affected_years)
            .groupBy("model_name", "month_start")
            .agg(
                F.sum("n_signals").alias("n_rows"),
                F.sum("n_correct").alias("n_correct"),
            )
            .withColumn("accuracy", col("n_correct") / col("n_rows"))
        )
        self.table.update(affected_years, lambda _: accuracy_df)

    def read(self) -> DataFrame:
        return self.table.read()
