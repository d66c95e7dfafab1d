"""Repartition per-symbol workloads based on input size.

Adaptive query execution sizes partitions by shuffle bytes. Bars are narrow when shuffled, then
expand into much larger indicator or strategy data that several sorts buffer at once. Each task
therefore gets a small, fixed amount of input, and the partition count scales with input size.
"""

from math import ceil

from pyspark.sql import DataFrame

from barloom.columns import BAR_KEY
from barloom.sources import files

TASK_BYTES_SETTING = "spark.barloom.inputBytesPerTask"
# About 90,000 daily bars in Parquet.
DEFAULT_TASK_BYTES = 2 * 2**20
# Rows stay narrow during deduplication, so each task can handle several times more input.
DEDUP_TASK_SIZE_FACTOR = 4


def estimate_task_count(source_df: DataFrame) -> int:
    """Estimate the task count from a DataFrame's input file sizes; return 0 if it has no files."""
    spark = source_df.sparkSession
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    return ceil(files.total_bytes(spark, source_df.inputFiles()) / bytes_per_task)


def repartition_by_symbol(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by symbol so that downstream window functions need no additional shuffle.

    If ``df`` is materialized, pass its original ``source_df`` for the size estimate. Return ``df``
    unchanged if there are no input files or the input is too small for two tasks.
    """
    return _repartition(
        df, estimate_task_count(df if source_df is None else source_df), "symbol"
    )


def repartition_by_symbol_and_day(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition by symbol and date. DataFrames sharing ``source_df`` join without a shuffle."""
    return _repartition(df, estimate_task_count(source_df), *BAR_KEY)


def repartition_for_dedup(raw_df: DataFrame) -> DataFrame:
    """Repartition a raw feed by symbol and date to limit memory use during deduplication.

    By default, the aggregation holds every key of a file split, then of a shuffle partition, and
    both grow with the input. They are small enough only if the task count fits the available cores.
    """
    num_partitions = ceil(estimate_task_count(raw_df) / DEDUP_TASK_SIZE_FACTOR)
    if num_partitions <= raw_df.sparkSession.sparkContext.defaultParallelism:
        return raw_df
    return raw_df.repartition(num_partitions, *BAR_KEY)


def repartition_materialized_by_symbol(df: DataFrame) -> DataFrame:
    """Repartition materialized data of unknown source by symbol, based on its partition count."""
    return _repartition(df, df.rdd.getNumPartitions(), "symbol")


def _repartition(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    if num_partitions < 2:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
