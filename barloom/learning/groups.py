"""Helpers for running NumPy functions on grouped DataFrames with ``applyInArrow``."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from barloom.sources.sizing import estimate_task_count

# Fitting takes about half a second per symbol. Many small tasks balance the load across cores.
FITTING_TASKS_PER_CORE = 12


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    tasks_per_core: int = 1,
    in_place: bool = False,
) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``func`` to each group.

    ``in_place`` preserves the existing partitions, provided ``df`` is already partitioned by key.
    """
    if in_place:
        return df.groupBy(*keys).applyInArrow(func, schema)
    return _repartition_and_group(
        df, keys, _estimate_num_partitions(df, tasks_per_core)
    ).applyInArrow(func, schema)


def apply_to_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Cogroup both DataFrames by ``keys`` and apply ``func``; either side of a group may be empty."""
    num_partitions = _estimate_num_partitions(left_df, tasks_per_core)
    left_groups, right_groups = (
        _repartition_and_group(df, keys, num_partitions) for df in (left_df, right_df)
    )
    return left_groups.cogroup(right_groups).applyInArrow(func, schema)


def _estimate_num_partitions(df: DataFrame, tasks_per_core: int) -> int:
    """Return a fixed partition count large enough for both the core count and the input size.

    Adaptive query execution sizes partitions by bytes, and would coalesce minutes of computation
    into one task.
    """
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        tasks_per_core * spark.sparkContext.defaultParallelism,
        estimate_task_count(df),
    )


def _repartition_and_group(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> GroupedData:
    # Re-alias the columns so that both sides of a cogroup can come from the same DataFrame.
    return df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
