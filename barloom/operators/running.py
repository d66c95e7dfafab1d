"""Running sums over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, struct, zeroifnull

from barloom.sources.workspace import materialize


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums of ``exprs``, grouped by ``keys`` and sorted by ``order_by``.

    Adds ``<name>``, the sum up to and including the row, and ``<name>_total``, the group total.
    Null keys form their own group. The ordering must have no ties within a group.

    A plain window would send each group to one task. Instead, rows are range-partitioned evenly,
    each partition is summed independently, and only the partition totals are combined.
    """
    group_key = struct(*keys) if keys else lit(0)
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_group": group_key, "_range": spark_partition_id(), **exprs}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in exprs))
        .select(
            "_group",
            "_range",
            *(F.sum(name).over(preceding_ranges).alias(f"_{name}") for name in exprs),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in exprs),
        )
    )
    window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(
            {name: F.sum(name).over(window) + zeroifnull(f"_{name}") for name in exprs}
        )
        .drop("_group", "_range", *(f"_{name}" for name in exprs))
    )
