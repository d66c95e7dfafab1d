"""Per-symbol train/test splits. Both add ``is_test`` and reuse the partitioning by symbol."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count_if,
    floor,
    get,
    lit,
    md5,
    row_number,
    when,
)

from barloom.columns import SIGNAL_CLASSES, SEED
from barloom.functions.numbers import sum_columns
from barloom.functions.series import DAILY

TEST_PERCENT = 20


def split_by_class(
    df: DataFrame, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> DataFrame:
    """Hold out an exact-size random sample of each symbol's rows, stratified by class.

    Rows are sampled by a hash of their key, so the split is stable across jobs and task retries.
    Adjacent days can be split between train and test; ``split_by_time`` is the stricter test.
    """
    counts = {
        f"_class_{code}": count_if(col("target") == code).over(DAILY.whole)
        for code in SIGNAL_CLASSES
    }
    rank = row_number().over(
        Window.partitionBy("symbol", "target").orderBy(split_hash(seed))
    )
    return (
        df.withColumns(counts)
        .withColumn(
            "_quota", _class_quota([col(name) for name in counts], test_percent)
        )
        .withColumn("is_test", rank <= col("_quota"))
        .drop("_quota", *counts)
    )


def split_by_time(df: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Hold out each symbol's most recent rows to avoid look-ahead bias."""
    n_rows = F.count("*").over(DAILY.whole)
    return df.withColumn(
        "is_test", DAILY.row_no() > n_rows - _test_size(n_rows, test_percent)
    )


def split_hash(seed: int = SEED) -> Column:
    """Return a sort key that gives a symbol's rows a deterministic pseudo-random order."""
    return md5(concat_ws("|", lit(str(seed)), "symbol", col("bar_date").cast("string")))


def _test_size(n_rows: Column, test_percent: int) -> Column:
    return ceil(n_rows * test_percent / 100)


def _class_quota(class_counts: list[Column], test_percent: int) -> Column:
    """Allocate test rows to the row's class by largest remainder; ties go to the lower class."""
    target = col("target")
    total = sum_columns(class_counts)
    n_test = _test_size(total, test_percent)
    numerators = [n_test * count for count in class_counts]
    target_numerator = get(array(*numerators), target)
    n_unallocated = n_test - sum_columns(
        floor(numerator / total) for numerator in numerators
    )
    remainder_rank = sum_columns(
        when(target > code, numerator % total >= target_numerator % total)
        .otherwise(numerator % total > target_numerator % total)
        .cast("int")
        for code, numerator in zip(SIGNAL_CLASSES, numerators)
    )
    return floor(target_numerator / total) + (remainder_rank < n_unallocated).cast(
        "int"
    )
