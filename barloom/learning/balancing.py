"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002).

Neighbour search runs within each symbol and class, which has at most one row per trading day.
Tasks emit only the nearest neighbours, so the full set of row pairs is never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    floor,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from barloom.columns import SIGNAL_CLASSES, FEATURES, SEED
from barloom.functions.draws import uniform
from barloom.functions.series import DAILY
from barloom.learning.groups import apply_to_groups
from barloom.learning.vectors import (
    DEFAULT_NUM_NEIGHBOURS,
    feature_matrix,
    find_nearest_neighbours,
)
from barloom.sources.sizing import repartition_by_symbol

CLASS_KEY = ("symbol", "target")
NEIGHBOUR_SCHEMA = (
    "symbol string, bar_date date, target int, neighbour_rank int, neighbour_date date,"
    " distance double"
)
BALANCED_SCHEMA = (
    "symbol string, target int, row_no bigint, is_synthetic boolean, base_date date,"
    f" neighbour_date date, step double, {', '.join(f'{name} double' for name in FEATURES)}"
)


def find_class_neighbours(
    training_df: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours within its symbol and class, excluding itself.

    Ties go to the earlier date. Input already partitioned by ``repartition_by_symbol`` is not
    shuffled again.
    """

    def search_class(class_rows: pa.Table) -> pa.Table:
        class_rows = class_rows.sort_by("bar_date")
        x = feature_matrix(class_rows)
        neighbours, distances = find_nearest_neighbours(x, x, k, own=np.arange(len(x)))
        row_idx, rank = np.indices(neighbours.shape, np.int32)
        return (
            class_rows.select(["symbol", "bar_date", "target"])
            .take(row_idx.ravel())
            .append_column("neighbour_rank", pa.array(rank.ravel() + 1))
            .append_column(
                "neighbour_date", class_rows["bar_date"].take(neighbours.ravel())
            )
            .append_column("distance", pa.array(distances.ravel()))
        )

    # Grouping by class in Spark would add a sort of the wide rows to the feature scaling task.
    def search_all_classes(symbol_rows: pa.Table) -> pa.Table:
        classes = symbol_rows["target"].unique()
        class_idx = pc.index_in(symbol_rows["target"], classes, skip_nulls=False)
        return pa.concat_tables(
            search_class(symbol_rows.filter(pc.equal(class_idx, i)))
            for i in range(len(classes))
        )

    df = repartition_by_symbol(training_df.select(*CLASS_KEY, "bar_date", *FEATURES))
    return apply_to_groups(
        df, ["symbol"], search_all_classes, NEIGHBOUR_SCHEMA, in_place=True
    )


def balance_classes(
    training_df: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Oversample scaled training rows so each class is as large as its symbol's majority class.

    Each synthetic row is interpolated, with weight ``step``, from an original row (``base_date``)
    towards one of its ``k`` same-class neighbours (``neighbour_date``). A single-row class is
    oversampled by duplication. Within each class, ``row_no`` numbers the original rows by date,
    followed by the synthetic rows.

    Input already partitioned by symbol is read once and not shuffled again.
    """
    df = with_smote_draws(
        training_df.select(*CLASS_KEY, "bar_date", *FEATURES), k, seed
    )
    return df.groupBy("symbol").applyInArrow(
        lambda table: oversample_symbol(table, k), BALANCED_SCHEMA
    )


def with_smote_draws(
    df: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Add a ``draws`` column of per-class SMOTE random draws, populated on one row per symbol.

    Each draw holds the base row index, neighbour rank and interpolation weight of a synthetic row.
    If there is an ``is_test`` column, test rows are excluded from the class counts.
    """
    is_training = ~col("is_test") if "is_test" in df.columns else lit(True)
    class_sizes = (
        count_if(is_training & (col("target") == code)) for code in SIGNAL_CLASSES
    )

    def build_class_draws(class_size: Column, code: Column) -> Column:
        def build_draw(row_no: Column) -> Column:
            base, rank, step = (
                uniform(seed, salt, "symbol", code, row_no)
                for salt in ("base", "rank", "step")
            )
            return struct(
                floor(base * class_size).alias("base"),
                floor(rank * least(class_size - 1, lit(k))).alias("rank"),
                step.alias("step"),
            )

        max_size = array_max("_sizes")
        synthetic_row_nos = when(
            class_size.between(1, max_size - 1), sequence(class_size + 1, max_size)
        )
        return transform(synthetic_row_nos, build_draw)

    temp_columns = {
        "_sizes": array(*(n.over(DAILY.whole) for n in class_sizes)),
        "_no": DAILY.row_no(),
    }
    draws = when(col("_no") == 1, transform("_sizes", build_class_draws))
    return df.withColumns(temp_columns).withColumn("draws", draws).drop(*temp_columns)


def oversample_symbol(table: pa.Table, k: int = DEFAULT_NUM_NEIGHBOURS) -> pa.Table:
    """Return a symbol's training and synthetic rows, given its full ``with_smote_draws`` output."""
    (draws,) = table["draws"].drop_null()
    if "is_test" in table.column_names:
        table = table.filter(pc.invert(table["is_test"]))
    table = table.select([*CLASS_KEY, "bar_date", *FEATURES]).sort_by("bar_date")
    empty_draws = pa.array([], draws.type.value_type.value_type)
    return pa.concat_tables(
        _oversample_class(
            table.filter(pc.equal(table["target"], code)),
            draws[code].values or empty_draws,
            k,
        )
        for code in SIGNAL_CLASSES
    )


def _oversample_class(class_rows: pa.Table, draws: pa.StructArray, k: int) -> pa.Table:
    x = feature_matrix(class_rows)
    row_idx = np.arange(len(class_rows))
    base_idx, rank, step = (field.to_numpy() for field in draws.flatten())
    neighbour_idx = base_idx
    if len(x) > 1 and len(base_idx):
        unique_idx, inverse_idx = np.unique(base_idx, return_inverse=True)
        neighbour_idx = find_nearest_neighbours(x[unique_idx], x, k, own=unique_idx)[0][
            inverse_idx, rank
        ]
    features = np.vstack(
        [x, x[base_idx] + step[:, None] * (x[neighbour_idx] - x[base_idx])]
    )
    is_original = np.arange(len(features)) < len(x)
    base_rows = class_rows.select([*CLASS_KEY, "bar_date"]).take(
        np.concatenate([row_idx, base_idx])
    )
    return pa.table(
        {
            **{name: base_rows[name] for name in CLASS_KEY},
            "row_no": np.arange(1, len(features) + 1),
            "is_synthetic": ~is_original,
            "base_date": base_rows["bar_date"],
            "neighbour_date": class_rows["bar_date"].take(
                pa.array(np.r_[row_idx, neighbour_idx], mask=is_original)
            ),
            "step": pa.array(np.r_[row_idx, step], pa.float64(), mask=is_original),
            **dict(zip(FEATURES, features.T)),
        }
    )
