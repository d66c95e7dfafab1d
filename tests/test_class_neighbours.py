"""Test that same-class neighbour search reuses symbol partitioning and handles edge cases."""

import math
import re

import pytest

from barloom.columns import FEATURES
from barloom.learning.balancing import NEIGHBOUR_SCHEMA, find_class_neighbours
from barloom.plans.training_data import same_class_neighbours, scaled_features
from barloom.sources.sizing import DEFAULT_TASK_BYTES, TASK_BYTES_SETTING
from barloom.sources.tables import DAILY_BARS, InputTable
from tests.comparing import assert_same_rows
from tests.made_up import as_arrow, bars, day, make_df, walk, write_rows

TRAINING = InputTable(
    "training",
    f"symbol string, bar_date date, target int, {', '.join(f'{name} double' for name in FEATURES)}",
)


def make_class_rows(symbol, target, feature_values):
    """Build synthetic rows for one class on consecutive days, varying only the first feature."""
    other_features = [0.0] * (len(FEATURES) - 1)
    return [
        (symbol, day(i), target, float(value), *other_features)
        for i, value in enumerate(feature_values)
    ]


def brute_force_neighbours(rows):
    for i, (symbol, bar_date, target, *features) in enumerate(rows):
        candidates = sorted(
            (math.dist(features, other[3:]), other[1] is None, other[1])
            for j, other in enumerate(rows)
            if j != i and (other[0], other[2]) == (symbol, target)
        )
        for rank, (distance, _, neighbour_date) in enumerate(candidates[:5], 1):
            yield symbol, bar_date, target, rank, neighbour_date, distance


@pytest.mark.parametrize(
    ("task_bytes", "partitions"), [(DEFAULT_TASK_BYTES, 2), (100, 4), (100, 2000)]
)
def test_neighbour_search_adds_no_shuffle_or_sort(
    spark, tmp_path, setting, capsys, task_bytes, partitions
):
    def get_plan_operators(query):
        query(spark, str(tmp_path)).explain()
        return re.findall(r"- (Exchange|Sort|FileScan) ", capsys.readouterr().out)

    write_rows(tmp_path, DAILY_BARS, bars("A", walk(60, 1)))
    setting(TASK_BYTES_SETTING, task_bytes)
    setting("spark.sql.shuffle.partitions", partitions)
    search_operators = get_plan_operators(same_class_neighbours)
    assert search_operators.count("Exchange") == 2
    assert search_operators == get_plan_operators(scaled_features)


def test_partition_count_scales_with_input_file_size(spark, tmp_path, setting, capsys):
    (part_file,) = write_rows(
        tmp_path, TRAINING, make_class_rows("A", 0, range(9))
    ).iterdir()
    setting(TASK_BYTES_SETTING, part_file.stat().st_size // 7 + 1)
    find_class_neighbours(TRAINING.read(spark, str(tmp_path))).explain()
    assert re.findall(r"hashpartitioning\([^)]*, (\d+)\)", capsys.readouterr().out) == [
        "7"
    ]


def test_null_keys_duplicate_rows_and_small_classes_match_brute_force(spark):
    rows = [
        *make_class_rows("A", 0, (0, 1, -1, 2, -2, 3, -3, 0)),
        *make_class_rows("A", 1, (0, 5)),
        *make_class_rows("A", 2, (1,)),
        *make_class_rows("A", 7, (0, 2, 3)),
        *make_class_rows("A", None, (0, 4, 6)),
        *make_class_rows(None, 0, (0, 1, 3)),
        *make_class_rows(None, None, (2, 9)),
        *make_class_rows("", None, (1, 8)),
        *make_class_rows("ALONE", 1, (0,)),
        *make_class_rows("TWICE", 0, (0, 1, 4, 9)) * 2,
    ]
    rows.append(("A", None, *rows[0][2:]))
    expected = as_arrow(NEIGHBOUR_SCHEMA, list(brute_force_neighbours(rows)))
    assert_same_rows(
        find_class_neighbours(make_df(spark, TRAINING, rows[::-1]).repartition(3)),
        expected,
    )


def test_empty_input_returns_no_neighbours(spark):
    assert_same_rows(
        find_class_neighbours(make_df(spark, TRAINING, [])),
        as_arrow(NEIGHBOUR_SCHEMA, []),
    )
