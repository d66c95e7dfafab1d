"""Tests that the partition count for latest-version deduplication scales with input size."""

import re
from math import ceil

import pytest

from barloom.plans.catalogue import QUERIES
from barloom.plans.inputs import daily_bars
from barloom.sources.sizing import TASK_BYTES_SETTING
from barloom.sources.tables import DAILY_BARS
from tests.comparing import assert_same_rows
from tests.made_up import LATE_TIMESTAMP, make_bar, bars, day, walk, write_rows

MODEL_ROW_QUERIES = (
    "feature_quantile_bins",
    "knn_signals",
    "decision_tree_signals",
    "scaled_features",
    "smote_balance",
    "scaler_statistics",
    "adaboost_rounds",
    "stratified_split",
    "chronological_split",
    "model_rows",
    "class_balance",
)


@pytest.fixture
def feed(tmp_path):
    """Return a file of duplicated bars with one valid and one invalid correction."""
    rows = 2 * (bars("A", walk(80, 1)) + bars("B", walk(80, 2)))
    rows += [
        make_bar("A", day(60), 99.0, LATE_TIMESTAMP),
        make_bar("B", day(60), None, LATE_TIMESTAMP),
        make_bar(None, day(0), 1.0),
    ]
    (file,) = write_rows(tmp_path, DAILY_BARS, rows).iterdir()
    return file


@pytest.mark.parametrize("name", MODEL_ROW_QUERIES)
def test_dedup_partition_count_scales_with_input_size(
    spark, tmp_path, feed, setting, capsys, name
):
    for num_tasks in (20, 40):
        setting(TASK_BYTES_SETTING, ceil(feed.stat().st_size / num_tasks))
        QUERIES[name](spark, str(tmp_path)).explain()
        plan = capsys.readouterr().out
        partition_counts = re.findall(
            r"hashpartitioning\(symbol#\d+, bar_date#\d+, (\d+)\)", plan
        )
        assert partition_counts == [str(num_tasks // 4)]
        assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_dedup_result_is_independent_of_partition_count(spark, tmp_path, feed, setting):
    expected = daily_bars(spark, str(tmp_path)).toArrow()
    setting(TASK_BYTES_SETTING, ceil(feed.stat().st_size / 40))
    repartitioned_df = daily_bars(spark, str(tmp_path))
    assert (repartitioned_df.rdd.getNumPartitions(), len(expected)) == (10, 160)
    assert_same_rows(repartitioned_df, expected)
