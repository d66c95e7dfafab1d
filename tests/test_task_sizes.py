"""Tests that the shuffle partition count scales with input size, keeping task size bounded."""

import re
from math import ceil

import pytest

from barloom.plans.catalogue import QUERIES
from barloom.sources.tables import DAILY_BARS
from tests.made_up import bars, walk, write_rows

PER_SYMBOL_QUERIES = (
    "adaboost_signals",
    "feature_quantile_bins",
    "knn_signals",
    "decision_tree_signals",
    "same_class_neighbours",
    "scaled_features",
    "smote_balance",
    "scaler_statistics",
    "adaboost_rounds",
    "threshold_sweep",
    "stratified_split",
    "chronological_split",
    "model_rows",
    "class_balance",
)
SYMBOL_PARTITIONING_PATTERN = r"hashpartitioning\(symbol#\d+, (?:target#\d+, )?(\d+)\)"


@pytest.mark.parametrize("name", PER_SYMBOL_QUERIES)
def test_symbol_shuffle_partition_count_scales_with_input_size(
    spark, tmp_path, setting, capsys, name
):
    data_dir = tmp_path / "100% odd+name"
    for symbol in "AB":
        table_dir = write_rows(data_dir, DAILY_BARS, bars(symbol, walk(60, 1)))
    input_bytes = sum(file.stat().st_size for file in table_dir.iterdir())
    setting("spark.barloom.inputBytesPerTask", 50)
    QUERIES[name](spark, str(data_dir)).explain()
    partition_counts = re.findall(SYMBOL_PARTITIONING_PATTERN, capsys.readouterr().out)
    assert set(map(int, partition_counts)) == {ceil(input_bytes / 50)}
