"""Tests that partition counts scale with total input size across many files of skewed sizes."""

import re
from math import ceil

import pytest

from barloom.plans.catalogue import QUERIES
from barloom.sources.files import total_bytes
from barloom.sources.sizing import DEDUP_TASK_SIZE_FACTOR, TASK_BYTES_SETTING
from barloom.sources.tables import DAILY_BARS
from tests.made_up import make_bar, bars, day, walk, write_rows

MODEL_ROW_QUERIES = (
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
TASK_BYTES = 10_000


@pytest.fixture(scope="module")
def feed(tmp_path_factory):
    """Return a table directory with 257 single-bar files and one large history file."""
    data_dir = tmp_path_factory.mktemp("uneven") / "100% odd+name"
    batches = [[make_bar("A", day(offset), 10.0)] for offset in range(257)]
    batches.insert(
        1, [row for seed in range(10) for row in bars(f"S{seed}", walk(900, seed))]
    )
    for rows in batches:
        table_dir = write_rows(data_dir, DAILY_BARS, rows)
    return table_dir


def get_total_bytes(files):
    return sum(file.stat().st_size for file in files)


def test_total_bytes_includes_every_input_file(spark, feed):
    uris = DAILY_BARS.read(spark, str(feed.parent)).inputFiles()
    assert total_bytes(spark, uris) == get_total_bytes(feed.iterdir())


def test_total_bytes_excludes_unlisted_sibling_files(spark, feed, tmp_path):
    other_feed = write_rows(tmp_path, DAILY_BARS, bars("B", walk(9, 1)))
    input_files = [feed / "part-1.parquet", other_feed / "part-0.parquet"]
    assert total_bytes(
        spark, [file.as_uri() for file in input_files]
    ) == get_total_bytes(input_files)
    assert total_bytes(spark, []) == 0


@pytest.mark.parametrize("name", MODEL_ROW_QUERIES)
def test_partition_count_reflects_total_size_of_skewed_files(
    spark, feed, setting, capsys, name
):
    setting(TASK_BYTES_SETTING, TASK_BYTES)
    QUERIES[name](spark, str(feed.parent)).explain()
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*, (\d+)\)", capsys.readouterr().out
    )
    num_tasks = ceil(get_total_bytes(feed.iterdir()) / TASK_BYTES)
    assert set(map(int, partition_counts)) == {
        num_tasks,
        ceil(num_tasks / DEDUP_TASK_SIZE_FACTOR),
    }
