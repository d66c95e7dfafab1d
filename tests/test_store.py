"""Tests that stored tables stay readable and consistent if an update fails at any stage."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from barloom.sources.store import BUCKETS_SETTING, BY_DAY, BY_MONTH, STAGED, StoredTable
from barloom.sources.workspace import materialize, new_run_path, shared_folder
from tests.made_up import day, make_df

SCHEMA = "symbol string, bar_date date, value int"
DECEMBER = day(0)
JANUARY = day(31)
FEBRUARY = day(62)
INITIAL_ROWS = [
    ("A", DECEMBER, 1),
    ("A", JANUARY, 2),
    ("A", FEBRUARY, 3),
    ("B", JANUARY, 4),
]
ROWS_AFTER_REPLACE = [("A", DECEMBER, 1), ("A", JANUARY, 20), ("B", JANUARY, 4)]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), "values", SCHEMA, BY_MONTH)
    stored_table.overwrite(make_df(spark, SCHEMA, INITIAL_ROWS))
    return stored_table


def update_january_and_delete_february(table):
    keys_df = make_df(
        table.spark, "symbol string, bar_date date", [("A", JANUARY), ("A", FEBRUARY)]
    )
    table.replace(keys_df, make_df(table.spark, SCHEMA, [("A", JANUARY, 20)]))


def read_raw_parquet(table):
    return sorted(table.spark.read.parquet(table.path).drop("bar_month").collect())


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path), "values", SCHEMA, BY_MONTH).read()
    assert (df.columns, df.count()) == (["symbol", "bar_date", "value"], 0)


def test_update_rewrites_only_affected_partitions(table):
    december_partition = Path(table.path, "bar_month=202412")
    files_before = set(december_partition.iterdir())
    update_january_and_delete_february(table)
    assert (
        sorted(table.read().collect()) == read_raw_parquet(table) == ROWS_AFTER_REPLACE
    )
    assert set(december_partition.iterdir()) == files_before
    assert table.spark.read.parquet(table.path + STAGED).isEmpty()


def test_failure_during_staging_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="executor lost"):
        table.update(
            {202501}, lambda df: df.filter(raise_error("executor lost").isNull())
        )
    assert sorted(table.read().collect()) == INITIAL_ROWS
    update_january_and_delete_february(table)
    assert sorted(table.read().collect()) == ROWS_AFTER_REPLACE


def test_failure_during_partition_swap_loses_no_data(table, monkeypatch):
    original_write = StoredTable._write

    def delete_january_and_fail(self, df, path, *args, **kwargs):
        if path != self.path:
            return original_write(self, df, path, *args, **kwargs)
        for file in Path(path, "bar_month=202501").iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write", delete_january_and_fail)
        update_january_and_delete_february(table)
    assert sorted(table.read().collect()) == ROWS_AFTER_REPLACE

    table.update({202412}, lambda df: df)
    assert read_raw_parquet(table) == ROWS_AFTER_REPLACE


def test_read_rejects_mismatched_partitioning(table):
    with pytest.raises(ValueError, match="partitioned by bar_month"):
        replace(table, partitioning=BY_DAY).read()


def test_existing_table_keeps_bucket_count_when_config_changes(
    spark, tmp_path, setting
):
    StoredTable.by_symbol(spark, tmp_path, "values", SCHEMA).overwrite(
        make_df(spark, SCHEMA, INITIAL_ROWS)
    )
    setting(BUCKETS_SETTING, 7)
    old, new = (
        StoredTable.by_symbol(spark, tmp_path, name, SCHEMA)
        for name in ("values", "new")
    )
    update_january_and_delete_february(old)
    assert sorted(old.read().collect()) == ROWS_AFTER_REPLACE
    assert old.partitioning != new.partitioning


def test_overwrite_preserves_unrelated_files(spark, table, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    table.overwrite(make_df(spark, SCHEMA, []))
    assert table.read().count() == 0
    assert (tmp_path / "mine.txt").read_text() == "keep"


def test_intermediate_data_is_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(3))
    assert new_run_path(spark, "trial").startswith(checkpoint_dir)
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_local_session_defaults_to_temp_checkpoint_dir_removed_on_exit():
    script = """
from unittest.mock import Mock
from barloom.sources.workspace import shared_folder
session = Mock()
session.conf.get.return_value = session.sparkContext.getCheckpointDir.return_value = None
session.sparkContext.master = "local[2]"
folder = shared_folder(session)
session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
open(folder + "/part-0", "w").close()
print(folder, end="")
"""
    root = Path(__file__).parents[1]
    checkpoint_dir = subprocess.check_output(
        [sys.executable, "-c", script], cwd=root, timeout=120
    )
    assert not Path(checkpoint_dir.decode()).exists()
