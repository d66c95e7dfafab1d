"""Test that incremental updates scale with batch size and match a full recomputation."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, when
from barloom.jobs.file_series import FileSeries
from barloom.operators.running import with_running_sums
from barloom.plans.inputs import snapshot_labels
from barloom.sources import tables
from barloom.sources.store import BY_MONTH
from barloom.streaming.rollups import DailyRollup, ModelAccuracy
from barloom.streaming.stores import StreamingBarStore
from tests.made_up import (
    LATE_TIMESTAMP,
    make_bar,
    bars,
    with_row_counter,
    day,
    make_df,
    make_bar_times,
    write_rows,
)

# Day 0 is the first of December, day 90 the first of March and day 212 the first of July.
DAYS = 220


def files_by_month(table) -> dict[int, set[Path]]:
    """Group a table's Parquet files by month, indexed chronologically from zero."""
    monthly_files = {}
    for partition_value, partition_dir in table.partitions().items():
        month = partition_value // table.partitioning.buckets
        monthly_files.setdefault(month, set()).update(
            Path(partition_dir).glob("*.parquet")
        )
    return {
        index: monthly_files[month] for index, month in enumerate(sorted(monthly_files))
    }


def corrupt_files(files: set[Path]) -> dict[Path, bytes]:
    """Overwrite files with zeros so that reads fail, and return their original contents."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    return contents


def restore_files(contents: dict[Path, bytes]) -> None:
    for file, content in contents.items():
        file.write_bytes(content)


def test_price_file_merge_rewrites_only_affected_months(spark, tmp_path):
    store = FileSeries(spark, str(tmp_path))
    for file_id, lines in enumerate(["2024-01-02,1\n2024-02-02,2", "2024-02-05,3"]):
        january_files = files_by_month(store.series).get(0)
        file_row = (file_id, "a.csv", "A", LATE_TIMESTAMP, f"date,close\n{lines}")
        store.merge(make_df(spark, tables.PRICE_FILES, [file_row]))
    assert files_by_month(store.series)[0] == january_files
    assert store.read().count() == 3


@pytest.mark.parametrize("kind", [StreamingBarStore])
def test_batch_is_read_once(spark, tmp_path, kind):
    batch_df, rows_read = with_row_counter(
        make_df(spark, tables.DAILY_BARS, bars("A", [1, 2, 3]))
    )
    kind(spark, str(tmp_path)).apply(batch_df)
    assert rows_read.value == 3


def test_model_accuracy_prunes_label_partitions_by_month(spark, tmp_path):
    write_rows(
        tmp_path,
        tables.DAILY_BARS,
        [make_bar("A", day(0), 100), make_bar("A", day(40), 90)],
    )
    labels = snapshot_labels(spark, str(tmp_path))
    corrupt_files(files_by_month(labels)[0])
    accuracy = ModelAccuracy(spark, str(tmp_path), labels)
    accuracy.apply(
        make_df(
            spark,
            tables.MODEL_SCORES,
            [("A", day(40), "knn", [0, 0, 1], True, LATE_TIMESTAMP)],
        )
    )
    assert accuracy.read().collect() == [("knn", day(31), 1, 1, 1.0)]


def test_rollup_pushes_down_filter_on_affected_dates(spark, tmp_path, capsys):
    rows = bars("A", [1, 2, 3, 4, 5], make_bar_times([3, 2]))
    rollup = DailyRollup(spark, str(tmp_path), BY_MONTH)
    rollup.table = Mock()
    for batch in (rows[:4], rows[4:]):
        rollup.apply(make_df(spark, tables.INTRADAY_BARS, batch))
    _, recomputed_df = rollup.table.replace.call_args.args
    last_day = rows[4][1].date()
    assert recomputed_df.select("bar_date", "n_bars").collect() == [(last_day, 2)]
    recomputed_df.explain("formatted")
    assert re.search(
        rf"PushedFilters: .*\(bar_date,{last_day}\)", capsys.readouterr().out
    )


def test_version_log_compacts_partitions_independently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("barloom.sources.version_log.COMPACT_EVERY", 3)
    log = DailyRollup(spark, str(tmp_path)).log
    rows = bars("A", [1, 2, 3, 4, 5], make_bar_times([3, 2]))
    for index in (0, 3, 1, 4, 2):
        batch_df = make_df(spark, tables.INTRADAY_BARS, [rows[index]])
        log.record(batch_df.withColumn("bar_date", col("bar_time").cast("date")))
    assert [len(files) for files in files_by_month(log.table).values()] == [1, 2]
    assert log.table.read().count() == 5


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, setting):
    for day_offset in range(3):
        write_rows(tmp_path, tables.DAILY_BARS, [make_bar("A", day(day_offset), 1)])
    setting(tables.BATCH_BYTES_SETTING, 1)
    writer = tables.DAILY_BARS.stream(spark, str(tmp_path)).writeStream.format("noop")
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [1, 1, 1]


def test_running_sums_span_range_partitions_and_group_null_keys(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(200).withColumn("key", when(col("id") >= 190, "small"))
    result_df = with_running_sums(df, ["key"], [desc("id")], {"sum": col("id")})
    assert sorted(result_df.select("id", "sum", "sum_total").collect()) == [
        (i, sum(range(i, group.stop)), sum(group))
        for group in (range(190), range(190, 200))
        for i in group
    ]
