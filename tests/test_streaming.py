"""Tests that streaming matches batch results despite out-of-order input, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest
from barloom.sources import tables
from barloom.streaming.stores import StreamingBarStore
from tests.made_up import (
    LATE_TIMESTAMP,
    NAN,
    make_bar,
    day,
    default_fetch_time,
    make_df,
)


def test_invalid_correction_supersedes_late_arriving_older_valid_version(
    spark, tmp_path
):
    streaming_store = StreamingBarStore(spark, str(tmp_path))
    versions = [
        (1, default_fetch_time(day(0))),
        (NAN, LATE_TIMESTAMP),
        (2, default_fetch_time(day(1))),
    ]
    incoming_rows = [make_bar("A", day(0), *version) for version in versions]
    for row in incoming_rows:
        streaming_store.apply(make_df(spark, tables.DAILY_BARS, [row]))
    assert streaming_store.read().count() == 0
    assert [
        row.fetched_at for row in streaming_store.store.quarantine.read().collect()
    ] == [LATE_TIMESTAMP]
