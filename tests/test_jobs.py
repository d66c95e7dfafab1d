"""Test batch job outputs and idempotency."""

import csv
from datetime import date
from pathlib import Path

from barloom.jobs.bar_store import BarStore
from barloom.jobs.file_series import FileSeries
from barloom.jobs.price_history import PriceHistory
from barloom.jobs.quote_export import (
    COMBINED_DIR,
    PER_SYMBOL_DIR,
    export_quotes,
    read_export,
)
from barloom.sources.tables import DAILY_BARS, PRICE_FILES, RAW_QUOTES, WATCHLIST
from tests.comparing import assert_same_rows
from tests.made_up import (
    INF,
    LATE_TIMESTAMP,
    NAN,
    EDGE_CASE_SYMBOLS,
    make_bar,
    bars,
    day,
    default_fetch_time,
    make_df,
)


def test_ingest_splits_valid_and_quarantined_bars_and_overwrites_on_rerun(
    spark, tmp_path
):
    store = BarStore(spark, str(tmp_path))
    store.ingest(
        make_df(
            spark,
            DAILY_BARS,
            [make_bar("OLD", day(99), 1), make_bar("OLD", day(98), NAN)],
        )
    )
    raw_bars = [
        *[make_bar("A", day(0), 1)] * 2,
        make_bar("A", day(1), 2),
        ("A", day(1), None, INF, -1, 2, 5, LATE_TIMESTAMP),
        make_bar("A", day(40), NAN),
        make_bar("A", day(40), 3, LATE_TIMESTAMP),
    ]
    store.ingest(make_df(spark, DAILY_BARS, raw_bars))

    assert sorted(store.bars.read().collect()) == [raw_bars[0], raw_bars[-1]]
    assert store.quarantine.read().select("bar_date", "reason").collect() == [
        (
            day(1),
            "open_price is missing; high_price is not finite; low_price is not positive",
        )
    ]
    january_df = store.read_range(["A"], day(35), day(45))
    assert january_df.collect() == [raw_bars[-1]]
    assert len(january_df.inputFiles()) == 1


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    history.start(
        make_df(spark, DAILY_BARS, [make_bar("A", day(0), 1), make_bar("A", day(1), 1)])
    )
    newer_batch = [
        make_bar("A", day(1), NAN, LATE_TIMESTAMP),
        make_bar("A", day(2), 3, LATE_TIMESTAMP),
    ]
    older_batch = [
        make_bar("A", day(1), 2, default_fetch_time(day(5))),
        make_bar("A", day(2), 2),
    ]
    for batch in (newer_batch, older_batch, older_batch):
        history.merge(make_df(spark, DAILY_BARS, batch))
    assert sorted(
        history.table.read().select("bar_date", "close_price", "outcome").collect()
    ) == [
        (day(0), 1, "kept"),
        (day(1), None, "updated"),
        (day(2), 3, "inserted"),
    ]


def test_rebuild_keeps_latest_valid_line_and_is_idempotent(spark, tmp_path):
    # The third file is intentionally malformed.
    files = [
        (
            9,
            "a.csv",
            "A",
            default_fetch_time(day(0)),
            "date,close,volume\n2024-01-02,1,5\n2024-01-03,1,5",
        ),
        (1, "b.csv", "A", LATE_TIMESTAMP, "date,close\n2024-01-02,2"),
        (
            2,
            "c.csv",
            "A",
            LATE_TIMESTAMP,
            "date,close\n2024-01-02,3\n2024-01-02,4\n2024-01-03,n/a",
        ),
    ]
    store = FileSeries(spark, str(tmp_path))
    for _ in range(2):
        store.rebuild(make_df(spark, PRICE_FILES, files))
    merged_df = store.read().select("close_price", "volume", "file_id")
    assert sorted(merged_df.collect()) == [(1, 5, 9), (4, None, 2)]
    assert store.quarantine.read().collect() == [
        (2, "c.csv", "A", LATE_TIMESTAMP, 4, "2024-01-03,n/a", "no readable close")
    ]


def test_export_writes_one_sorted_file_per_symbol_and_overwrites_on_rerun(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barloom.operators.quotes.SYMBOLS_PER_SHARD", 3)
    rows = [("T", day(i), 1, 2, NAN, 1.5, 1, 7, LATE_TIMESTAMP) for i in (2, 0, 1)]
    quotes_df = make_df(spark, RAW_QUOTES, rows)
    output_dir = str(tmp_path / "not" / "there" / "yet")
    for symbols in (["DROPPED"], EDGE_CASE_SYMBOLS):
        watchlist_df = make_df(spark, WATCHLIST, [(symbol, "T") for symbol in symbols])
        export_quotes(quotes_df, watchlist_df, output_dir, date(2025, 1, 1))

    exported_symbols = []
    for file in Path(output_dir, PER_SYMBOL_DIR).glob("*/*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *lines = csv.reader(csv_file)
        symbol = lines[0][-1]
        assert header == ["date", "open", "high", "low", "close", "volume", "symbol"]
        assert lines == [
            [str(day(i)), "1.0", "2.0", "", "1.5", "7", symbol] for i in range(3)
        ]
        exported_symbols.append(symbol)
    assert sorted(exported_symbols) == sorted(EDGE_CASE_SYMBOLS)
    assert_same_rows(
        read_export(spark, output_dir, PER_SYMBOL_DIR),
        read_export(spark, output_dir, COMBINED_DIR),
    )
