"""End-to-end tests for CLI commands, from argument parsing to output files."""

import pandas as pd
import pytest

from barloom.cli import main
from barloom.sources.tables import DAILY_BARS
from tests.made_up import LATE_TIMESTAMP, NAN, make_bar, bars, day, walk, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, data_dir, output_dir) -> None:
    main([*command.split(), "--data", str(data_dir), "--output", str(output_dir)])


def read_csv(directory) -> pd.DataFrame:
    return pd.concat(
        [part for part in map(pd.read_csv, directory.glob("*.csv")) if len(part)]
    )


def test_streaming_signals_match_batch_scoring_after_corrections(tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    history = bars("A", walk(130, 1))
    write_rows(data_dir, DAILY_BARS, history[:125])
    run(f"train --as-of {day(115)}", data_dir, output_dir)
    run(f"stream signals --as-of {day(115)}", data_dir, output_dir)
    corrections = [
        make_bar("A", day(112), 50, LATE_TIMESTAMP),
        make_bar("A", day(120), NAN, LATE_TIMESTAMP),
    ]
    write_rows(data_dir, DAILY_BARS, history[125:] + corrections)
    run(f"stream signals --as-of {day(115)}", data_dir, output_dir)
    run(f"score --as-of {day(115)}", data_dir, output_dir)

    streamed_pdf = pd.read_parquet(output_dir / "model_signals").sort_values("bar_date")
    assert list(streamed_pdf["bar_date"]) == [
        day(i) for i in range(115, 130) if i != 120
    ]
    assert list(streamed_pdf["p_buy"]) == pytest.approx(
        list(read_csv(output_dir / "signals")["p_buy"])
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [("ingest", "bars"), ("upsert", "price_history"), ("refresh", "current_features")],
)
def test_load_commands_create_output_directory(tmp_path, command, table):
    write_rows(tmp_path, DAILY_BARS, bars("A", [5, 6, 7]))
    run(command, tmp_path, tmp_path / "out")
    assert sorted(pd.read_parquet(tmp_path / "out" / table)["close_price"]) == [5, 6, 7]


def test_exported_quotes_round_trip_using_labels(odd_dir, tmp_path):
    run("export-quotes --as-of 2025-06-30 --days 1", odd_dir, tmp_path)
    assert set(read_csv(tmp_path / "quotes_combined")["date"]) == {"2025-06-29"}
    run(
        f"close-series --labels {tmp_path}/quote_labels",
        tmp_path / "quotes_per_symbol",
        tmp_path,
    )
    exported_closes = read_csv(tmp_path / "quotes_combined")["close"].dropna()
    assert sorted(read_csv(tmp_path / "close_series")["close_price"]) == sorted(
        exported_closes
    )


def test_merge_files_upserts_new_files_and_quarantines_unlabelled_ones(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    labels_path = tmp_path / "labels.csv"
    labels_path.write_text("file,symbol\nfirst.csv,OIL\nsecond.CSV,OIL\n")
    (input_dir / "first.csv").write_text("date,close\n2024-01-02,1\n2024-01-03,2\n")
    run(f"merge-files --labels {labels_path}", input_dir, tmp_path)
    (input_dir / "second.CSV").write_text("Adj Close,Timestamp\n20,01/03/2024\n")
    (input_dir / "OIL.csv").write_text("date,close\n2024-01-04,300\n")
    run(f"merge-files --labels {labels_path}", input_dir, tmp_path)
    assert sorted(pd.read_parquet(tmp_path / "file_series")["close_price"]) == [1, 20]
    assert list(pd.read_parquet(tmp_path / "line_quarantine")["file_name"]) == [
        "OIL.csv"
    ]


def test_query_saves_result_as_parquet(odd_dir, tmp_path):
    main(
        [
            "query",
            "top_strategies",
            "--data",
            odd_dir,
            "--save-as",
            str(tmp_path / "top"),
        ]
    )
    assert list(pd.read_parquet(tmp_path / "top")["place"]) == list(range(1, 11))
