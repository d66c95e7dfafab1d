"""Test lenient CSV parsing. The malformed inputs are synthetic."""

import csv
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from barloom.columns import OHLCV
from barloom.functions.parsing import parse_date, parse_number, split_fields, unquote
from barloom.operators.price_files import parse_lines, get_rejected_lines
from barloom.sources.tables import PRICE_FILES
from tests.made_up import MALFORMED_FILES, LATE_TIMESTAMP, make_df


def apply_parser(spark, parser, texts) -> list:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(parser(col("text"))).collect()]


def fields_of(line):
    return transform(split_fields(line), unquote)


def test_parse_number_accepts_valid_input_and_returns_null_otherwise(spark):
    numbers = {"8.5": 8.5, "+1.2e+02": 120, "-.5": -0.5, "3.": 3, "007": 7}
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "Infinity",
        "37d",
        "1f",
        "0x1F",
        "1,200",
        "1.2.3",
        "1e999",
        "-",
    ]
    assert apply_parser(spark, parse_number, numbers) == list(numbers.values())
    assert apply_parser(spark, parse_number, invalid) == [None] * len(invalid)


def test_parse_date_ignores_time_zone_and_returns_null_for_invalid_input(spark):
    dates = [
        "2024-03-08",
        "03/08/2024",
        "2024-03-08 00:00:00+09:00",
        "2024-03-08T23:59:59-11:00",
    ]
    invalid = [
        None,
        "",
        "2023-02-29",
        "13/01/2024",
        "2024-3-8",
        "2024",
        "2024-03-081",
        "x2024-03-08",
    ]
    assert apply_parser(spark, parse_date, dates + invalid) == [
        date(2024, 3, 8)
    ] * 4 + [None] * len(invalid)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    lines=st.lists(
        st.lists(st.text('a1 ,"\\é', max_size=6), min_size=1, max_size=5), min_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_fields_round_trip_through_standard_csv_writer(spark, lines, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(lines)
    expected = [[field.strip() for field in line] for line in lines]
    assert apply_parser(spark, fields_of, buffer.getvalue().splitlines()) == expected


def test_parses_very_long_quoted_field(spark):
    long_field = 'say ""so"", twice;' * 20_000
    assert apply_parser(spark, fields_of, [f'"{long_field}",7']) == [
        [long_field.replace('""', '"'), "7"]
    ]


def test_parses_file_with_header_aliases_padding_and_malformed_lines(spark):
    text = next(text for text in MALFORMED_FILES if text and "Timestamp" in text)
    parsed_df = parse_lines(
        make_df(spark, PRICE_FILES, [(1, "a.csv", "A", LATE_TIMESTAMP, text)])
    )
    assert parsed_df.select("line_no", "bar_date", *OHLCV).collect() == [
        (2, None, None, None, None, None, None),
        (3, date(2024, 1, 4), 11, 12, 10, 11.5, 1200),
        (5, date(2024, 1, 2), 10, 11, 9, 10.5, 1000),
        (6, None, 1, 1, 1, 1, 1),
        (7, date(2024, 1, 3), 10.5, 11, 10, None, 900),
        (8, date(2024, 1, 5), None, 13, 11, 12.5, None),
        (9, None, None, None, None, None, None),
    ]
    assert dict(
        get_rejected_lines(parsed_df).select("line_no", "reason").collect()
    ) == {
        2: "no readable date",
        6: "no readable date",
        7: "no readable close",
        9: "no readable date",
    }
