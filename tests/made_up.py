"""Builders for small test datasets. All symbols, prices and malformed files are synthetic."""

import math
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BASE_MODELS, FEATURES
from barloom.sources import tables
from barloom.sources.tables import InputTable

NAN, INF = math.nan, math.inf
FIRST_DAY = date(2024, 12, 1)
LATE_TIMESTAMP = datetime(2025, 7, 1)
EDGE_CASE_SYMBOLS = (
    "007",
    "7",
    "abc",
    "ABC",
    " padded ",
    'a,"b"/c\\d%=*',
    "Öl 指数",
    "😀",
    "ｚ",
    "",
    "a\nb",
)
ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

MALFORMED_FILES = (
    None,
    "",
    "date,close",
    "\n2024-01-02,1\n",
    "<html>try later</html>\n<p>sorry</p>",
    "\ufeff Timestamp ,Open,HIGH,low,Adj Close,Volume\r\n,aaa,aaa,aaa,aaa,aaa\r\n"
    "2024-01-04,11,12,10,11.5,1200.0\r\n \t\r\n2024-01-02,10,11,9,10.5,1000,surplus\r\n"
    "not-a-date,1,1,1,1,1\r\n2024-01-03,10.5,11,10,NaN,900\r\n"
    "2024-01-05,12d,13,11,12.5,\r\n,,,\r\n",
    'note,"Date",adjclose,adj_close,volume\n"a, ""b"", c","01/02/2024",1," 2.5 ","1,200"\n'
    ",02/30/2024,1,2,3\n,2024-01-02 23:00:00-09:00,1,+.5e1,1e999\n,2024-01-031,1,2\n"
    ',0000-01-01,1,2\n5" disk,2024-01-08,1,-0x1F\n,2024-01-09T16:00:00,1,-3.\n,2024-01-10',
    "timestamp,date,close,Close\n2020-01-01,2024-01-02,7,8\n2020-01-01,2024-01-02,0,9\n",
)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=offset)


def default_fetch_time(bar_date: date) -> datetime:
    """Return the default fetch timestamp for a bar: 22:00 on its date."""
    return datetime.combine(bar_date, time(22))


def walk(length: int, seed: int, step: float = 0.015) -> list[float]:
    """Generate a geometric random walk of prices starting near 100."""
    log_returns = np.random.default_rng(seed).normal(0, step, length)
    return np.round(100 * np.exp(log_returns.cumsum()), 4).tolist()


def make_bar(
    symbol: str, bar_time: date, price: float | None, fetched_at: datetime | None = None
) -> tuple:
    """Build a raw bar row with open, high, low and close all set to ``price``."""
    return (
        symbol,
        bar_time,
        price,
        price,
        price,
        price,
        1000,
        fetched_at or default_fetch_time(bar_time),
    )


def bars(
    symbol: str, closes: Sequence[float], bar_times: Sequence[date] | None = None
) -> list[tuple]:
    """Build raw bar rows from ``closes``, on consecutive days unless ``bar_times`` is given."""
    rows = []
    for i, close in enumerate(closes):
        bar_time = bar_times[i] if bar_times else day(i)
        open_price = round(close * (1 + math.sin(i) / 400), 4)
        high = max(open_price, close) + 0.5
        low = min(open_price, close) - 0.5
        rows.append(
            (
                symbol,
                bar_time,
                open_price,
                high,
                low,
                close,
                1000 + 97 * (i % 7),
                default_fetch_time(bar_time),
            )
        )
    return rows


def make_bar_times(bars_per_day: Sequence[int]) -> list[datetime]:
    """Generate bar timestamps on consecutive days, one second apart and ending at 23:59:59."""
    return [
        datetime.combine(day(offset + 1), time()) - timedelta(seconds=count - i)
        for offset, count in enumerate(bars_per_day)
        for i in range(count)
    ]


def as_arrow(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema string."""
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def make_df(
    spark: SparkSession, table_or_schema: InputTable | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema or a DDL string."""
    schema = (
        table_or_schema if isinstance(table_or_schema, str) else table_or_schema.schema
    )
    return spark.createDataFrame(as_arrow(schema, rows), schema)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows evaluated so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_rows(data_dir: Path, table: InputTable, rows: Sequence[tuple]) -> Path:
    """Append rows to a table as a new Parquet part file and return the table directory."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        as_arrow(table.schema, rows), table_dir / f"part-{part_index}.parquet"
    )
    return table_dir


def make_clusters(
    symbol: str, class_sizes: Sequence[int], centres: Sequence[float], seed: int
) -> pd.DataFrame:
    """Build a design matrix in which every feature of class i is within 1 of ``centres[i]``."""
    rng = np.random.default_rng(seed)
    target = rng.permutation(np.repeat(np.arange(3, dtype=np.int32), class_sizes))
    features = np.take(centres, target)[:, None] + rng.uniform(
        -1, 1, (len(target), len(FEATURES))
    )
    return make_design_matrix(symbol, features, target)


def make_design_matrix(
    symbol: str, features: np.ndarray, target: np.ndarray | int
) -> pd.DataFrame:
    """Build a design matrix from features and class labels, with rows on consecutive days."""
    keys_pdf = pd.DataFrame(
        {"symbol": symbol, "bar_date": [day(i) for i in range(len(features))]}
    )
    return keys_pdf.join(pd.DataFrame(features, columns=FEATURES)).assign(
        target=np.int32(target)
    )


def make_design_df(spark: SparkSession, *matrices: pd.DataFrame) -> DataFrame:
    """Concatenate pandas design matrices into one Spark DataFrame."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(matrices), preserve_index=False)
    )


def edge_case_tables() -> dict[InputTable, list[tuple]]:
    """Return edge-case rows for every input table."""
    return {
        tables.DAILY_BARS: _edge_case_daily_bars(),
        tables.INTRADAY_BARS: _edge_case_intraday_bars(),
        tables.RAW_QUOTES: _edge_case_quotes(),
        tables.WATCHLIST: [
            *((symbol, "RAW=F") for symbol in EDGE_CASE_SYMBOLS),
            *(
                (symbol, symbol)
                for symbol in ("WALK", "BARS49", "BARS50", "BROKEN", "NOWHERE")
            ),
        ],
        tables.PRICE_FILES: [
            (-i, "prices.csv", "abc", default_fetch_time(day(i // 2)), text)
            for i, text in enumerate(MALFORMED_FILES, 1)
        ],
        tables.MODEL_SCORES: _edge_case_scores(),
        tables.TRADE_SIGNALS: _edge_case_signals(),
    }


def _edge_case_daily_bars() -> list[tuple]:
    rows = bars("WALK", walk(215, 1)) + bars("walk", walk(130, 2))
    rows += rows[:5]
    rows += [
        make_bar("WALK", day(60 + i), invalid_price, LATE_TIMESTAMP)
        for i, invalid_price in enumerate((None, NAN, INF, 0, -1))
    ]
    rows += [
        make_bar("WALK", day(70), NAN, default_fetch_time(day(0))),
        make_bar("WALK", day(3), 99, LATE_TIMESTAMP),
    ]
    for count in (1, 49, 50, 51, 53):
        rows += bars(f"BARS{count}", walk(count, count))
    rows += bars("CALM", walk(140, 3, step=0.001))
    rows += bars("NEWCOMER", walk(60, 4), [day(120 + i) for i in range(60)])
    rows += bars("HALTED", walk(60, 5)) + [
        make_bar("HALTED", day(i), 90.1) for i in range(70, 100)
    ]
    rows += [make_bar("FLAT", day(i), 0.1) for i in range(60)]
    rows += [
        make_bar("EDGE", day(i), price)
        for i, price in enumerate((100, 101, 100, 99, 200, 202.1))
    ]
    rows += [make_bar("BROKEN", day(0), NAN)]
    rows += [make_bar(symbol, day(0), 5) for symbol in EDGE_CASE_SYMBOLS]
    rows += [
        make_bar("abc", date(2025, 6, 30) - timedelta(days), 5)
        for days in (0, 1, 1825, 1826)
    ]
    volumes = [0] * 55 + [10] * 10 + [None] + [10] * 24
    rows += [
        (*row[:6], volume, row[7])
        for row, volume in zip(bars("THIN", walk(90, 6)), volumes)
    ]
    return rows


def _edge_case_intraday_bars() -> list[tuple]:
    bar_times = make_bar_times([1, 1, 40, 2, 0, 1, 75, 3, 3, 1, 30])
    rows = bars("TICK", walk(len(bar_times), 7, step=0.002), bar_times)
    rows += rows[:3] + [
        make_bar("TICK", bar_times[1], NAN, LATE_TIMESTAMP),
        make_bar("TICK", bar_times[50], 101, LATE_TIMESTAMP),
    ]
    rows += [
        (*make_bar("STILL", bar_time, 3)[:6], None, LATE_TIMESTAMP)
        for bar_time in make_bar_times([30, 30])
    ]
    prices = (100, 99, 99.01, 99.02, 99.01, 101, 101.01, 101, 95, 95.01)
    return rows + [
        make_bar("SLOW", bar_time, price)
        for bar_time, price in zip(make_bar_times([1, 1, 3, 3, 2]), prices)
    ]


def _edge_case_quotes() -> list[tuple]:
    close_pairs = (
        (10, 5),
        (10, 10),
        (0, 5),
        (None, 5),
        (NAN, 5),
        (10, INF),
        (-4, 2),
        (1e-7, 1e21),
    )
    rows = [
        (
            "RAW=F",
            day(i),
            0.1 + 0.2,
            INF,
            None,
            close,
            adj_close,
            None,
            default_fetch_time(day(i)),
        )
        for i, (close, adj_close) in enumerate(close_pairs)
    ]
    boundary_dates = [date(2025, 6, 30) - timedelta(days) for days in (0, 1, 730, 731)]
    rows += [
        ("RAW=F", quote_date, 1, 2, 1, 2, 1, 2**62, LATE_TIMESTAMP)
        for quote_date in (day(0), *boundary_dates)
    ]
    return [*rows, *rows[:2], ("raw=f", day(0), 1, 1, 1, 1, 1, 1, LATE_TIMESTAMP)]


def _edge_case_scores() -> list[tuple]:
    rng = np.random.default_rng(8)

    def sample_probabilities() -> list[float]:
        return rng.dirichlet([1, 1, 1]).round(1).tolist()

    rows = [
        (
            "WALK",
            day(i),
            model,
            sample_probabilities(),
            i % 3 == 0,
            default_fetch_time(day(i)),
        )
        for i in range(45, 110)
        for model in (*BASE_MODELS, "KNN")
    ]
    edge_case_probs = (
        None,
        [],
        [0.5, 0.5],
        [0.2] * 4,
        [NAN, 0, 1],
        [None, 0, 1],
        [0.4, 0.4 + 1e-10, 0.2],
    )
    rows += [
        ("WALK", day(66 + 3 * i), "knn", probs, True, LATE_TIMESTAMP)
        for i, probs in enumerate(edge_case_probs)
    ]
    rows += [("WALK", day(90), "adaboost", [0, 0, 1], None, LATE_TIMESTAMP)]
    rows += [("walk", day(60), "knn", [0, 0, 1], False, LATE_TIMESTAMP)]
    rows += [
        ("CALM", day(60), model, [0, 1, 0], True, LATE_TIMESTAMP)
        for model in ("adaboost", "knn")
    ]
    return [
        *rows,
        *rows[:7],
        ("NOWHERE", day(0), "knn", [1, 0, 0], True, LATE_TIMESTAMP),
    ]


def _edge_case_signals() -> list[tuple]:
    codes = np.random.default_rng(9).choice([None, -1, 0, 1, 2, 3], 100).tolist()
    rows = [
        ("WALK", day(i * i // 20 + i), close, code, default_fetch_time(day(0)))
        for i, (close, code) in enumerate(zip(walk(100, 9), codes))
    ]
    rows += [
        ("WALK", day(i), invalid_price, 2, LATE_TIMESTAMP)
        for i, invalid_price in enumerate((None, NAN, INF, 0))
    ]
    for symbol, code in (
        ("BUYS", 2),
        ("SELLS", 1),
        ("HOLDS", None),
        ("ｚ", 2),
        ("😀", 2),
    ):
        rows += [(symbol, day(i), 10 + i, code, LATE_TIMESTAMP) for i in range(3)]
    return [
        *rows,
        *rows[:9],
        ("LAST", day(0), 5, 0, LATE_TIMESTAMP),
        ("LAST", day(400), 6, 2, LATE_TIMESTAMP),
    ]
