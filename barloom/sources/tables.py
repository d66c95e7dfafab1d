"""The input tables and their declared schemas."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PRICE_FIELDS = (
    "open_price double, high_price double, low_price double, close_price double"
)
BATCH_BYTES_SETTING = "spark.barloom.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 * 2**30


def batch_limit_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, int]:
    """Return file source options that split a backlog into bounded batches without data loss."""
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": files_per_batch}
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return {"maxBytesPerTrigger": int(max_bytes)}


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table. The declared schema avoids inferring one from the file footers."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of both existing and newly arriving files."""
        reader = spark.readStream.schema(self.schema).options(
            **batch_limit_options(spark, files_per_batch)
        )
        # The streaming file source rejects a path to a single file, but accepts a glob matching it.
        escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", str(data_dir))
        return reader.parquet(f"{escaped_dir}/{{{self.name}.parquet}}")


DAILY_BARS = InputTable(
    "daily_bars",
    f"symbol string, bar_date date, {PRICE_FIELDS}, volume bigint, fetched_at timestamp_ntz",
)
INTRADAY_BARS = InputTable(
    "intraday_bars",
    f"symbol string, bar_time timestamp_ntz, {PRICE_FIELDS}, volume bigint,"
    " fetched_at timestamp_ntz",
)
RAW_QUOTES = InputTable(
    "raw_quotes",
    f"ticker string, bar_date date, {PRICE_FIELDS}, adj_close double, volume bigint,"
    " fetched_at timestamp_ntz",
)
WATCHLIST = InputTable("watchlist", "symbol string, ticker string")
PRICE_FILES = InputTable(
    "price_files",
    "file_id bigint, file_name string, symbol string, saved_at timestamp_ntz, csv_text string",
)
MODEL_SCORES = InputTable(
    "model_scores",
    "symbol string, bar_date date, model_name string, probabilities array<double>,"
    " held_out boolean, scored_at timestamp_ntz",
)
TRADE_SIGNALS = InputTable(
    "trade_signals",
    "symbol string, bar_date date, close_price double, signal_code int, issued_at timestamp_ntz",
)
