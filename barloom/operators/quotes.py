"""Watchlist symbol mapping and price adjustment for raw quotes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from barloom.columns import BAR_KEY, OHLCV, PRICE_COLUMNS
from barloom.functions.dates import in_look_back
from barloom.operators.versions import (
    has_valid_prices,
    deduplicate_latest,
    null_non_finite,
)

EXPORT_DAYS = 2 * 365
SYMBOLS_PER_SHARD = 200


def get_latest_quotes(downloads: DataFrame) -> DataFrame:
    """Return the latest download per ticker and day, with NaN and infinite prices set to null."""
    quotes = deduplicate_latest(downloads, ("ticker", "bar_date"), "fetched_at")
    return null_non_finite(quotes, (*PRICE_COLUMNS, "adj_close"))


def join_watchlist_symbols(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Join each quote to every watchlist symbol with its ticker, dropping unlisted tickers.

    A ticker with many symbols skews the join output rather than its input, which adaptive query
    execution cannot detect. The join key is therefore salted by sharding each ticker's symbols.
    """
    shard_counts = watchlist.groupBy("ticker").agg(
        ceil(count("*") / SYMBOLS_PER_SHARD).alias("shards")
    )
    symbol_shard = pmod(xxhash64("symbol"), col("shards"))
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    salted_symbols = watchlist.join(shard_counts, "ticker").withColumn(
        "shard", symbol_shard
    )
    salted_quotes = quotes.join(shard_counts, "ticker").withColumn("shard", all_shards)
    return salted_quotes.join(salted_symbols, ["ticker", "shard"]).select(
        *BAR_KEY, *OHLCV
    )


def get_watchlist_quotes(
    downloads: DataFrame, watchlist: DataFrame, as_of: date, days: int = EXPORT_DAYS
) -> DataFrame:
    """Return quotes from the ``days`` days before ``as_of``, keyed by watchlist symbol."""
    recent = get_latest_quotes(
        downloads.filter(in_look_back(col("bar_date"), as_of, days))
    )
    return join_watchlist_symbols(recent, watchlist)


def adjust_quotes(quotes: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends by ``factor``, the ratio of adjusted to raw close."""
    factor = try_divide("adj_close", "close_price")
    return quotes.select(
        "ticker",
        "bar_date",
        factor.alias("factor"),
        *(
            (col(name) * factor).alias(name)
            for name in ("open_price", "high_price", "low_price")
        ),
        col("adj_close").alias("close_price"),
        "volume",
    )


def build_adjusted_bars(downloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build valid, adjusted bars keyed by watchlist symbol, ready for downstream analysis."""
    bars = adjust_quotes(get_latest_quotes(downloads)).filter(has_valid_prices())
    return join_watchlist_symbols(bars, watchlist)
