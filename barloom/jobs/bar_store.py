"""The validated bar table used by analyses, and its quarantine table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.columns import BAR_KEY
from barloom.operators.versions import (
    has_valid_prices,
    deduplicate_latest,
    get_rejected_bars,
)
from barloom.sources.store import BY_MONTH, StoredTable
from barloom.sources.tables import DAILY_BARS
from barloom.sources.workspace import cached, materialize


class BarStore:
    """Stores the latest record per symbol and date in ``bars`` if valid, else in ``quarantine``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.bars = StoredTable(spark, output_dir, "bars", DAILY_BARS.schema, BY_MONTH)
        self.quarantine = StoredTable(
            spark,
            output_dir,
            "bar_quarantine",
            f"{DAILY_BARS.schema}, reason string",
            BY_MONTH,
        )

    def ingest(self, raw_bars: DataFrame) -> None:
        """Deduplicate and validate ``raw_bars``, overwriting both tables."""
        with cached(deduplicate_latest(raw_bars, BAR_KEY, "fetched_at")) as latest:
            self.bars.overwrite(latest.filter(has_valid_prices()))
            self.quarantine.overwrite(get_rejected_bars(latest))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of raw bars. Batches may arrive in any order.

        The latest record for a key is either in the batch or remains in its current table, so a
        merge that fails between the two table writes is safe to retry.
        """
        with cached(deduplicate_latest(batch, BAR_KEY, "fetched_at")) as incoming:
            months = self.bars.partitions_of(incoming)
            existing = self.bars.read(months).union(
                self.quarantine.read(months).drop("reason")
            )
            # Checkpoint the result because its source files are about to be overwritten.
            latest = materialize(
                deduplicate_latest(
                    existing.unionByName(incoming), BAR_KEY, "fetched_at"
                )
            )
        self.quarantine.update(months, lambda _: get_rejected_bars(latest))
        self.bars.update(months, lambda _: latest.filter(has_valid_prices()))

    def read_range(self, symbols: Collection[str], start: date, end: date) -> DataFrame:
        """Read bars for ``symbols`` in an inclusive date range, pruning other month partitions."""
        months = range(start.year * 100 + start.month, end.year * 100 + end.month + 1)
        predicate = col("symbol").isin(list(symbols)) & col("bar_date").between(
            start, end
        )
        return self.bars.read(months).filter(predicate)
