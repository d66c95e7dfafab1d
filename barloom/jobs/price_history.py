"""Price history table holding the latest version of every bar, valid or not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barloom.columns import BAR_KEY
from barloom.operators.versions import deduplicate_latest, null_non_finite
from barloom.sources.store import BY_MONTH, StoredTable
from barloom.sources.tables import DAILY_BARS


class PriceHistory:
    """Stores one row per symbol and date, with its merge ``outcome`` since the initial load.

    The outcome is ``inserted`` if a batch added the key, ``updated`` if a batch matched a key
    loaded by ``start``, and ``kept`` otherwise. NaN and infinite prices are stored as null.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = f"{DAILY_BARS.schema}, outcome string"
        self.table = StoredTable(spark, output_dir, "price_history", schema, BY_MONTH)

    def start(self, raw_bars: DataFrame) -> None:
        """Run the initial load, overwriting the table with the deduplicated ``raw_bars``."""
        latest = null_non_finite(deduplicate_latest(raw_bars, BAR_KEY, "fetched_at"))
        self.table.overwrite(latest.withColumn("outcome", lit("kept")))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch into the affected month partitions. Idempotent and order-independent."""
        outcome = (
            when(~F.max("at_start"), "inserted")
            .when(F.max("loaded"), "updated")
            .otherwise("kept")
        )
        incoming = null_non_finite(batch).withColumns(
            {"at_start": lit(False), "loaded": lit(True)}
        )

        def upsert(existing: DataFrame) -> DataFrame:
            existing_with_flags = existing.withColumns(
                {
                    "at_start": col("outcome") != "inserted",
                    "loaded": col("outcome") != "kept",
                }
            )
            versions = existing_with_flags.drop("outcome").unionByName(incoming)
            return deduplicate_latest(versions, BAR_KEY, "fetched_at", outcome=outcome)

        self.table.merge(batch.select(*BAR_KEY).distinct(), upsert)
