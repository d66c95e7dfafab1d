"""Streaming jobs that merge incoming data into the same tables that the batch jobs write."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.bar_store import BarStore
from barloom.jobs.file_series import FileSeries
from barloom.streaming.runner import LiveTable


class StreamingBarStore(LiveTable):
    """Maintains the validated bar and quarantine tables from a stream of daily downloads."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(base_dir, "bars")
        self.store = BarStore(spark, base_dir)

    def apply(self, batch_df: DataFrame) -> None:
        self.store.merge(batch_df)

    def read(self) -> DataFrame:
        return self.store.bars.read()


class StreamingPriceFileStore(LiveTable):
    """Maintains the merged daily series and quarantine tables from a stream of CSV price files."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(base_dir, "file_series")
        self.store = FileSeries(spark, base_dir)

    def apply(self, batch_df: DataFrame) -> None:
        self.store.merge(batch_df)

    def read(self) -> DataFrame:
        return self.store.read()
