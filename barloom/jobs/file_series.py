"""Merge overlapping CSV price files into one daily series per symbol."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.price_files import (
    get_latest_lines,
    parse_lines,
    unlabelled_files,
    get_rejected_lines,
    filter_valid_lines,
)
from barloom.sources.store import StoredTable
from barloom.sources.tables import PRICE_FIELDS
from barloom.sources.workspace import cached

SERIES_SCHEMA = (
    f"symbol string, bar_date date, {PRICE_FIELDS}, volume double, file_id bigint,"
    " saved_at timestamp_ntz, line_no int"
)
QUARANTINE_SCHEMA = (
    "file_id bigint, file_name string, symbol string, saved_at timestamp_ntz, line_no int,"
    " line string, reason string"
)


class FileSeries:
    """Stores the latest file's record for each bar in ``series`` and rejects in ``quarantine``.

    The quarantine table holds invalid lines, plus one row per file without a symbol. Merging a new
    file rewrites only the month partitions it covers, within its symbol's bucket.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.series = StoredTable.by_symbol(
            spark, output_dir, "file_series", SERIES_SCHEMA, month_of="bar_date"
        )
        self.quarantine = StoredTable.by_symbol(
            spark,
            output_dir,
            "line_quarantine",
            QUARANTINE_SCHEMA,
            ("file_id", "line_no"),
            "saved_at",
        )

    def rebuild(self, files: DataFrame) -> None:
        """Overwrite both tables with the records parsed from ``files``."""
        with cached(parse_lines(files.filter("symbol IS NOT NULL"))) as lines:
            self.series.overwrite(get_latest_lines(filter_valid_lines(lines)))
            self.quarantine.overwrite(
                get_rejected_lines(lines).union(unlabelled_files(files))
            )

    def merge(self, files: DataFrame) -> None:
        """Upsert the records from ``files``. The merge is idempotent and order-independent."""
        with cached(files), cached(
            parse_lines(files.filter("symbol IS NOT NULL"))
        ) as lines:
            valid = filter_valid_lines(lines)
            rejected = get_rejected_lines(lines).union(unlabelled_files(files))
            self.series.update(
                self.series.partitions_of(valid),
                lambda existing: get_latest_lines(
                    existing.union(valid.select(existing.columns))
                ),
            )
            self.quarantine.update(
                self.quarantine.partitions_of(rejected),
                lambda existing: existing.unionByName(rejected).distinct(),
            )

    def read(self) -> DataFrame:
        """Return the merged bars with their source ``file_id``."""
        return self.series.read().drop("saved_at", "line_no")
