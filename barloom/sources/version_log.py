"""Row version history that incremental jobs use to reprocess late or corrected data."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.operators.versions import deduplicate_latest
from barloom.sources import files
from barloom.sources.store import StoredTable

# Compact a partition once it holds files from this many writes.
COMPACT_EVERY = 50
# Part files from the same write share a UUID and differ only in their part number.
PART_FILE = re.compile(r"part-\d+-([0-9a-f-]{36})")


@dataclass(frozen=True)
class VersionLog:
    """An append-only table in which the row with the highest ``version`` per key is current.

    Append cost depends only on the new rows, however late they arrive. Retries are safe because
    rows are deduplicated on read. Invalid rows are retained and supersede older, valid versions.
    """

    table: StoredTable
    keys: tuple[str, ...]
    version: str

    def record(self, df: DataFrame) -> None:
        """Append a batch and compact any affected partitions that have reached the threshold."""
        existing = self.table.partitions()
        self.table.append(self._latest(df))
        affected = self.table.partitions_of(df) & existing.keys() if existing else set()
        paths = self.table.partitions()
        to_compact = {
            value for value in affected if self._loads(paths[value]) >= COMPACT_EVERY
        }
        if to_compact:
            self.table.update(to_compact, self._latest)

    def current(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest version of every row that matches ``keys_df``."""
        return self._latest(self.table.matching(keys_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        return deduplicate_latest(df, self.keys, self.version)

    def _loads(self, partition_dir: str) -> int:
        matches = map(
            PART_FILE.match, files.list_names(self.table.spark, partition_dir)
        )
        return len({match[1] for match in matches if match})
