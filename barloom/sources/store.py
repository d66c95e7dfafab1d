"""Partitioned Parquet tables that jobs update in place."""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barloom.columns import BAR_KEY
from barloom.sources import files

BUCKETS_SETTING = "spark.barloom.symbolBuckets"
# Typical history length in months. Monthly tables divide their default bucket count by this.
TYPICAL_MONTH_COUNT = 64
# amend() compacts its partitions once they average more than SMALL_FILES small files.
SMALL_FILES, SMALL_FILE_BYTES = 4, 8 * 2**20
# Table path suffixes for the staging directory and the manifest of pending partitions.
STAGED, PENDING = ".staged", ".pending"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives its integer value.

    When symbols are hashed into ``buckets``, the bucket ID is the value modulo ``buckets``.
    """

    name: str
    expression: str
    buckets: int = 1


BY_MONTH = Partitioning("bar_month", "year(bar_date) * 100 + month(bar_date)")
BY_DAY = Partitioning("bar_day", f"({BY_MONTH.expression}) * 100 + day(bar_date)")


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table at ``<folder>/<name>``. Concurrent writers are not supported.

    An update reads and rewrites only the affected partitions. Spark's partition overwrite is not
    atomic, so a crash partway through could lose data. New partitions are therefore staged next to
    the table and recorded in a manifest. While they are pending, ``read`` loads them from staging,
    and the next update finishes publishing them.

    ``order`` is the sort order within each file, which lets readers skip row groups.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    partitioning: Partitioning
    order: tuple[str, ...] = BAR_KEY

    @classmethod
    def by_symbol(
        cls,
        spark: SparkSession,
        base_dir: str,
        name: str,
        schema: str,
        sort_columns: tuple[str, ...] = BAR_KEY,
        month_of: str | None = None,
    ) -> "StoredTable":
        """Return a table hash-bucketed by symbol. An existing table keeps its bucket count.

        With ``month_of``, each month of that column has its own buckets. A new table uses
        ``spark.barloom.symbolBuckets`` buckets or, if unset, enough for its total partition count
        to roughly match ``spark.sql.shuffle.partitions``.
        """
        prefix = "month_bucket_of_" if month_of else "symbol_bucket_of_"
        default = ceil(
            _shuffle_partitions(spark) / (TYPICAL_MONTH_COUNT if month_of else 1)
        )
        buckets = int(spark.conf.get(BUCKETS_SETTING, str(default)))
        for root in (f"{base_dir}/{name}{STAGED}", f"{base_dir}/{name}"):
            for entry in files.list_names(spark, root):
                if match := re.match(rf"{prefix}(\d+)=", entry):
                    buckets = int(match[1])
        expression = f"pmod(hash(symbol), {buckets})"
        if month_of:
            expression += (
                f" + (year({month_of}) * 12L + month({month_of}) - 1) * {buckets}"
            )
        partitioning = Partitioning(f"{prefix}{buckets}", expression, buckets)
        return cls(spark, base_dir, name, schema, partitioning, sort_columns)

    @property
    def path(self) -> str:
        """The table location, for use by external readers."""
        return f"{self.folder}/{self.name}"

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A missing table reads as empty."""
        partition_dirs = self.partitions().items()
        return self._load(
            [
                path
                for value, path in partition_dirs
                if partitions is None or value in partitions
            ]
        )

    def partitions(self) -> dict[int, str]:
        """Map each existing partition value to its current directory, staged or published."""
        paths, pending = self._partition_folders(self.path), self._pending()
        if pending:
            paths = {
                value: path for value, path in paths.items() if value not in pending
            }
            paths |= self._partition_folders(self._staged)
        return paths

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``df``, at most one per bucket and month."""
        values = df.selectExpr(self.partitioning.expression).distinct()
        return {row[0] for row in values.collect()}

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``keys_df`` on all of its columns."""
        return self.read(self.partitions_of(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def lined_up(self, df: DataFrame) -> DataFrame:
        """Repartition by symbol so that each task holds rows from a single bucket."""
        buckets = self.partitioning.buckets
        return df.repartition(
            ceil(_shuffle_partitions(self.spark) / buckets) * buckets, "symbol"
        )

    def overwrite(self, df: DataFrame, pre_partitioned: bool = False) -> None:
        """Overwrite the whole table; rerun after a crash. ``pre_partitioned`` skips the shuffle."""
        self._note_pending(())
        self._write(df, self.path, "overwrite", "static", grouped=pre_partitioned)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Not idempotent: retrying after a crash can write duplicates."""
        self._publish()
        self._write(df, self.path, "append", "static")

    def update(
        self,
        partitions: set[int],
        transform: Callable[[DataFrame], DataFrame],
        grouped: bool = False,
    ) -> None:
        """Rewrite ``partitions`` using ``transform``, whose output must stay in those partitions.

        Set ``grouped`` to skip the shuffle when the output is already clustered by partition.
        """
        self._publish()
        updated_df = transform(self.read(partitions))
        if partitions.isdisjoint(self._partition_folders(self.path)):
            self._write(updated_df, self.path, "overwrite", "dynamic", grouped)
            return
        self._write(updated_df, self._staged, "overwrite", "static", grouped)
        self._note_pending(partitions)
        self._publish()

    def amend(
        self,
        partitions: set[int],
        filter_fn: Callable[[DataFrame], DataFrame],
        new_df: DataFrame,
    ) -> None:
        """Rewrite ``partitions`` with the rows that ``filter_fn`` retains, plus ``new_df``.

        Retained rows are already clustered by partition, so only new rows are shuffled, into
        separate files. Once too many small files accumulate, all rows are shuffled to compact them.
        """

        def transform(existing_df: DataFrame) -> DataFrame:
            retained_df, added_df = (
                df.select(existing_df.columns)
                for df in (filter_fn(existing_df), new_df)
            )
            input_files = existing_df.inputFiles()
            max_large_files = (
                files.total_bytes(self.spark, input_files) // SMALL_FILE_BYTES
            )
            if len(input_files) > max_large_files + SMALL_FILES * len(partitions):
                return self._grouped(retained_df.union(added_df))
            return retained_df.union(self._grouped(added_df))

        self.update(partitions, transform, grouped=True)

    def merge(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows matching ``keys_df`` and replace them with the result."""

        def replace_matched(existing_df: DataFrame) -> DataFrame:
            updated_df = transform(
                existing_df.join(keys_df, keys_df.columns, "left_semi")
            )
            unmatched_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
            return unmatched_df.unionByName(updated_df.select(*existing_df.columns))

        self.update(self.partitions_of(keys_df), replace_matched)

    def replace(self, keys_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` and insert ``new_df``."""
        self.merge(keys_df, lambda _: new_df)

    @property
    def _staged(self) -> str:
        return self.path + STAGED

    def _pending(self) -> set[int]:
        manifest, terminator, _ = files.read_text(
            self.spark, self.path + PENDING
        ).partition("\n")
        return set(map(int, manifest.split())) if terminator else set()

    def _note_pending(self, partitions: Collection[int]) -> None:
        manifest = " ".join(map(str, sorted(partitions))) + "\n"
        files.write_text(self.spark, self.path + PENDING, manifest)

    def _publish(self) -> None:
        """Copy the pending partitions from staging into the table. Idempotent."""
        pending = self._pending()
        if not pending:
            return
        staged = self._partition_folders(self._staged)
        self._write(
            self._load(staged.values()), self.path, "overwrite", "dynamic", grouped=True
        )
        for value, path in self._partition_folders(self.path).items():
            if value in pending and value not in staged:
                self._write_no_rows(path)
        self._note_pending(())
        self._write_no_rows(self._staged)

    def _write_no_rows(self, path: str) -> None:
        self._load([]).write.mode("overwrite").parquet(path)

    def _partition_folders(self, root: str) -> dict[int, str]:
        paths = {}
        for entry in files.list_names(self.spark, root):
            column, is_partition, value = entry.partition("=")
            if is_partition and column != self.partitioning.name:
                raise ValueError(
                    f"{root} is partitioned by {column}, not {self.partitioning.name}"
                )
            if is_partition:
                paths[int(value)] = f"{root}/{entry}"
        return paths

    def _load(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones are split across tasks."""
        partition_col = self.partitioning.name
        keyed_df = df.withColumn(partition_col, expr(self.partitioning.expression))
        return keyed_df.hint("rebalance", partition_col).drop(partition_col)

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        overwrite_mode: str,
        grouped: bool = False,
    ) -> None:
        partition_col = self.partitioning.name
        df = (df if grouped else self._grouped(df)).select(
            *StructType.fromDDL(self.schema).names,
            expr(self.partitioning.expression).alias(partition_col),
        )
        writer = df.sortWithinPartitions(partition_col, *self.order).write.partitionBy(
            partition_col
        )
        writer.mode(mode).option("partitionOverwriteMode", overwrite_mode).parquet(path)


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
