"""Shared scratch storage that survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It gets a temporary folder, which lasts
    as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = _temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that consumers do not recompute it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Preserves lineage and leaves no files behind."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="barloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
