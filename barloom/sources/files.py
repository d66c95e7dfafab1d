"""Directory listing and small text file I/O for any Hadoop-compatible file system."""

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def total_bytes(spark: SparkSession, uris: Sequence[str]) -> int:
    """Return the total size of the given files in bytes, listing each parent directory once.

    Sizes are not sampled, because one history file may be larger than thousands of daily files.
    """
    names_by_dir = defaultdict(set)
    for uri in uris:
        directory, _, name = unquote(uri).rpartition("/")
        names_by_dir[directory].add(name)
    total = 0
    for directory, names in names_by_dir.items():
        file_system, path = _get_fs_and_path(spark, f"{directory}/")
        statuses = file_system.listStatus(path)
        total += sum(
            status.getLen()
            for status in statuses
            if status.getPath().getName() in names
        )
    return total


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme, as Spark reports it."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, path = _get_fs_and_path(spark, file_path)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = _get_fs_and_path(spark, file_path)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
