"""Helpers for directories and small files on any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Matches the entries Spark creates in a table or model output directory.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-\d{5}.*|_.*|\..*\.crc|event_date=.*|data|metadata"
)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.isFile(path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it does not exist."""
    return [status.getPath().getName() for status in _list_status(spark, folder)]


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the entries in `folder` without fetching each one from the JVM."""
    return len(_list_status(spark, folder))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def validate_overwrite_path(spark: SparkSession, location: str) -> str:
    """Return `location` if it is missing, empty or contains only job output; otherwise raise.

    Spark's overwrite mode deletes everything at the target, so every output path is checked first.
    """
    unexpected = [
        name
        for name in list_entries(spark, location)
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"Not replacing {location}: {unexpected[0]} is no output of a job."
        )
    return location


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, path = _resolve_path(spark, location)
    file_system.createNewFile(path)


def write_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file without the overhead of a Spark job."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_file(spark: SparkSession, location: str) -> str:
    """Read a text file written by `write_file`."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def _list_status(spark: SparkSession, folder: str):
    file_system, path = _resolve_path(spark, folder)
    return file_system.listStatus(path) if file_system.exists(path) else []


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
