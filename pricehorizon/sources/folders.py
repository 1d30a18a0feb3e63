"""Path checks and small text file I/O for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this file last, after every task's output is committed.
SUCCESS_MARKER = "_SUCCESS"
# Uncommitted output is staged in this directory.
STAGING_DIR = "_temporary"


class InputError(Exception):
    """Raised when an input is missing, is incomplete or lacks a required column."""


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def is_write_in_progress(spark: SparkSession, location: str) -> bool:
    """Return whether a Spark write to ``location`` has started but not yet committed."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isDirectory(path) and exists(spark, f"{location}/{STAGING_DIR}")


def get_write_completion_time(spark: SparkSession, directory: str) -> int | None:
    """Return when the write to ``directory`` completed, in epoch milliseconds, or None if it has not."""
    file_system, marker = _get_fs_and_path(spark, f"{directory}/{SUCCESS_MARKER}")
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else None
    )


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` or any entry directly under it has a ``.parquet`` extension."""
    file_system, parquet_glob = _get_fs_and_path(spark, f"{location}/*.parquet")
    return location.rstrip("/").endswith(".parquet") or bool(
        file_system.globStatus(parquet_glob)
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, including its file system's scheme and host."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file via a temporary file and rename, so ``location`` never holds a partial write."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, path) and not file_system.exists(path):
        raise OSError(f"Cannot write {location}.")


def require_input(spark: SparkSession, location: str, description: str) -> None:
    """Raise ``InputError`` if ``location`` does not exist."""
    if not exists(spark, location):
        raise InputError(f"Cannot find {description} at {location}.")


def require_columns(actual_columns, required_columns, description: str) -> None:
    """Raise ``InputError`` if any required column is missing."""
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise InputError(f"Missing from {description}: {', '.join(missing_columns)}.")
