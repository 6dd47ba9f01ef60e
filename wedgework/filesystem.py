"""File operations on any Hadoop URI that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, uri: str):
    """Return the Hadoop FileSystem and fully qualified Path for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = resolve_path(spark, uri)
    return fs.exists(path)


def get_modification_time(spark: SparkSession, uri: str) -> int | None:
    """Return the modification time of ``uri`` in epoch milliseconds, or None if it is missing."""
    fs, path = resolve_path(spark, uri)
    return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, uri)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def touch(spark: SparkSession, uri: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, path = resolve_path(spark, uri)
    fs.createNewFile(path)


def is_inside(spark: SparkSession, uri: str, directory: str) -> bool:
    """Return whether ``uri`` is ``directory`` or is nested under it. Neither needs to exist."""
    child, parent = (
        resolve_path(spark, path)[1].toString().rstrip("/") for path in (uri, directory)
    )
    return f"{child}/".startswith(f"{parent}/")


def contains_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path matching the glob ``pattern`` is inside ``directory``."""
    if not exists(spark, directory):
        return False
    fs, path = resolve_path(spark, pattern)
    matches = fs.globStatus(path) or []
    return any(
        is_inside(spark, status.getPath().toString(), directory) for status in matches
    )
