"""Path utilities for any Hadoop-compatible file system available to the session."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def list_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob(spark, pattern))


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches a glob pattern, or None."""
    statuses = _glob(spark, pattern)
    return statuses[0].getPath().toString() if statuses else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory to publish it atomically. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
