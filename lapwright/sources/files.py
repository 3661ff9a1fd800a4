"""Helpers for data and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so readers can never see a partial write."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory. Return False if it is missing, or if the target exists or is on another file system."""
    (source_fs, source_path), (target_fs, target_path) = resolve_path(
        spark, source
    ), resolve_path(spark, target)
    if (
        not source_fs.getUri().equals(target_fs.getUri())
        or not source_fs.exists(source_path)
        or source_fs.exists(target_path)
    ):
        return False
    try:
        return source_fs.rename(source_path, target_path)
    except Py4JJavaError:
        # Renames also fail across mount points and encryption zones within one file system.
        return False


def find_file_suffix(spark: SparkSession, directory: str, prefix: str) -> str | None:
    """Find a file in `directory` starting with `prefix` and return the rest of its name, or None if none matches."""
    escaped_prefix = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", f"{directory}/{prefix}")
    fs, pattern = resolve_path(spark, f"{escaped_prefix}*")
    matches = fs.globStatus(pattern)
    return matches[0].getPath().getName().removeprefix(prefix) if matches else None
