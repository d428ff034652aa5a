"""Path and small-file utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import SparkSession

# Entries that Spark and this package write to an output directory: data files, partitions, markers and model artifacts.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-.+|\w+=.*|_SUCCESS|_temporary|_receipt\..+|\.spark-staging-.+|\..+\.crc|metadata|stages"
)


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto a directory path."""
    return posixpath.join(directory, *parts)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, ...]:
    """Return the modification time, size and file count of a file or directory, for change detection."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime(),
        summary.getLength(),
        summary.getFileCount(),
    )


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising ``FileExistsError`` if it contains anything other than previous output."""
    if unexpected_names := [
        name
        for name in list_names(spark, path)
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"will not write over {path}, which holds {unexpected_names[0]}"
        )
    return path


def find_files(
    spark: SparkSession, pattern: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the paths that match a glob, skipping those whose basename matches a glob in ``exclude``."""
    fs, hadoop_path = resolve_filesystem(spark, pattern)
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return [
        path
        for path in paths
        if not any(fnmatchcase(posixpath.basename(path), glob) for glob in exclude)
    ]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically by writing to a temporary file and renaming it."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    _, temp_path = resolve_filesystem(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
