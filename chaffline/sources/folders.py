"""Helpers for small metadata files on any Hadoop file system the session can write tables to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URI-encoded path without the scheme and host."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if missing, and return its fully qualified path."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise if an output folder is not empty, so a job can fail before a long computation."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")


def list_paths_at_depth(spark: SparkSession, folder: str, levels: int) -> list[str]:
    """Return the paths exactly ``levels`` levels below a folder."""
    paths = [folder]
    for _ in range(levels):
        paths = [
            f"{path}/{name}" for path in paths for name in list_folder(spark, path)
        ]
    return paths


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not exist yet."""
    file_system, target = _resolve(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(_resolve(spark, draft)[1], target):
        raise OSError(f"could not publish {draft} as {path}")


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    publish(spark, staging_path, path)


def write_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` on a staging path and publish the result, unless ``path`` already exists."""
    if not exists(spark, path):
        with drafting(spark, path) as staging_path:
            write(staging_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically."""
    with drafting(spark, path) as staging_path:
        file_system, hadoop_path = _resolve(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(f"{json.dumps(content, indent=2)}\n".encode())
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
