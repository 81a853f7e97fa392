"""Marker file and listing helpers for any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` equals or is under `folder`, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. Fail if `new_path` already exists."""
    (fs, source), (_, target) = _resolve_path(spark, path), _resolve_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the matching paths in descending name order, fetching them lazily from the JVM."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named directory under `parent`. `remove` can only delete this directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = make_temporary_folder(spark, parent, prefix)
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
