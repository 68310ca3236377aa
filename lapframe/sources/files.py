"""Helpers for paths and small control files on any Hadoop filesystem that Spark is configured for."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def require(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return qualified_path(spark, first) == qualified_path(spark, second)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create or overwrite a JSON file. When written last, it serves as a commit marker for the preceding work."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a JSON file, returning None if it is missing or was truncated by an interrupted write."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local filesystem to bypass checksum sidecar files. A crash between the data and checksum writes
    # would leave a file unreadable rather than just incomplete.
    return (
        file_system.getRaw()
        if file_system.getUri().getScheme() == "file"
        else file_system
    ), hadoop_path
