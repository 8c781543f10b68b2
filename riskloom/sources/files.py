"""Helpers for directories and small JSON files on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from riskloom.workspace import resolve_output_folder


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a directory's file count and total size in bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new temporary directory under the shared directory and delete it on exit."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, scratch_dir := resolve_output_folder(spark, None)
    )
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


def write_json_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single JSON file, overwriting it if it exists."""
    content = json.dumps(document, indent=1).encode()
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
