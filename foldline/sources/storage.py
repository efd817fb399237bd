"""Helpers for directories and small files, such as reports and model weights, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

# Hidden directory next to the outputs that holds their ownership markers and previous versions. Readers skip it.
_OWNERSHIP_MARKER = ".foldline"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def claim_output_folder(spark: SparkSession, path: str) -> str:
    """Prepare ``path`` for writing, without deleting any data, and return it.

    An ownership marker is created before any data is written. Existing output with a marker, whether complete or
    from an interrupted write, is moved to ``.foldline/replaced``. Data without a marker raises ``FileExistsError``.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    marker_path = f"{parent}/{_OWNERSHIP_MARKER}/written/{name}"
    if list_names(spark, path):
        if not exists(spark, marker_path):
            raise FileExistsError(f"{path} holds data that Foldline did not write.")
        fs, backup_path = _resolve_hadoop_path(
            spark, f"{parent}/{_OWNERSHIP_MARKER}/replaced/{name}-{uuid.uuid4().hex}"
        )
        if not (
            fs.mkdirs(backup_path.getParent())
            and fs.rename(_resolve_hadoop_path(spark, path)[1], backup_path)
        ):
            raise OSError(f"Could not set the earlier version of {path} aside.")
    write_bytes(spark, marker_path, b"")
    return path


def set_ascending_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times on the files in the given order."""
    now_ms = int(time.time() * 1000)
    for i, path in enumerate(paths):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, now_ms - len(paths) + i, -1)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or replace a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically, so an interrupted write never leaves a partial file at ``path``."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    write_bytes(spark, temp_path, content)
    if not fs.rename(_resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"Could not publish {path}.")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON document."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or replace a small JSON document."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())
