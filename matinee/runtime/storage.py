"""Helpers for paths, directory listings and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import math
import re
import uuid
from datetime import date
from typing import Any

from pyspark.sql import SparkSession


def join(directory: str, *names: str) -> str:
    return "/".join([str(directory).rstrip("/"), *names])


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths, such as a relative path and a URI, are equal once fully qualified."""
    first, second = (
        fs.makeQualified(p)
        for fs, p in (get_file_system(spark, path), get_file_system(spark, other_path))
    )
    return first.equals(second)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError``, with ``description`` in the message, if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names_with_prefix(
    spark: SparkSession, directory: str, prefix: str
) -> list[str]:
    """List the entry names that start with ``prefix``. Filtering runs in the JVM, so only matches reach Python."""
    if not exists(spark, directory):
        return []
    fs, pattern = get_file_system(spark, escape_glob(join(directory, prefix)) + "*")
    return [status.getPath().getName() for status in fs.globStatus(pattern)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. It is not an error if a concurrent job has already moved it."""
    (fs, source_path), (_, target_path) = get_file_system(
        spark, source
    ), get_file_system(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path) and fs.exists(source_path):
        raise OSError(f"Could not move {source} to {target}")


def size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _to_json_serializable(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _to_json_serializable(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_to_json_serializable(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value.isoformat() if isinstance(value, date) else value


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = True
) -> None:
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document as a single JSON file. Dates become ISO strings and non-finite floats become null."""
    write_text(
        spark, path, json.dumps(_to_json_serializable(document), indent=2) + "\n"
    )


def create_json_atomically(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    directory, _, name = path.rpartition("/")
    temp_path = join(directory, f".{name}.{uuid.uuid4().hex}")
    write_json(spark, temp_path, document)
    fs, hadoop_path = get_file_system(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_file_system(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
