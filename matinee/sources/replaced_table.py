"""Atomic full-table overwrites that keep the table readable throughout.

The table is double-buffered across two folders. Each write overwrites the older copy and becomes current only once its
generation marker exists, so a write that fails or is killed at any point leaves the table unchanged, with no rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.runtime import storage

_COPY_DIRS = ("copy-0", "copy-1")
_GENERATION_MARKER_PREFIX = "_generation-"


def _latest_generation(spark: SparkSession, path: str) -> int | None:
    markers = (
        name
        for copy_dir in _COPY_DIRS
        for name in storage.list_names_with_prefix(
            spark, storage.join(path, copy_dir), _GENERATION_MARKER_PREFIX
        )
    )
    return max(
        (int(name.removeprefix(_GENERATION_MARKER_PREFIX)) for name in markers),
        default=None,
    )


def current_data_path(spark: SparkSession, path: str) -> str:
    """Return the folder with the table's current Parquet files, or ``path`` itself for a plain Parquet table."""
    generation = _latest_generation(spark, path)
    return (
        path if generation is None else storage.join(path, _COPY_DIRS[generation % 2])
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds a committed generation or a plain Parquet table."""
    return _latest_generation(spark, path) is not None or bool(
        storage.list_names_with_prefix(spark, path, "part-")
    )


def replace_table(df: DataFrame, path: str) -> None:
    """Atomically replace the table's contents with ``df``."""
    generation = (_latest_generation(df.sparkSession, path) or 0) + 1
    copy_path = storage.join(path, _COPY_DIRS[generation % 2])
    df.write.mode("overwrite").parquet(copy_path)
    storage.write_text(
        df.sparkSession,
        storage.join(copy_path, f"{_GENERATION_MARKER_PREFIX}{generation}"),
        "",
    )
