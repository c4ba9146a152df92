"""Per-file event statistics, used to skip files that fall outside a query's time range.

The index has one row per file and event date. A single min/max range per file would prune poorly, since one late
event or bad timestamp can widen it to overlap every query.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    every,
    input_file_name,
    lit,
    some,
    substring_index,
    unix_millis,
    when,
)

from matinee.functions.times import as_utc, utc_date
from matinee.sources.keyed_table import KeyedTable

FILE_INDEX_SCHEMA = (
    "file string, event_date date, n_rows bigint, first_ts timestamp, last_ts timestamp"
)


def file_key(path: Column | str) -> Column:
    """Return an ingested file's path suffix, a key that stays stable when the file or the whole layer is moved."""
    return substring_index(path, "/event_type=", -1).alias("file")


def list_external_file_versions(
    spark: SparkSession, folders: Sequence[str]
) -> DataFrame:
    """List the ``path`` and ``file`` key of every external file under ``folders``, without opening the files.

    External files may be overwritten in place, so the key includes the file size and modification time.
    """
    files_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.select(
        "length",
        unix_millis("modificationTime").alias("time"),
        input_file_name().alias("path"),
    )
    return metadata_df.select(
        "path", concat_ws(":", *metadata_df.columns).alias("file")
    )


def _daily_stats_by_path(scan_df: DataFrame) -> DataFrame:
    dated_df = scan_df.select(
        input_file_name().alias("path"), utc_date("ts").alias("event_date"), "ts"
    )
    agg_exprs = (
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return dated_df.groupBy("path", "event_date").agg(*agg_exprs)


class FileIndex:
    """A data-skipping index. It only excludes files, so unindexed files are still read and stale rows are harmless."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._days = KeyedTable(
            spark, folder, FILE_INDEX_SCHEMA, ["file", "event_date"]
        )

    def add(self, folder: str) -> None:
        """Index the ingested files under a folder, reading only the timestamp column."""
        timestamps_df = self._spark.read.schema("ts timestamp").parquet(
            folder, recursiveFileLookup=True
        )
        self._days.upsert(
            _daily_stats_by_path(timestamps_df)
            .select(file_key("path"), "*")
            .drop("path")
        )

    def add_editions(self, file_versions_df: DataFrame, scan_df: DataFrame) -> None:
        """Index scanned files using a listing saved before the scan, so a file modified since then stays unindexed."""
        self._days.upsert(
            file_versions_df.join(_daily_stats_by_path(scan_df), "path").drop("path")
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def coverage(self, start: datetime, end: datetime) -> DataFrame:
        """Return whether each ``file`` ``overlaps`` the inclusive range, and its ``rows_outside`` count if known."""
        start, end = as_utc(start), as_utc(end)
        is_outside = coalesce(
            (col("last_ts") < start) | (col("first_ts") > end), lit(True)
        )
        is_count_known = every(
            is_outside | ((col("first_ts") >= start) & (col("last_ts") <= end))
        )
        rows_outside = when(
            is_count_known, F.sum(when(is_outside, col("n_rows")).otherwise(0))
        )
        by_file = self.read().groupBy("file")
        return by_file.agg(
            some(~is_outside).alias("overlaps"), rows_outside.alias("rows_outside")
        )
