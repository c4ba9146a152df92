"""Read and write the service logs: 'ab', 'interaction', 'impression', 'watch' and 'prediction'.

A log path is a JSON Lines file, a folder of such files, or a Parquet archive (``*.parquet``) that contains the
lines of all logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from matinee.runtime import storage
from matinee.runtime.frames import create_local_df
from matinee.sources.tables import read_for_parsing, stream_table

ARCHIVE_SCHEMA = "line_id bigint, log_name string, log_file string, line string"

NAIVE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
UTC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_for_parsing(spark, path, ARCHIVE_SCHEMA)


def read_log(
    spark: SparkSession, path: str, log_name: str, *, required: bool = False
) -> DataFrame:
    """Read one log, with a ``line_id`` that increases within each file. A missing log is empty unless ``required``."""
    if required:
        storage.require_path(spark, path, f"{log_name} log")
    elif not storage.exists(spark, path):
        return create_local_df(spark, [], ARCHIVE_SCHEMA)
    if _is_archive(path):
        return read_archive(spark, path).filter(col("log_name") == log_name)
    return spark.read.text(path, recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        lit(log_name).alias("log_name"),
        col("_metadata.file_path").alias("log_file"),
        col("value").alias("line"),
    )


def stream_log(
    spark: SparkSession, folder: str, log_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of one log from a folder. Files must be complete when they arrive."""
    if _is_archive(folder):
        lines_df = stream_table(spark, folder, ARCHIVE_SCHEMA, files_per_batch)
        return lines_df.filter(col("log_name") == log_name).select("line")
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.options(**rate_limit_options)
        .text(folder, recursiveFileLookup=True)
        .toDF("line")
    )


def log_writer(
    df: DataFrame, timestamp_format: str = NAIVE_TIMESTAMP_FORMAT
) -> DataFrameWriter:
    """Return a writer that appends records as JSON Lines, with explicit nulls and UTC timestamps."""
    options = {
        "ignoreNullFields": False,
        "timeZone": "UTC",
        "timestampFormat": timestamp_format,
    }
    return df.write.format("json").mode("append").options(**options)
