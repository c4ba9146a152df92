"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from matinee.runtime import storage
from matinee.runtime.frames import count_input_files, create_local_df

_REPARTITION_THRESHOLD_BYTES = 512 << 10
_MIN_SPLIT_BYTES = 4 << 20
# By default, a file stream ignores files over a week older than the newest one, which could skip a copied backfill.
_UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_for_parsing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table of raw text with enough partitions to use every core. Its first column must identify the rows.

    Spark sizes partitions by compressed bytes, which is a poor proxy for parsing cost. A table that would use only
    a few cores is therefore repartitioned on its first column; one large enough to use them all is never shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * count_input_files(df) > num_cores:
        return df
    total_bytes = sum(
        storage.size_bytes(spark, unquote(file)) for file in df.inputFiles()
    )
    should_repartition = (
        _REPARTITION_THRESHOLD_BYTES < total_bytes < num_cores * _MIN_SPLIT_BYTES / 2
    )
    return df.repartition(num_cores, df.columns[0]) if should_repartition else df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not storage.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Stream Parquet files from a folder or glob pattern. Unless ``recursive``, subfolders must be partitions."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    reader = spark.readStream.schema(schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit_options
    )
    return reader.parquet(folder, recursiveFileLookup=recursive)
