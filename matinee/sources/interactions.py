"""Readers for interaction tables: training exports, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators.interactions import PAIR_KEYS, normalize_interactions
from matinee.runtime import storage
from matinee.sources.replaced_table import current_data_path


def read_user_movie_table(
    spark: SparkSession, path: str, *required_cols: str
) -> DataFrame:
    """Read a user-movie table with IDs cast to string. Raise if the table, an ID or a required column is missing."""
    storage.require_path(spark, path, "interaction table")
    df = spark.read.parquet(current_data_path(spark, path))
    missing_cols = [
        name for name in (*PAIR_KEYS, *required_cols) if name not in df.columns
    ]
    if missing_cols:
        raise ValueError(f"The table at {path} lacks the columns {missing_cols}")
    return df.withColumns({name: col(name).cast("string") for name in PAIR_KEYS})


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read any interaction table and normalize it to the schema the operators expect."""
    return normalize_interactions(read_user_movie_table(spark, path))
