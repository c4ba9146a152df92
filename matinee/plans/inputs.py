"""Input table readers and default parameters for the named queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from matinee.operators.interactions import filter_valid_ratings
from matinee.sources.interactions import read_interactions
from matinee.sources.logs import read_log
from matinee.sources.tables import table_path
from matinee.sources.topic import read_topic

SVD_VERSION = "recsys-20250301-0200"
HYBRID_VERSION = "recsys-20250304-0200"
CHALLENGER_VERSION = "recsys-20250307-0200"

MONITORING_DATE = date(2025, 4, 11)
RETRAINING_TIME = datetime(2025, 4, 12, 2, 0, tzinfo=UTC)
DRIFT_CUTOFF = datetime(2024, 12, 16, tzinfo=UTC)


def read_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "log_lines")).drop("received_at")


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_interactions(spark, table_path(data_dir, "interactions"))


def read_rated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(interactions(spark, data_dir))


def read_service_log(spark: SparkSession, data_dir: str, log_name: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "service_logs"), log_name)


def flatten_list_columns(
    df: DataFrame, separator: str, *list_columns: str
) -> DataFrame:
    """Convert array columns to delimited strings."""
    return df.withColumns({name: array_join(name, separator) for name in list_columns})
