"""Queries that parse raw activity log lines and ingest them into the bronze layer."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import ingest
from matinee.operators import parsing
from matinee.plans import inputs
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.bronze import Bronze
from matinee.sources.tables import table_path


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type, timestamp and user of each log line, or its rejection reason."""
    return parsing.classify_lines(inputs.read_topic_lines(spark, data_dir))


def parse_watch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse watch events into typed rows, one per streamed minute of a movie."""
    return parsing.parse_events_of_type(
        inputs.read_topic_lines(spark, data_dir), "watch"
    )


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating events into typed rows. Only the first digit of the star rating is used."""
    return parsing.parse_events_of_type(
        inputs.read_topic_lines(spark, data_dir), "rating"
    )


def parse_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the status, latency and served list of each recommendation request."""
    return parsing.parse_events_of_type(
        inputs.read_topic_lines(spark, data_dir), "request"
    )


def ingest_bounded(
    spark: SparkSession, data_dir: str, limit: int | None = 10_000
) -> DataFrame:
    """Ingest the topic's first ``limit`` valid events into a new bronze layer and read them back."""
    bronze_dir = create_scratch_dir(spark, "bronze")
    ingest.ingest(spark, table_path(data_dir, "log_lines"), bronze_dir, limit=limit)
    return Bronze(spark, bronze_dir).ingested().drop("dt", "hour", "load_stamp")


def scan_bronze_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 27, tzinfo=UTC),
    end: datetime = datetime(2025, 4, 9, 23, 59, 59, tzinfo=UTC),
) -> DataFrame:
    """Return the union of the watch, rating and request events in a time range."""
    return ingest.scan_range(spark, data_dir, start, end).events
