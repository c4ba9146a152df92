"""Streaming ingestion of the activity topic into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lpad
from pyspark.sql.streaming import DataStreamWriter

from matinee.functions.times import utc_date, utc_hour
from matinee.operators.parsing import EVENT_TYPES, parse_events
from matinee.sources.bronze import Bronze


def bronze_writer(
    lines_df: DataFrame,
    bronze_folder: str,
    event_types: Sequence[str] = EVENT_TYPES,
    by_hour: bool = True,
) -> DataStreamWriter:
    """Build a writer that parses lines, skips malformed ones, and partitions events by type and arrival date and hour.

    The query is stateless and does not shuffle events. A batch's files become visible only after the batch commits,
    which gives both batch and streaming readers exactly-once delivery.
    """
    partition_cols = {"dt": utc_date("received_at")}
    if by_hour:
        # Zero-pad the hour so that partition folders sort chronologically.
        partition_cols["hour"] = lpad(utc_hour("received_at"), 2, "0")
    bronze = Bronze(lines_df.sparkSession, bronze_folder)
    events_df = (
        parse_events(lines_df, event_types)
        .withColumns(partition_cols)
        .drop("received_at")
    )
    writer = events_df.writeStream.option("checkpointLocation", bronze.progress_folder)
    return writer.foreachBatch(bronze.batch_writer(*partition_cols))
