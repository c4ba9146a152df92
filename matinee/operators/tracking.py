"""Parse experiment log lines into typed DataFrames, and build log records from DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    when,
)

from matinee.operators.log_records import FIELD_TYPES, parse_records

# The log that each type of response event belongs in.
LOG_NAME_BY_EVENT_TYPE = {
    "recommendation": "impression",
    "watch": "watch",
    "interaction": "interaction",
    "feedback": "ab",
}
# The fields that each type of record has besides timestamp, event_type, user_id and movie_id.
EVENT_DETAIL_FIELDS = {
    "recommendation": ("model", "position", "session_id"),
    "watch": ("watch_duration_minutes",),
    "interaction": (
        "interaction_type",
        "model",
        "session_id",
        "watch_duration_minutes",
        "rating_value",
    ),
    "feedback": ("rating", "model"),
}
# The experiment log records a list's full length but truncates the list to this many movies.
MAX_LOGGED_MOVIES = 10


def explode_served_items(request_lines: DataFrame, *fields: str) -> DataFrame:
    """Explode successful requests to one row per served movie, with its 1-based ``position`` and the list's ``length``."""
    successful_df = parse_records(
        request_lines, "success", "recommendations", *fields
    ).filter("success")
    items_df = successful_df.select(
        "line_id",
        *fields,
        size("recommendations").alias("length"),
        posexplode("recommendations").alias("position", "movie_id"),
    )
    return items_df.withColumn("position", col("position") + 1)


def parse_event_records(lines: DataFrame, event_type: str, *fields: str) -> DataFrame:
    """Parse the records of one event type, with ``user_id``, ``movie_id`` and the given fields."""
    parsed_df = parse_records(lines, "event_type", "user_id", "movie_id", *fields)
    return parsed_df.filter(col("event_type") == event_type)


def parse_response_events(lines: DataFrame) -> DataFrame:
    """Parse impression, watch, interaction and feedback records into typed rows, dropping those in the wrong log."""
    detail_fields = [
        "model",
        "interaction_type",
        "session_id",
        "position",
        "watch_duration_minutes",
    ]
    parsed_df = parse_records(
        lines,
        "timestamp",
        "event_type",
        "user_id",
        "movie_id",
        *detail_fields,
        "rating",
        "rating_value",
    )
    expected_log = coalesce(
        *(
            when(col("event_type") == event_type, log_name)
            for event_type, log_name in LOG_NAME_BY_EVENT_TYPE.items()
        )
    )
    return parsed_df.filter(col("log_name") == expected_log).selectExpr(
        "line_id",
        "event_type",
        "timestamp AS ts",
        "user_id",
        "movie_id",
        *detail_fields,
        "if(event_type = 'feedback', rating, rating_value) AS rating",
    )


def _column_or_null(df: DataFrame, col_name: str, data_type: str) -> Column:
    return (col(col_name) if col_name in df.columns else lit(None)).cast(data_type)


def build_request_records(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert served requests (``ts``, ``user_id``, ``model``, ``n``, ``recommendations``) to 'ab' log records.

    Requests may also have ``response_seconds``, and an ``error`` if they failed.
    """
    recommendations = coalesce("recommendations", array())
    error = _column_or_null(requests, "error", "string")
    return requests.select(
        *passthrough_cols,
        col("ts").alias("timestamp"),
        "user_id",
        "model",
        col("n").alias("n_requested"),
        size(recommendations).alias("n_returned"),
        bround(_column_or_null(requests, "response_seconds", "double") * 1000, 2).alias(
            "response_time_ms"
        ),
        error.isNull().alias("success"),
        F.slice(recommendations, 1, MAX_LOGGED_MOVIES).alias("recommendations"),
        error.alias("error"),
    )


def build_response_records(events: DataFrame, event_type: str) -> DataFrame:
    """Convert events of one type, with columns as in :func:`parse_response_events`, to log records.

    Fields missing from the input are logged as null.
    """

    def cast_field(field: str) -> Column:
        return _column_or_null(
            events, "rating" if field == "rating_value" else field, FIELD_TYPES[field]
        ).alias(field)

    return events.select(
        col("ts").alias("timestamp"),
        lit(event_type).alias("event_type"),
        *map(cast_field, ("user_id", "movie_id", *EVENT_DETAIL_FIELDS[event_type])),
    )
