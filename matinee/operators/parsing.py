"""Parse activity lines, ``time,user,payload``, into typed events. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from matinee.functions.once import with_optimizer_barrier
from matinee.functions.text import WHITESPACE_PATTERN, first_match, strip
from matinee.functions.times import parse_iso

EVENT_FIELDS = {
    "watch": ("movie_id", "minute"),
    "rating": ("movie_id", "rating"),
    "request": ("status", "response_ms", "result_raw"),
}
EVENT_TYPES = tuple(EVENT_FIELDS)

# Payload formats of the activity topic. The watch pattern captures <movie>/<minute>, the rating one <movie>=<stars>.
WATCH_PATTERN = r"GET /data/m/([^/]++/[0-9]++)\.mpg"
RATING_PATTERN = r"GET /rate/([^=]++=[1-5])"
STATUS_PATTERN = rf"status{WHITESPACE_PATTERN}++([0-9]++)"
LATENCY_PATTERN = rf"(?<![0-9])([0-9]++){WHITESPACE_PATTERN}++ms"
RESULT_MARKER = "result:"
RESULT_ENDING_PATTERN = (
    rf",{WHITESPACE_PATTERN}++[0-9]++{WHITESPACE_PATTERN}++ms{WHITESPACE_PATTERN}*+\z"
)
# A line can only match an event type if it contains one of that type's marker substrings.
MARKERS = {
    "watch": ("GET /data/m/",),
    "rating": ("GET /rate/",),
    "request": ("status", RESULT_MARKER, "recommendation request"),
}


def _contains_marker(col_name: str, *event_types: str) -> Column:
    return reduce(
        or_,
        (
            col(col_name).contains(marker)
            for name in event_types
            for marker in MARKERS[name]
        ),
        lit(False),
    )


def _split_log_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` into timestamp, user, payload, event type and ``subject`` (the watch or rating regex capture)."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    split_df = lines.select(
        *passthrough_cols, split("line", ",", 3).alias("parts")
    ).select(
        *passthrough_cols,
        with_optimizer_barrier(
            time=strip(get("parts", 0)),
            user_id=strip(get("parts", 1)),
            payload=get("parts", 2),
            watched=regexp_extract(get("parts", 2), WATCH_PATTERN, 1),
        ),
    )
    is_watch = col("watched") != ""
    event_type = (
        when(is_watch, "watch")
        .when(col("payload").rlike(RATING_PATTERN), "rating")
        .when(_contains_marker("payload", "request"), "request")
    )
    subject = when(is_watch, col("watched")).otherwise(
        regexp_extract("payload", RATING_PATTERN, 1)
    )
    parsed_cols = with_optimizer_barrier(
        event_type=event_type, ts=parse_iso(col("time"))
    )
    return split_df.select(
        *passthrough_cols, parsed_cols, "user_id", "payload", subject.alias("subject")
    )


def _reject_reason() -> Column:
    return (
        when(isnull("payload"), "fields")
        .when(col("user_id") == "", "user")
        .when(isnull("ts"), "time")
        .when(isnull("event_type"), "payload")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``event_type``, ``ts`` and ``user_id``, or set ``reject_reason`` if it is malformed."""
    validated_df = (
        _split_log_lines(lines)
        .withColumn("reject_reason", _reject_reason())
        .drop("payload", "subject")
    )
    is_valid = isnull("reject_reason")
    return validated_df.withColumns(
        {name: when(is_valid, col(name)) for name in ("event_type", "ts", "user_id")}
    )


def parse_events(
    lines: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Parse well-formed lines of the given types into a schema with the fields of all types. Other columns pass through."""
    unknown_types = sorted(set(event_types) - set(EVENT_TYPES))
    if unknown_types:
        raise ValueError(
            f"Unknown event types {unknown_types}; expected some of {EVENT_TYPES}"
        )
    candidates_df = (
        lines
        if set(event_types) == set(EVENT_TYPES)
        else lines.filter(_contains_marker("line", *event_types))
    )
    events_df = _split_log_lines(candidates_df).filter(
        _reject_reason().isNull() & col("event_type").isin(*event_types)
    )
    is_watch, is_rating, is_request = (
        col("event_type") == name for name in EVENT_TYPES
    )
    separator = when(is_watch, "/").when(is_rating, "=")
    minute_or_rating = call_function(
        "substring_index", "subject", separator, lit(-1)
    ).try_cast("int")
    result_text = coalesce(get(split("payload", RESULT_MARKER, 2), 1), lit(""))
    return events_df.withColumns(
        {
            "movie_id": strip(
                call_function("substring_index", "subject", separator, lit(1))
            ),
            "minute": when(is_watch, minute_or_rating),
            "rating": when(is_rating, minute_or_rating),
            "status": when(is_request, first_match("payload", STATUS_PATTERN)),
            "response_ms": when(is_request, first_match("payload", LATENCY_PATTERN)),
            "result_raw": when(
                is_request,
                strip(regexp_replace(result_text, RESULT_ENDING_PATTERN, "")),
            ),
        }
    ).drop("payload", "subject")


def parse_events_of_type(lines: DataFrame, event_type: str) -> DataFrame:
    """Parse the events of one type, omitting the fields of other types."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return parse_events(lines, [event_type]).select(
        *passthrough_cols, "ts", "user_id", *EVENT_FIELDS[event_type]
    )
