"""The schema of the service's JSON logs, and a parser from raw lines to records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from matinee.functions.json_text import parse_object
from matinee.functions.once import with_optimizer_barrier
from matinee.functions.times import parse_utc

# Each field has the same type in every log that contains it.
FIELD_TYPES = {
    "timestamp": "string",
    "event_type": "string",
    "user_id": "string",
    "movie_id": "string",
    "model": "string",
    "n_requested": "int",
    "n_returned": "int",
    "response_time_ms": "double",
    "success": "boolean",
    "recommendations": "array<string>",
    "error": "string",
    "rating": "double",
    "interaction_type": "string",
    "session_id": "string",
    "watch_duration_minutes": "double",
    "rating_value": "double",
    "position": "int",
    "request_no": "bigint",
    "request_id": "string",
    "ts": "string",
    "topk": "array<struct<item_id string, score double>>",
    "latency_ms": "int",
    "model_version": "string",
    "pipeline_git_commit": "string",
    "serving_image": "string",
    "feature_schema_version": "string",
    "experiment_id": "string",
    "ab_arm": "string",
}


def parse_records(lines_df: DataFrame, *fields: str) -> DataFrame:
    """Parse the ``line`` column into the requested fields, dropping lines that are not a single valid JSON object.

    Each line is parsed once, and only the requested fields are extracted. ``timestamp`` is parsed as UTC. Already
    parsed records are also accepted as input, so that several analyses can share one parse.
    """
    if "line" not in lines_df.columns:
        return lines_df.drop(*(set(FIELD_TYPES) - set(fields)))
    record = parse_object(
        "line", ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
    )
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    parsed_df = lines_df.select(
        *passthrough_columns, with_optimizer_barrier(record=record)
    )
    records_df = parsed_df.filter(isnotnull("record")).select(
        *passthrough_columns, "record.*"
    )
    return (
        records_df.withColumn("timestamp", parse_utc(col("timestamp")))
        if "timestamp" in fields
        else records_df
    )
