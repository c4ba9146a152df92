"""Serve recommendation requests with Structured Streaming."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from matinee.models import serving
from matinee.models.recommenders import Recommender
from matinee.operators.requests import (
    build_malformed_request_records,
    validate_requests,
)
from matinee.runtime import storage
from matinee.runtime.scratch import held_for_now
from matinee.sources.logs import UTC_TIMESTAMP_FORMAT, log_writer


def _with_partition_overwrite(
    writer: DataFrameWriter, *partition_cols: str
) -> DataFrameWriter:
    return (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )


def prediction_writer(
    requests: DataFrame, model: Recommender, logs_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Append predictions to the daily 'prediction' log and malformed requests to 'malformed', exactly once.

    Writes are idempotent: each micro-batch writes to partitions keyed by stream ID and batch ID, so a replay
    overwrites only the output of its own previous attempt.
    """
    model = replace(model, long_lived=True)
    model.get_ready()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = storage.read_json(
            batch_df.sparkSession, storage.join(checkpoint_dir, "metadata")
        )["id"]
        batch_col = lit(f"{stream_id}-{batch_id}").alias("batch")
        with held_for_now() as persist:
            validated_df = persist(validate_requests(batch_df))
            malformed_df = build_malformed_request_records(validated_df).select(
                "*", batch_col
            )
            _with_partition_overwrite(log_writer(malformed_df), "batch").save(
                storage.join(logs_dir, "malformed")
            )
            predictions_df = serving.build_prediction_records(
                serving.serve_requests(validated_df, model, persist),
                model.card,
                stream_id,
            )
            writer = log_writer(
                predictions_df.select("*", batch_col), UTC_TIMESTAMP_FORMAT
            )
            _with_partition_overwrite(writer, "dt", "batch").save(
                storage.join(logs_dir, "prediction")
            )

    return requests.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)
