"""Entry points that run the streaming jobs on input and output paths.

Each job runs until interrupted, triggering a micro-batch ``every_seconds``; with None, it processes the backlog and
returns. A batch includes all available data, unless ``batch_size`` caps the number of Kafka messages or input files.

A topic stream begins at ``start``: 'earliest', 'latest', 'loaded' (the end offsets of bronze's batch loads), a single
offset, or per-partition offsets as JSON. Later runs resume from the checkpoint instead.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs.ingest import LOAD_LIMIT, load_new_events
from matinee.models.store import open_model_store
from matinee.operators.parsing import EVENT_TYPES
from matinee.operators.requests import REQUEST_SCHEMA
from matinee.operators.silver import SilverRules
from matinee.operators.watch_through import WatchRule
from matinee.runtime import storage
from matinee.runtime.session import state_on_disk
from matinee.sources.bronze import Bronze
from matinee.sources.logs import stream_log
from matinee.sources.tables import stream_table
from matinee.sources.topic import (
    EARLIEST,
    PartitionOffsets,
    resolve_start_offsets,
    stream_topic,
)
from matinee.streaming.ingest import bronze_writer
from matinee.streaming.live_tables import (
    LiveArmCounters,
    LiveSilver,
    LiveWatchMinutes,
    LiveWatchThrough,
)
from matinee.streaming.recommend import prediction_writer
from matinee.streaming.running import alongside, run, run_until_stopped

FLUSH_SECONDS = 30.0
FLUSH_SIZE = 5_000
START_AFTER_LOADS = "loaded"

_POLL_SECONDS = 1.0


def _resolve_ingest_start(
    bronze: Bronze, source: str, start: str, progress_folder: str
) -> PartitionOffsets | str:
    requested_start = (
        json.dumps(bronze.loaded_position()) if start == START_AFTER_LOADS else start
    )
    return resolve_start_offsets(bronze.spark, source, requested_start, progress_folder)


def _run_ingest(
    bronze: Bronze,
    source: str,
    start: str,
    batch_size: int | None,
    every_seconds: float | None,
    *,
    event_types: Sequence[str] = EVENT_TYPES,
    by_hour: bool = True,
    flush_size: int = FLUSH_SIZE,
    stop: threading.Event | None = None,
) -> None:
    start_offsets = _resolve_ingest_start(bronze, source, start, bronze.progress_folder)
    if every_seconds is not None:
        lines_df = stream_topic(
            bronze.spark, source, batch_size, start_offsets, flush_size, every_seconds
        )
        writer = bronze_writer(lines_df, bronze.folder, event_types, by_hour)
        run_until_stopped(writer, min(every_seconds, _POLL_SECONDS), stop)
    run(
        bronze_writer(
            stream_topic(bronze.spark, source, batch_size, start_offsets),
            bronze.folder,
            event_types,
            by_hour,
        )
    )


def stream_bronze(
    spark: SparkSession,
    source: str,
    bronze_folder: str,
    *,
    event_types: Sequence[str] = EVENT_TYPES,
    by_hour: bool = True,
    start: str = EARLIEST,
    flush_size: int = FLUSH_SIZE,
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> None:
    """Ingest the activity topic into the bronze layer, partitioned by event type, date and hour.

    Pending messages are flushed once ``flush_size`` have accumulated or ``every_seconds`` have elapsed, whichever
    comes first. Archive files are ingested as they arrive.
    """
    ingest_options = {
        "event_types": event_types,
        "by_hour": by_hour,
        "flush_size": flush_size,
    }
    _run_ingest(
        Bronze(spark, bronze_folder),
        source,
        start,
        batch_size,
        every_seconds,
        **ingest_options,
    )


def stream_silver(
    spark: SparkSession,
    bronze_folder: str,
    source: str,
    table_folder: str,
    *,
    rules: SilverRules = SilverRules(),
    start: str = EARLIEST,
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> DataFrame:
    """Bootstrap silver from bronze, then merge in topic messages from ``start``, which must not overlap with bronze."""
    live_table = LiveSilver(spark, table_folder, rules)
    bronze = Bronze(spark, bronze_folder)
    lines_df = stream_topic(
        spark,
        source,
        batch_size,
        _resolve_ingest_start(bronze, source, start, live_table.progress_folder),
    )
    run(live_table.writer(bronze.events(["watch", "rating"]), lines_df), every_seconds)
    return live_table.read()


def stream_watch_minutes(
    spark: SparkSession,
    bronze_folder: str,
    table_folder: str,
    *,
    rule: WatchRule = WatchRule(),
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> DataFrame:
    """Incrementally update watch minutes per user and movie from bronze watch events."""
    live_table = LiveWatchMinutes(spark, table_folder, rule)
    run(
        live_table.writer(Bronze(spark, bronze_folder).follow("watch", batch_size)),
        every_seconds,
    )
    return live_table.read()


def stream_watch_through(
    spark: SparkSession,
    bronze_folder: str,
    table_folder: str,
    *,
    rule: WatchRule = WatchRule(),
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> DataFrame:
    """Incrementally update daily watch-through from bronze request and watch events."""
    live_table = LiveWatchThrough(spark, table_folder, rule)
    bronze = Bronze(spark, bronze_folder)
    with state_on_disk(spark):
        run(
            live_table.writer(
                bronze.follow("request", batch_size), bronze.follow("watch", batch_size)
            ),
            every_seconds,
        )
    return live_table.read()


def stream_logs_to_watch_through(
    spark: SparkSession,
    source: str,
    bronze_folder: str,
    table_folder: str,
    *,
    limit: int = LOAD_LIMIT,
    rule: WatchRule = WatchRule(),
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> DataFrame:
    """Backfill and then stream the topic into bronze, while a concurrent query updates daily watch-through from it.

    The first ``limit`` events are batch loaded, unless the topic has been ingested into bronze before, and the ingest
    stream starts from the batch loads' end offsets. If either stream fails, the other one stops too. On restart, each
    stage resumes where it left off.
    """
    live_table = LiveWatchThrough(spark, table_folder, rule)
    bronze = Bronze(spark, bronze_folder)
    stop = threading.Event()
    watch_through_writer = live_table.writer(
        bronze.follow("request"), bronze.follow("watch")
    )
    with state_on_disk(spark), alongside(
        spark, watch_through_writer, every_seconds or _POLL_SECONDS, stop
    ):
        if not bronze.loaded_position() and not storage.exists(
            spark, bronze.progress_folder
        ):
            load_new_events(spark, source, bronze_folder, limit=limit)
        _run_ingest(
            bronze, source, START_AFTER_LOADS, batch_size, every_seconds, stop=stop
        )
    return live_table.activity()


def stream_arm_counters(
    spark: SparkSession,
    request_log: str,
    table_folder: str,
    *,
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> DataFrame:
    """Incrementally update daily request, failure and latency counters per experiment arm as log files arrive."""
    live_table = LiveArmCounters(spark, table_folder)
    run(
        live_table.writer(stream_log(spark, request_log, "ab", batch_size)),
        every_seconds,
    )
    return live_table.read()


def stream_recommend(
    spark: SparkSession,
    requests_folder: str,
    models_folder: str,
    logs_folder: str,
    progress_folder: str,
    *,
    version: str = "default",
    batch_size: int | None = None,
    every_seconds: float | None = FLUSH_SECONDS,
) -> None:
    """Generate recommendations as request files arrive, and append them to the prediction log exactly once."""
    model = open_model_store(spark, models_folder).load(version)
    requests_df = stream_table(spark, requests_folder, REQUEST_SCHEMA, batch_size)
    run(
        prediction_writer(requests_df, model, logs_folder, progress_folder),
        every_seconds,
    )
