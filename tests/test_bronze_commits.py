"""Tests for bronze batch loads, streaming ingest and downstream consumers under concurrency, failures and restarts."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from matinee.runtime import storage
from matinee.sources import topic
from matinee.sources.bronze import EVENT_SCHEMAS, Bronze
from matinee.sources.landing import StagedWriter
from matinee.streaming import jobs
from tests.builders import (
    make_request_event,
    time_at,
    make_df,
    rows_of,
    write_bronze,
    write_parquet_file,
)

CATCH_UP_OPTIONS = {"every_seconds": None}


def write_watch_messages(base_dir: Path, offset: int, *event_times) -> str:
    """Write one synthetic watch message per event time, all with the first event time as their message timestamp."""
    lines = [
        f"{event_time:%Y-%m-%dT%H:%M},7,GET /data/m/a/1.mpg"
        for event_time in event_times
    ]
    rows = [(offset + i, event_times[0], line) for i, line in enumerate(lines)]
    write_parquet_file(
        base_dir / "topic" / f"{offset}.parquet", topic.TOPIC_SCHEMA, rows
    )
    return str(base_dir / "topic")


@pytest.fixture
def bronze(spark, tmp_path) -> Bronze:
    return Bronze(spark, str(tmp_path / "my bronze"))


@pytest.fixture
def followed_minutes(spark, bronze, tmp_path):
    """Return a function that restarts the downstream stream, lets it catch up and returns the total watch minutes."""

    def catch_up() -> int:
        minutes_df = jobs.stream_watch_minutes(
            spark, bronze.folder, str(tmp_path / "minutes"), **CATCH_UP_OPTIONS
        )
        return sum(minutes for (minutes,) in rows_of(minutes_df, "watch_minutes"))

    return catch_up


def test_first_commit_wins_for_concurrent_write_attempts(spark, tmp_path):
    writer = StagedWriter(spark, str(tmp_path / "table"), str(tmp_path / "work"))
    with pytest.raises(FileExistsError), writer.attempt(0) as slow_dir:
        storage.write_text(spark, storage.join(slow_dir, "day=1", "slow"), "")
        with writer.attempt(0, note="quick") as quick_dir:
            storage.write_text(spark, storage.join(quick_dir, "day=1", "quick"), "")
    writer.recover()
    assert storage.children(spark, str(tmp_path / "table" / "day=1")) == ["quick"]
    assert (writer.record(0)["note"], writer.next_number()) == ("quick", 1)


def test_streaming_pipeline_processes_history_batch_load_and_stream_exactly_once(
    spark, bronze, tmp_path
):
    write_bronze(
        Path(bronze.folder),
        request=[make_request_event("7", "a, b")],
        watch=[(time_at(days=5), "7", "c", None)],
    )

    def run_pipeline():
        daily_df = jobs.stream_logs_to_watch_through(
            spark, source, bronze.folder, table_path, limit=4, **CATCH_UP_OPTIONS
        )
        return rows_of(daily_df)

    source = write_watch_messages(tmp_path, 0, *[time_at(days=1)] * 19)
    table_path = str(tmp_path / "days")
    idle_day_row = (date(2025, 4, 8), 0, 0, None, 0)
    assert run_pipeline() == [
        (date(2025, 4, 3), 2, 0, 0, 0),
        (date(2025, 4, 4), 0, 0, None, 19),
        idle_day_row,
    ]
    write_watch_messages(tmp_path, 50, time_at(days=1))
    assert run_pipeline() == [
        (date(2025, 4, 3), 2, 1, 50, 0),
        (date(2025, 4, 4), 0, 0, None, 20),
        idle_day_row,
    ]
    assert bronze.ingested().filter("load_stamp IS NOT NULL").count() == 4


def test_streaming_pipeline_uses_rocksdb_state_store(spark, bronze, tmp_path):
    write_bronze(
        Path(bronze.folder), request=[make_request_event("7", "a, b")], watch=[]
    )
    source = write_watch_messages(tmp_path, 0, time_at(days=1))
    table_path = tmp_path / "days"
    jobs.stream_logs_to_watch_through(
        spark, source, bronze.folder, str(table_path), **CATCH_UP_OPTIONS
    )
    assert (
        "RocksDBStateStoreProvider"
        in (table_path / "progress" / "offsets" / "0").read_text()
    )


def write_imported_file(bronze: Bronze, name: str, *days: int) -> Path:
    """Simulate an externally written bronze file with one synthetic watch event per given day."""
    path = Path(bronze.folder, "watch_events", name, "part 1+1.parquet")
    write_parquet_file(
        path, EVENT_SCHEMAS["watch"], [(time_at(days=day), "7", "a", 1) for day in days]
    )
    return path


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Deliberately corrupt a test file, preserving its size and timestamps so that only a read detects the change."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class FakeKafkaBroker:
    """Fake Kafka topic that serves synthetic log lines and records the offsets requested in the reader options."""

    BOUNDS = {"0": 5, "1": 10**12, "2": 40}, {"0": 10**6, "1": 10**12 + 3, "2": 40}

    def __init__(self):
        self.fetched = []

    def messages(self, spark, options):
        start, end = (
            json.loads(options[name])["activity"]
            for name in ("startingOffsets", "endingOffsets")
        )
        assert all(
            earliest <= start[partition] <= end[partition] <= self.BOUNDS[1][partition]
            for partition, earliest in self.BOUNDS[0].items()
        )
        positions = [
            (int(partition), offset)
            for partition in start
            for offset in range(start[partition], end[partition])
        ]
        self.fetched += positions
        lines = [
            b"noise" if offset % 3 else b"2025-04-03T00:00,7,GET /rate/a=3"
            for _, offset in positions
        ]
        schema = "partition int, offset bigint, timestamp timestamp, value binary"
        return make_df(
            spark,
            schema,
            [(*position, time_at(), line) for position, line in zip(positions, lines)],
        )


@pytest.fixture
def broker(monkeypatch) -> FakeKafkaBroker:
    fake_broker = FakeKafkaBroker()
    monkeypatch.setattr(topic, "_kafka_bounds", lambda *_: FakeKafkaBroker.BOUNDS)
    monkeypatch.setattr(topic, "_kafka_messages", fake_broker.messages)
    return fake_broker
