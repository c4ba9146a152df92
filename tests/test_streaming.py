"""Streaming results must match the batch computation regardless of batching, restarts and replays."""

from __future__ import annotations

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from matinee.models.store import save_model, version_path
from matinee.operators import watch_through
from matinee.operators.log_records import parse_records
from matinee.operators.parsing import parse_events
from matinee.operators.requests import REQUEST_SCHEMA
from matinee.sources.bronze import Bronze
from matinee.sources.logs import read_log
from matinee.sources.topic import TOPIC_SCHEMA, stream_topic
from matinee.streaming import jobs, live_tables
from matinee.streaming.ingest import bronze_writer
from matinee.streaming.live_tables import LiveSilver, LiveWatchThrough
from matinee.streaming.running import run
from tests.builders import (
    as_line,
    make_request_event,
    time_at,
    rows_of,
    make_watch_events,
    write_bronze,
    write_parquet_file,
)
from tests.models import make_hybrid_model, random_parameters

CATCH_UP_OPTIONS = {"every_seconds": None, "batch_size": 1}


def simulate_crash_before_commit(checkpoint_dir: Path) -> None:
    """Delete the latest commit file, as if the stream had crashed after writing a batch but before committing it."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def write_topic_messages(topic_dir: Path, offset: int, *lines: str) -> str:
    rows = [(offset + i, time_at(hours=offset), line) for i, line in enumerate(lines)]
    write_parquet_file(topic_dir / f"{offset}.parquet", TOPIC_SCHEMA, rows)
    return str(topic_dir)


def test_graceful_shutdown_flushes_pending_events(spark, tmp_path):
    source = write_topic_messages(
        tmp_path / "topic",
        0,
        "2025-04-03T00:00,7,GET /rate/a=3",
        "2025-04-03T00:00,7,status 200",
    )
    write_topic_messages(tmp_path / "topic", 5, "2025-04-03T00:00,7,GET /rate/b=3")
    stop_event = threading.Event()
    threading.Timer(3, stop_event.set).start()
    writer = bronze_writer(
        stream_topic(spark, source, 1),
        str(tmp_path / "bronze"),
        ["rating"],
        by_hour=False,
    )
    run(writer, every_seconds=3600, stop=stop_event)
    assert rows_of(
        Bronze(spark, str(tmp_path / "bronze")).ingested(), "movie_id", "hour"
    ) == [("a", None), ("b", None)]


def test_backlog_is_drained_without_waiting_for_flush_interval(spark, tmp_path):
    for offset in (0, 10, 20):
        source = write_topic_messages(
            tmp_path / "topic", offset, *["2025-04-03T00:00,7,GET /rate/a=3"] * 2
        )
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    deadline = time.monotonic() + 90
    last_commit = Path(bronze.progress_folder, "commits", "2")
    with ThreadPoolExecutor() as pool:
        stream_options = {"flush_size": 2, "batch_size": 1, "every_seconds": 3600}
        future = pool.submit(
            jobs.stream_bronze, spark, source, bronze.folder, **stream_options
        )
        while (
            not (is_drained := last_commit.exists())
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert is_drained and bronze.read("rating").count() == 6


def get_state_row_counts(query) -> tuple[int, int]:
    """Return the number of state rows updated by the last micro-batch and the total number of state rows."""
    operators = query.lastProgress["stateOperators"]
    return tuple(
        sum(operator[metric] for operator in operators)
        for metric in ("numRowsUpdated", "numRowsTotal")
    )


def test_single_event_updates_one_state_row_regardless_of_user_history(spark, tmp_path):
    live_table = LiveWatchThrough(spark, str(tmp_path / "table"))
    movies = [f"m{i}" for i in range(100)]

    def run_batch(batch_name, **events):
        bronze = Bronze(spark, write_bronze(tmp_path, batch_name, **events))
        query = (
            live_table.writer(bronze.follow("request"), bronze.follow("watch"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return get_state_row_counts(query)

    history = [row for movie in movies for row in make_watch_events("7", movie, 2)]
    assert run_batch(
        "0", watch=history, request=[make_request_event("7", ", ".join(movies))]
    ) == (200, 200)
    assert run_batch("1", watch=make_watch_events("7", "m5", 1)) == (1, 200)


@pytest.mark.parametrize(("table", "n_added"), [(LiveSilver, 0), (LiveWatchThrough, 1)])
def test_small_batch_updates_only_affected_state_rows(spark, tmp_path, table, n_added):
    live_table = table(spark, str(tmp_path / "table"))

    def run_batch(offset, users):
        if table is LiveSilver:
            lines = (f"2025-04-03T00:00,{user},GET /data/m/a/1.mpg" for user in users)
            history_df = Bronze(spark, str(tmp_path)).events()
            writer = live_table.writer(
                history_df,
                stream_topic(
                    spark, write_topic_messages(tmp_path / "topic", offset, *lines)
                ),
            )
        else:
            requests = [make_request_event(user, "a") for user in users]
            bronze = Bronze(
                spark, write_bronze(tmp_path, str(offset), watch=[], request=requests)
            )
            writer = live_table.writer(bronze.follow("request"), bronze.follow("watch"))
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return get_state_row_counts(query)

    assert run_batch(0, list(map(str, range(200)))) == (200, 200)
    assert run_batch(1000, ["7"]) == (1, 200 + n_added)


def test_watch_minutes_counts_events_arriving_after_far_future_timestamp(
    spark, tmp_path
):
    bronze_dir = write_bronze(
        tmp_path, "0", watch=make_watch_events("7", "a", 1, time_at(days=30_000))
    )
    table_dir = tmp_path / "table"
    jobs.stream_watch_minutes(spark, bronze_dir, str(table_dir), **CATCH_UP_OPTIONS)
    simulate_crash_before_commit(table_dir / "progress")
    write_bronze(
        tmp_path,
        "1",
        watch=[*make_watch_events("7", "a", 19), (time_at(), "7", "", None)],
    )
    assert rows_of(
        jobs.stream_watch_minutes(spark, bronze_dir, str(table_dir), **CATCH_UP_OPTIONS)
    ) == [
        ("7", "", 0, time_at(), time_at(), False),
        ("7", "a", 20, time_at(), time_at(days=30_000), True),
    ]


def test_watch_through_is_counted_at_threshold_and_retracted_by_earlier_watch(
    spark, tmp_path
):
    table_dir = tmp_path / "table"

    def run_batch(batch_name, **events):
        bronze_dir = write_bronze(tmp_path, batch_name, **events)
        return rows_of(
            jobs.stream_watch_through(
                spark, bronze_dir, str(table_dir), **CATCH_UP_OPTIONS
            ),
            "impressions",
            "watched_through",
        )

    assert run_batch(
        "0",
        watch=make_watch_events("7", "a", 19),
        request=[make_request_event("7", "a, b")],
    ) == [(2, 0)]
    assert run_batch("1", watch=make_watch_events("7", "a", 1)) == [(2, 1)]
    simulate_crash_before_commit(table_dir / "progress")
    assert run_batch("2", request=[make_request_event("7", "a")] * 2) == [(4, 3)]
    assert run_batch("3", watch=make_watch_events("7", "a", 1, time_at(days=-1))) == [
        (4, 0)
    ]


def test_watch_through_matches_batch_labels_for_out_of_order_events(spark, tmp_path):
    rng = random.Random(5)
    watches = [
        row
        for user in "123"
        for movie in "abcd"
        for row in make_watch_events(user, movie, rng.randrange(15, 60))
    ]
    requests = [
        make_request_event(
            rng.choice("1234"), "a, b, c, d", time_at(minutes=rng.randrange(-9, 9))
        )
        for _ in range(30)
    ]
    rng.shuffle(watches)
    for batch in range(3):
        write_bronze(
            tmp_path, str(batch), watch=watches[batch::3], request=requests[batch::3]
        )
    result_df = jobs.stream_watch_through(
        spark, str(tmp_path), str(tmp_path / "table"), **CATCH_UP_OPTIONS
    )
    bronze = Bronze(spark, str(tmp_path))
    labels = rows_of(
        watch_through.label_impressions(bronze.read("request"), bronze.read("watch")),
        "recommended_at",
        "watched_through",
    )
    labels_by_day = {
        ts.date(): [label for other_ts, label in labels if other_ts.date() == ts.date()]
        for ts, _ in labels
    }
    assert rows_of(result_df.drop("rate_percent")) == [
        (day, len(day_labels), sum(day_labels))
        for day, day_labels in labels_by_day.items()
    ]


def test_user_movie_pairs_in_same_state_bucket_are_updated_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_tables, "_PAIR_BUCKETS", 2)
    live_table = LiveWatchThrough(spark, str(tmp_path / "table"))
    movies = [f'é"{i}' for i in range(30)]

    def run_batch(batch_name, **events):
        bronze = Bronze(spark, write_bronze(tmp_path, batch_name, **events))
        query = (
            live_table.writer(bronze.follow("request"), bronze.follow("watch"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return get_state_row_counts(query)[1], rows_of(
            live_table.read(), "impressions", "watched_through"
        )

    assert run_batch(
        "0",
        watch=[row for movie in movies for row in make_watch_events("7", movie, 19)],
        request=[],
    ) == (2, [])
    extra_watches = [
        row for movie in movies[:10] for row in make_watch_events("7", movie, 1)
    ]
    assert run_batch(
        "1", watch=extra_watches, request=[make_request_event("7", ", ".join(movies))]
    )[1] == [(30, 10)]
    earlier_watches = [
        row
        for movie in movies[7:13]
        for row in make_watch_events("7", movie, 1, time_at(days=-1))
    ]
    assert run_batch("2", watch=earlier_watches)[1] == [(30, 7)]


def test_watch_through_uses_rocksdb_state_store_and_restores_session_config(
    spark, tmp_path
):
    bronze_dir = write_bronze(
        tmp_path,
        watch=make_watch_events("7", "a", 20),
        request=[make_request_event("7", "a, b")],
    )
    result_df = jobs.stream_watch_through(
        spark, bronze_dir, str(tmp_path / "table"), **CATCH_UP_OPTIONS
    )
    assert rows_of(result_df, "impressions", "watched_through") == [(2, 1)]
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "table" / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_arm_counters_aggregate_jsonl_logs_incrementally(spark, tmp_path):
    log_dir = tmp_path / "ab"
    table_dir = tmp_path / "table"
    log_dir.mkdir()
    request = {"timestamp": "2025-04-03T23:59:59", "model": "A", "success": True}
    # Synthetic log lines; the second is deliberately truncated.
    (log_dir / "0.jsonl").write_text(
        f"{as_line({**request, 'response_time_ms': 700})}\n{as_line(request)[:-1]}\n"
    )
    jobs.stream_arm_counters(spark, str(log_dir), str(table_dir), **CATCH_UP_OPTIONS)
    simulate_crash_before_commit(table_dir / "progress")
    new_requests = [
        {**request, "response_time_ms": 100},
        {**request, "success": False, "response_time_ms": 900},
    ]
    (log_dir / "1.jsonl").write_text("\n".join(map(as_line, new_requests)))
    assert rows_of(
        jobs.stream_arm_counters(
            spark, str(log_dir), str(table_dir), **CATCH_UP_OPTIONS
        )
    ) == [("A", date(2025, 4, 3), 3, 1, 400, 1)]


def test_each_request_is_served_exactly_once(spark, tmp_path):
    model = make_hybrid_model(
        spark, random_parameters("", 4, seed=1), random_parameters("m", 12, seed=2)
    )
    save_model(model, version_path(str(tmp_path / "models"), "v1"))
    job_dirs = [
        str(tmp_path / name) for name in ("requests", "models", "logs", "progress")
    ]

    def run_batch(file_name, *requests):
        write_parquet_file(
            tmp_path / "requests" / file_name, REQUEST_SCHEMA, list(requests)
        )
        jobs.stream_recommend(spark, *job_dirs, version="v1", **CATCH_UP_OPTIONS)
        log_df = read_log(spark, str(tmp_path / "logs" / "prediction"), "prediction")
        return rows_of(
            parse_records(log_df, "request_no", "request_id", "topk"),
            "request_no",
            "request_id",
            "topk.item_id",
        )

    (first,) = run_batch(
        "0.parquet", (1, time_at(), "3", [("n", "4")]), (2, time_at(), "bad", None)
    )
    simulate_crash_before_commit(tmp_path / "progress")
    replayed, second = run_batch("1.parquet", (3, time_at(), "003", [("n", "4")]))
    assert replayed == first and second[1] != first[1]
    assert (
        first[2]
        == second[2]
        == dict(rows_of(model.top_movies(4), "user_id", "movies"))["3"]
    )
    assert spark.read.json(str(tmp_path / "logs" / "malformed")).count() == 1
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
