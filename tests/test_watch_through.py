from __future__ import annotations

import math
from datetime import date

import pytest

from matinee.functions.times import last_complete_week
from matinee.jobs.watch_through import (
    publish_weekly_watch_through,
    report_watch_through,
)
from matinee.operators import watch_through
from matinee.plans import watch_through as queries
from matinee.sources.bronze import Bronze
from matinee.sources.metric_store import MetricStore
from tests.builders import (
    make_request_event,
    time_at,
    single_row,
    rows_of,
    make_watch_events,
    write_bronze,
)

RUN_DATE = date(2025, 4, 11)


def test_report_uses_inclusive_attribution_window_and_counts_skipped_input(
    spark, tmp_path
):
    watches = [
        *make_watch_events("7", "at once", 20),
        *make_watch_events("7", "just in time", 30, time_at(days=7)),
        *make_watch_events("7", "too late", 20, time_at(days=7, microseconds=1)),
        *[
            *make_watch_events("7", "begun before", 20),
            (time_at(seconds=-1), "7", "begun before", None),
        ],
        *[
            *make_watch_events("7", "too short", 19),
            (time_at(), "7", "too short", None),
            (time_at(days=40_000), "7", "too short", 20),
        ],
    ]
    request_event = make_request_event(
        "7", "at once,, just in time,\xa0too late ,begun before,too short,at once"
    )
    bronze_dir = write_bronze(
        tmp_path, watch=watches, request=[request_event, make_request_event("7", None)]
    )
    # A deliberately corrupt file, created for this test.
    (tmp_path / "request_events" / "broken.parquet").write_bytes(b"not Parquet")
    assert single_row(
        report_watch_through(spark, bronze_dir, str(tmp_path / "detail"))
    ) == {
        "impressions": 6,
        "watched_through": 3,
        "rate_percent": 50,
        "users": 1,
        "movies": 5,
        "impressions_per_user": 6,
        "avg_minutes": pytest.approx(70 / 3),
        "median_delay_seconds": 0,
        "rows_dropped": 1,
        "unreadable_files": 1,
    }
    detail_df = spark.read.csv(str(tmp_path / "detail"), header=True).filter(
        "watched_through = 'true'"
    )
    assert rows_of(detail_df, "position") == [("1",), ("2",), ("6",)]


@pytest.mark.parametrize(
    "events",
    [
        {"watch": make_watch_events("7", "a", 1)},
        {"request": [make_request_event("7", "a")]},
    ],
)
def test_report_requires_both_impressions_and_watches(spark, tmp_path, events):
    with pytest.raises(ValueError, match="has no"):
        report_watch_through(
            spark, write_bronze(tmp_path, **events), str(tmp_path / "detail")
        )


def test_request_counts_toward_two_weeks_and_rerun_overwrites_gauge(spark, tmp_path):
    bronze_dir = write_bronze(
        tmp_path, request=[make_request_event("7", "a, b", time_at(days=-1))]
    )
    metrics_dir = str(tmp_path / "metrics")
    rates_df = publish_weekly_watch_through(
        spark, bronze_dir, metrics_dir, RUN_DATE, backfill=True
    )
    assert rows_of(rates_df) == [
        (date(2025, 3, 27), 2, 0, 0),
        (date(2025, 4, 3), 2, 0, 0),
    ]
    write_bronze(
        tmp_path,
        watch=make_watch_events("7", "a", 20)
        + make_watch_events("7", "b", 30, time_at(minutes=-15)),
    )
    publish_weekly_watch_through(spark, bronze_dir, metrics_dir, RUN_DATE)
    assert publish_weekly_watch_through(
        spark, bronze_dir, metrics_dir, date(2026, 1, 1)
    ).isEmpty()
    gauges = rows_of(
        MetricStore(spark, metrics_dir).gauges(), "metric", "labels.week", "value"
    )
    assert gauges == [
        ("model_watch_through_rate", "2025-03-27", 0),
        ("model_watch_through_rate", "2025-04-03", 50),
    ]


def test_file_sampling_reads_fraction_of_many_files(spark, tmp_path):
    for i in range(110):
        write_bronze(tmp_path, f"{i:03d}", request=[make_request_event(str(i), "a")])
    rates_df = publish_weekly_watch_through(
        spark, str(tmp_path), str(tmp_path / "metrics"), RUN_DATE, file_share=0.3
    )
    assert single_row(rates_df)["impressions"] == 33


def test_duplicate_requests_are_sampled_like_distinct_requests(spark, tmp_path):
    bronze = Bronze(
        spark,
        write_bronze(
            tmp_path,
            watch=make_watch_events("7", "a", 20),
            request=[make_request_event("7", "a, b")] * 1000,
        ),
    )
    week = last_complete_week(RUN_DATE)
    inputs = bronze.read("request"), bronze.read("watch"), range(week, week + 1)
    assert rows_of(watch_through.estimate_weekly_rates(*inputs)) == [
        (date(2025, 4, 3), 600, 300, 50)
    ]
    assert rows_of(watch_through.estimate_weekly_rates(*inputs, share=0)) == [
        (date(2025, 4, 3), 0, 0, 0)
    ]


def test_sampled_rate_approximates_exact_rate(spark, data_dir):
    exact = single_row(queries.weekly_watch_through(spark, data_dir))
    sampled = single_row(queries.sampled_watch_through(spark, data_dir))
    assert sampled["sampled_impressions"] / exact["impressions"] == pytest.approx(
        0.3, abs=0.03
    )
    standard_error = math.sqrt(
        exact["rate_percent"]
        * (100 - exact["rate_percent"])
        / sampled["sampled_impressions"]
    )
    assert sampled["rate_percent"] == pytest.approx(
        exact["rate_percent"], abs=4 * standard_error
    )
