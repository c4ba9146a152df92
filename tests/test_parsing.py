from __future__ import annotations

import pytest

from matinee.operators import parsing
from tests.builders import time_at, make_df, rows_of

# All log lines below are synthetic, and many are malformed on purpose.
T = "2025-04-03T00:00:00"


def make_lines_df(spark, *lines):
    return make_df(spark, "msg_offset bigint, line string", list(enumerate(lines)))


def test_reject_reason_is_first_failed_check(spark):
    reason_by_line = {
        None: "fields",
        f"{T},7": "fields",
        "garbage,\xa0,GET /rate/a=3": "user",
        "garbage,7,nonsense": "time",
        f"{T},7,GET /rate/a=0": "payload",
        f"{T},7,get /data/m/a/1.mpg": "payload",
        f"{T},7,": "payload",
    }
    actual = rows_of(parsing.classify_lines(make_lines_df(spark, *reason_by_line)))
    assert actual == [
        (offset, None, None, None, reason)
        for offset, reason in enumerate(reason_by_line.values())
    ]


def test_event_type_precedence_is_watch_then_rating_then_request(spark):
    lines_df = make_lines_df(
        spark,
        f" {T} ,\t007 ,status GET /rate/a=3 GET /data/m/b/1.mpg",
        f"{T},7,status 200 GET /rate/a=3",
    )
    assert rows_of(parsing.classify_lines(lines_df)) == [
        (0, "watch", time_at(), "007", None),
        (1, "rating", time_at(), "7", None),
    ]
    assert rows_of(parsing.parse_events_of_type(lines_df, "rating"), "msg_offset") == [
        (1,)
    ]
    assert parsing.parse_events_of_type(lines_df, "request").isEmpty()


def test_parses_watch_fields(spark):
    payloads = [
        "a,b+%20/007.mpg!",
        " /1.mpg",
        "a/2147483648.mpg",
        "a/x.mpg GET /data/m/b=1/2.mpg",
    ]
    events_df = parsing.parse_events_of_type(
        make_lines_df(spark, *(f"{T},7,GET /data/m/{payload}" for payload in payloads)),
        "watch",
    )
    assert [row[3:] for row in rows_of(events_df)] == [
        ("a,b+%20", 7),
        ("", 1),
        ("a", None),
        ("b=1", 2),
    ]


def test_parses_only_first_digit_of_rating(spark):
    events_df = parsing.parse_events_of_type(
        make_lines_df(spark, f"{T},7,GET /rate/a/b =10", f"{T},7,GET /rate/c=4.5"),
        "rating",
    )
    assert rows_of(events_df, "movie_id", "rating") == [("a/b", 1), ("c", 4)]


def test_parses_request_fields(spark):
    cases = {
        "recommendation request host, status 200, result: a, b , 137 ms\xa0": (
            "200",
            "137",
            "a, b",
        ),
        "recommendation request host": (None, None, ""),
        "status\t0, result: no answer within 800 ms, 34 ms": (
            "0",
            "800",
            "no answer within 800 ms",
        ),
        "result: a, result: b,12 ms": (None, "12", "a, result: b,12 ms"),
        "result: , 5 ms": (None, "5", ""),
    }
    events_df = parsing.parse_events_of_type(
        make_lines_df(spark, *(f"{T},7,{payload}" for payload in cases)), "request"
    )
    assert [row[3:] for row in rows_of(events_df)] == list(cases.values())


def test_parses_very_long_line_without_truncation(spark):
    result = "9" * 300_000 + " " * 300_000 + "end"
    events_df = parsing.parse_events_of_type(
        make_lines_df(spark, f"{T},7,result: {result}, 8 ms"), "request"
    )
    assert rows_of(events_df, "response_ms", "result_raw") == [("8", result)]


def test_rejects_unknown_event_type(spark):
    with pytest.raises(ValueError, match="click"):
        parsing.parse_events(make_lines_df(spark), ["click"])
