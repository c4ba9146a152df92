from __future__ import annotations

import math
import sys
from datetime import UTC, date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from matinee.functions import (
    arms,
    distributions,
    json_text,
    numbers,
    ratings,
    text,
    times,
)
from matinee.kernels import tails
from matinee.kernels.arrays import hashed_normal, pack_rows, unpack_rows
from matinee.runtime.frames import collect_records
from tests.builders import make_df

X = "x"


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [
        row["y"] for row in collect_records(df.select(column_fn(col(X)).alias("y")))
    ]


def test_strip_and_comma_items_trim_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    ]
    assert "".join(whitespace) == text.WHITESPACE_CHARS
    non_whitespace = [*separators, "\N{ZERO WIDTH SPACE}"]
    padded = [f"{char}a b{char}" for char in whitespace + non_whitespace]
    expected = ["a b"] * len(whitespace) + padded[len(whitespace) :]
    assert evaluate(spark, "string", padded, text.strip) == expected
    assert evaluate(spark, "string", padded, text.comma_items) == [
        [item] for item in expected
    ]


def test_parses_genre_names(spark):
    cases = {
        None: [],
        "[]": [],
        "['Action', 'Sci-Fi']": ["Action", "Sci-Fi"],
        '[["drama", "Drama",, "drama"]]': ["drama", "Drama", "drama"],
        " [A],\tB ": ["[A]", "B"],
    }
    assert evaluate(spark, "string", cases, text.genre_names) == list(cases.values())


def test_parses_iso_timestamps(spark):
    valid_cases = {
        "2025-04-12T10:30": datetime(2025, 4, 12, 10, 30, tzinfo=UTC),
        "2025-04-12 10:30Z": datetime(2025, 4, 12, 10, 30, tzinfo=UTC),
        "2025-04-12T10:30:01.123456789": datetime(
            2025, 4, 12, 10, 30, 1, 123456, tzinfo=UTC
        ),
        "2025-04-12T01:00:00+02:30": datetime(2025, 4, 11, 22, 30, tzinfo=UTC),
        "2025-04-12T01:00-20:00": datetime(2025, 4, 12, 21, 0, tzinfo=UTC),
        "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
    }
    invalid = [
        "2025-02-29T10:00",
        "2025-04-12T24:00",
        "2025-04-12T10:00:60",
        "2025-04-12",
        "2025-4-2T10:00",
        "",
    ]
    assert evaluate(
        spark, "string", [*valid_cases, *invalid, None], times.parse_iso
    ) == [
        *valid_cases.values(),
        *[None] * (len(invalid) + 1),
    ]


def test_date_parts_use_utc_and_support_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(1970, 1, 8, tzinfo=UTC),
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_date) == [
        date(1969, 12, 31),
        date(1970, 1, 8),
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_hour) == [23, 0]
    assert evaluate(spark, "timestamp", timestamps, times.week_number) == [-1, 1]


@pytest.mark.parametrize(
    ("day", "first_day"),
    [(9, date(2025, 3, 27)), (10, date(2025, 4, 3)), (16, date(2025, 4, 3))],
)
def test_last_complete_week_rolls_over_on_thursday(day, first_day):
    assert (
        times.week_start(times.last_complete_week(date(2025, 4, day))).date()
        == first_day
    )


def test_divide_half_even_matches_exact_rounding(spark):
    cases = [
        (1, 2),
        (3, 2),
        (-5, 2),
        (7, 3),
        (5 * 10**17 + 1, 2 * 10**17),
        (5 * 10**17, 2 * 10**17),
    ]
    actual = evaluate(
        spark,
        "array<bigint>",
        [*cases, (1, 0)],
        lambda x: numbers.divide_half_even(x[0], x[1]),
    )
    assert actual == [*(round(Fraction(*case)) for case in cases), None]


def test_round_half_even_tolerates_floating_point_error(spark):
    near_ties = [2.665 + 1e-13, 2.675 - 1e-13]
    assert evaluate(
        spark, "double", near_ties, lambda x: numbers.round_half_even(x, 2)
    ) == [2.66, 2.68]


def test_nan_and_infinities_become_null(spark):
    assert evaluate(
        spark, "double", [math.nan, math.inf, -math.inf, None, -1.0], numbers.finite
    ) == [None] * 4 + [-1]


def test_derives_ratings_from_watch_time(spark):
    minutes = [0, 1, 20, 21, 45, 46, 90, 91]
    assert evaluate(spark, "int", minutes, ratings.rating_from_minutes) == [
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
    ]
    watches = [
        (14, 100),
        (15, 100),
        (35, 100),
        (60, 100),
        (85, 100),
        (10, 0),
        (30, None),
        (60, -1),
        (61, 0),
    ]
    actual = evaluate(
        spark,
        "array<double>",
        watches,
        lambda x: ratings.rating_from_completion(x[0], x[1]),
    )
    assert actual == [1, 2, 3, 4, 5, 2, 3, 4, 5]


def test_assigns_experiment_arms(spark):
    assert evaluate(
        spark, "string", ["1", "2", "3", "4", "42", "12345"], arms.assign_arm
    ) == list("BABAAB")


def test_json_validation_requires_single_complete_value(spark):
    # Synthetic JSON, malformed on purpose.
    malformed = [
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":[1',
        "{'a':1}",
        '{"a":NaN}',
        "",
        None,
    ]
    malformed += ['{"a":1}],"complete":true} junk', '{"a":1}],"seal":0} junk']
    non_objects = ["null", "12", '"text"', '[{"a":1}]']
    inputs = [' {"a":1,"b":[{}],"a":2} ', *non_objects, *malformed]
    assert evaluate(spark, "string", inputs, json_text.is_json) == [True] * 5 + [
        False
    ] * len(malformed)
    parsed = evaluate(
        spark, "string", inputs, lambda x: json_text.parse_object(x, "a int")
    )
    assert parsed == [{"a": 2}] + [None] * (len(inputs) - 1)


def test_kolmogorov_p_value_matches_series_definition(spark):
    points = [0.2, 0.5, 0.999, 1.0, 1.36, 3.0]
    series = [
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 500))
        for x in points
    ]
    actual = evaluate(
        spark, "double", [0.0, *points, 4.0], distributions.kolmogorov_p_value
    )
    assert actual == pytest.approx([1.0, *series, 0.0], rel=1e-12, abs=0)


@pytest.mark.parametrize("t", [0.0, 0.01, 0.7, 2.0, 6.0, 300.0])
def test_student_t_p_value_matches_closed_forms(t):
    assert tails.student_two_sided(t, 1) == pytest.approx(
        1 - 2 * math.atan(t) / math.pi, rel=1e-9
    )
    assert tails.student_two_sided(-t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), rel=1e-9
    )


@pytest.mark.parametrize("t", [0.3, 1.7, 2.0, 6.5])
def test_student_t_p_value_converges_to_normal(t):
    assert tails.student_two_sided(t, 1e6) == pytest.approx(
        tails.student_two_sided(t, 1e6 + 1), rel=1e-7
    )
    assert tails.student_two_sided(t, 1e13) == pytest.approx(
        tails.normal_two_sided(t), rel=1e-9
    )


def test_critical_values_match_published_table():
    actual = [tails.student_critical(0.05, dof) for dof in (1, 8, 30, 1e12)]
    assert actual == pytest.approx([12.706205, 2.306004, 2.042272, 1.959964], abs=1e-6)


def test_hashed_normal_is_standard_normal_and_deterministic_per_key():
    samples = hashed_normal(np.arange(2000), np.arange(100))
    assert (samples.mean(), samples.std()) == pytest.approx((0, 1), abs=0.01)
    assert np.abs(np.corrcoef(samples.T) - np.eye(100)).max() < 0.12
    np.testing.assert_allclose(
        hashed_normal(np.array([7]), np.array([3, 5])),
        samples[[7]][:, [3, 5]],
        rtol=1e-6,
    )


def test_unpack_rows_handles_sliced_arrays():
    vectors = np.arange(12, dtype=np.float32).reshape(4, 3)
    np.testing.assert_array_equal(
        unpack_rows(pack_rows(vectors).slice(1, 2), 3), vectors[1:3]
    )
