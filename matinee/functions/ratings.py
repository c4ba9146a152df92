"""The star rating scale and rules for deriving implicit ratings from watch time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

from matinee.functions.numbers import clip

MIN_STARS = 1
MAX_STARS = 5

# Exclusive lower bounds on watch minutes for 2, 3, 4 and 5 stars when there is no explicit rating.
WATCH_TIME_THRESHOLDS = (0, 20, 45, 90)
# Inclusive lower bounds on the fraction of runtime watched for 2, 3, 4 and 5 stars.
COMPLETION_THRESHOLDS = (0.15, 0.35, 0.60, 0.85)
# Exclusive lower bounds on watch minutes for 2, 3, 4 and 5 stars when the runtime is unknown.
UNKNOWN_RUNTIME_THRESHOLDS = (0, 10, 30, 60)


def is_valid_rating(rating: Column) -> Column:
    """Return whether the rating is between 1 and 5 stars, inclusive. NaN is invalid."""
    return rating.between(MIN_STARS, MAX_STARS)


def clip_rating(rating: Column) -> Column:
    """Clip a rating to between 1 and 5 stars. Null becomes 1."""
    return clip(rating, MIN_STARS, MAX_STARS)


def _stars_from_thresholds(threshold_checks: Iterable[Column]) -> Column:
    return sum((passed.cast("int") for passed in threshold_checks), lit(MIN_STARS))


def rating_from_minutes(minutes: Column) -> Column:
    """Derive an implicit rating from watch minutes alone."""
    return _stars_from_thresholds(
        minutes > threshold for threshold in WATCH_TIME_THRESHOLDS
    )


def rating_from_completion(minutes: Column, runtime: Column) -> Column:
    """Derive an implicit rating from the fraction watched, falling back to watch minutes if the runtime is unknown."""
    completion = try_divide(minutes, runtime)
    return when(
        runtime > 0,
        _stars_from_thresholds(
            completion >= threshold for threshold in COMPLETION_THRESHOLDS
        ),
    ).otherwise(
        _stars_from_thresholds(
            minutes > threshold for threshold in UNKNOWN_RUNTIME_THRESHOLDS
        )
    )
