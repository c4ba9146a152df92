"""UTC date and time expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    octet_length,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
)
_LENGTH_WITHOUT_SECONDS = len("2000-01-01T00:00")


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def parse_utc(text: Column) -> Column:
    """Parse an ISO timestamp that has no time zone as UTC. Return null if it is invalid."""
    suffix = when(octet_length(text) == _LENGTH_WITHOUT_SECONDS, ":00Z").otherwise("Z")
    return concat(text, suffix).try_cast("timestamp")


def parse_iso(text: Column) -> Column:
    """Parse an ISO timestamp with optional seconds, fractional seconds and UTC offset. Return null if it is invalid."""
    sign = substring(text, -6, 1)
    offset_minutes = substring(text, -5, 2).cast("long") * 60 + substring(
        text, -2, 2
    ).cast("long")
    offset_micros = offset_minutes * when(sign == "+", 60_000_000).otherwise(
        -60_000_000
    )
    local_ts = parse_utc(left(text, length(text) - 6))
    return (
        when(~text.rlike(_ISO_TIMESTAMP_PATTERN), None)
        .when(
            sign.isin("+", "-"), timestamp_micros(unix_micros(local_ts) - offset_micros)
        )
        .otherwise(parse_utc(substring_index(text, "Z", 1)))
    )


def _periods_since_epoch(ts: Column | str, period_seconds: int) -> Column:
    return floor(unix_seconds(ts) / period_seconds).cast("int")


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(_periods_since_epoch(ts, SECONDS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    return pmod(_periods_since_epoch(ts, SECONDS_PER_HOUR), lit(24))


def week_number(ts: Column | str) -> Column:
    """Return the UTC week index. Weeks run Thursday to Wednesday, since week 0 starts on Thursday, 1970-01-01."""
    return _periods_since_epoch(ts, 7 * SECONDS_PER_DAY)


def week_start(week: int) -> datetime:
    return EPOCH + timedelta(weeks=week)


def last_complete_week(run_date: date) -> int:
    """Return the index of the last week that ended before ``run_date``."""
    return (run_date - EPOCH.date()).days // 7 - 1


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
