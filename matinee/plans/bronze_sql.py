"""DuckDB reference SQL for the bronze queries."""

from matinee.plans.common_sql import SPACE, strip

_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):\d\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?(Z|[+-]\d\d:\d\d)?$"
_WATCH_PATTERN = r"GET /data/m/([^/]+)/(\d+)\.mpg"
_RATING_PATTERN = r"GET /rate/([^=]+)=([1-5])"

_VALIDATED_LINES = f"""
WITH split AS (
    SELECT *, regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*)$', ['time', 'user', 'payload']) AS part,
           line LIKE '%,%,%' AS has_fields
    FROM log_lines
), stripped AS (
    SELECT *, {strip("part.user")} AS user_id, {strip("part.payload")} AS payload,
           regexp_extract({strip("part.time")}, '{_TIMESTAMP_PATTERN}', ['day', 'clock', 'seconds', 'fraction', 'zone']) AS t
    FROM split
)
SELECT msg_offset, received_at, user_id, payload,
       try_cast(concat(t.day, ' ', t.clock, coalesce(nullif(t.seconds, ''), ':00'), t.fraction,
                       coalesce(nullif(t.zone, ''), 'Z')) AS TIMESTAMPTZ) AS ts,
       CASE WHEN regexp_matches(payload, '{_WATCH_PATTERN}') THEN 'watch'
            WHEN regexp_matches(payload, '{_RATING_PATTERN}') THEN 'rating'
            WHEN regexp_matches(payload, 'status|result:|recommendation request') THEN 'request' END AS event_type,
       CASE WHEN has_fields IS NOT TRUE THEN 'fields' WHEN user_id = '' THEN 'user'
            WHEN ts IS NULL THEN 'time' WHEN event_type IS NULL THEN 'payload' END AS reject_reason
FROM stripped
"""

CLASSIFIED_LINES = f"""
SELECT msg_offset, if(reject_reason IS NULL, event_type, NULL) AS event_type, if(reject_reason IS NULL, ts, NULL) AS ts,
       if(reject_reason IS NULL, user_id, NULL) AS user_id, reject_reason
FROM ({_VALIDATED_LINES})
"""


def _events(event_type: str, select_list: str) -> str:
    return f"""
        SELECT msg_offset, ts, user_id, {select_list}
        FROM ({_VALIDATED_LINES}) WHERE reject_reason IS NULL AND event_type = '{event_type}'"""


def _extract_group(pattern: str, group_index: int = 1) -> str:
    return f"regexp_extract(payload, '{pattern}', {group_index})"


_RESULT = strip(_extract_group("(?s)result:(.*)"))
_RESULT_WITHOUT_LATENCY = strip(
    f"regexp_replace({_RESULT}, ',{SPACE}+[0-9]+{SPACE}+ms$', '')"
)

WATCH_EVENTS = _events(
    "watch",
    f"{strip(_extract_group(_WATCH_PATTERN))} AS movie_id, try_cast({_extract_group(_WATCH_PATTERN, 2)} AS INT) AS minute",
)
RATING_EVENTS = _events(
    "rating",
    f"{strip(_extract_group(_RATING_PATTERN))} AS movie_id, {_extract_group(_RATING_PATTERN, 2)}::INT AS rating",
)
REQUEST_EVENTS = _events(
    "request",
    f"""nullif({_extract_group(f"status{SPACE}+([0-9]+)")}, '') AS status,
        nullif({_extract_group(f"([0-9]+){SPACE}+ms")}, '') AS response_ms, {_RESULT_WITHOUT_LATENCY} AS result_raw""",
)

ALL_EVENTS = f"""
SELECT msg_offset, event_type, * EXCLUDE (msg_offset, event_type) FROM (
    SELECT 'watch' AS event_type, * FROM ({WATCH_EVENTS})
    UNION ALL BY NAME SELECT 'rating' AS event_type, * FROM ({RATING_EVENTS})
    UNION ALL BY NAME SELECT 'request' AS event_type, * FROM ({REQUEST_EVENTS}))
"""

EARLIEST_EVENTS = f"SELECT * FROM ({ALL_EVENTS}) ORDER BY msg_offset LIMIT 10000"

EVENTS_IN_RANGE = """
SELECT * FROM (
    SELECT 'watch' AS event_type, ts, user_id, movie_id, minute FROM watch_events
    UNION ALL BY NAME SELECT 'rating' AS event_type, ts, user_id, movie_id, rating FROM rating_events
    UNION ALL BY NAME SELECT 'request' AS event_type, ts, user_id, status, response_ms, result_raw FROM request_events)
WHERE ts BETWEEN TIMESTAMPTZ '2025-03-27 00:00:00Z' AND TIMESTAMPTZ '2025-04-09 23:59:59Z'
"""
