"""DuckDB SQL equivalents of the watch-through queries."""

from matinee.plans.common_sql import split_on_commas

VALID_TIMESTAMP_CONDITION = (
    "BETWEEN TIMESTAMPTZ '1970-01-01 00:00:00Z' AND TIMESTAMPTZ '2100-01-01 00:00:00Z'"
)
_WEEK_SECONDS = 7 * 86_400
RATE_COLUMNS = """count(*) AS impressions, count(*) FILTER (watched_through) AS watched_through,
                  100 * count(*) FILTER (watched_through) / count(*) AS rate_percent"""

IMPRESSIONS = f"""
SELECT user_id, ts AS recommended_at, generate_subscripts(items, 1)::INT AS position, unnest(items) AS movie_id
FROM (SELECT *, {split_on_commas("result_raw")} AS items FROM request_events)
"""

WATCH_MINUTES = """
SELECT user_id, movie_id, count(minute) AS watch_minutes, min(ts) AS first_ts, max(ts) AS last_ts,
       count(minute) >= 20 AS qualified
FROM watch_events GROUP BY user_id, movie_id
"""

LABELLED_IMPRESSIONS = f"""
SELECT shown.*, minutes_watched, first_watch_ts,
       (epoch_us(first_watch_ts) - epoch_us(recommended_at)) / 1e6 AS delay_seconds,
       (delay_seconds BETWEEN 0 AND {_WEEK_SECONDS}) IS TRUE AS watched_through
FROM ({IMPRESSIONS}) shown
LEFT JOIN (SELECT user_id, movie_id, count(minute) AS minutes_watched, min(ts) AS first_watch_ts
           FROM watch_events WHERE ts {VALID_TIMESTAMP_CONDITION} GROUP BY ALL HAVING minutes_watched >= 20) USING (user_id, movie_id)
WHERE recommended_at {VALID_TIMESTAMP_CONDITION}
"""

OVERALL_SUMMARY = f"""
SELECT {RATE_COLUMNS}, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(*) / users AS impressions_per_user, avg(minutes_watched) FILTER (labelled.watched_through) AS avg_minutes,
       median(delay_seconds) FILTER (labelled.watched_through) AS median_delay_seconds,
       (SELECT count(*) FROM (SELECT ts FROM watch_events UNION ALL SELECT ts FROM request_events)
        WHERE ts NOT {VALID_TIMESTAMP_CONDITION}) AS rows_dropped
FROM ({LABELLED_IMPRESSIONS}) labelled
"""


def _week_start(ts: str) -> str:
    return f"(date_trunc('week', timezone('UTC', {ts})::DATE - 3)::DATE + 3)"


WEEKLY_RATES = f"""
WITH repeated AS (
    SELECT *, {_week_start("recommended_at")} + unnest([0, 7]) AS week_start FROM ({IMPRESSIONS})
), watched AS (
    SELECT user_id, movie_id, {_week_start("ts")} AS week_start, min(ts) AS first_ts
    FROM watch_events GROUP BY ALL HAVING count(minute) >= 20
)
SELECT week_start, {RATE_COLUMNS}
FROM (SELECT week_start,
             (epoch_us(first_ts) - epoch_us(recommended_at)) / 1e6 BETWEEN 0 AND {_WEEK_SECONDS} AS watched_through
      FROM repeated LEFT JOIN watched USING (user_id, movie_id, week_start))
WHERE week_start >= DATE '1970-01-01' AND week_start + 6 < DATE '2025-04-11' GROUP BY week_start
"""

LAST_WEEK_RATE = f"SELECT * FROM ({WEEKLY_RATES}) WHERE week_start = DATE '2025-04-03'"
