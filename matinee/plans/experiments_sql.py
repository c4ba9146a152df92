"""DuckDB reference SQL for the experiment queries, except those that need a normal or t-distribution p-value."""

from matinee.plans.common_sql import arm_for_user, select_log_records, rounded_ratio

_COMMON_FIELDS = {"timestamp": "TIMESTAMP", "user_id": "TEXT", "model": "TEXT"}

REQUESTS = select_log_records(
    "ab",
    **_COMMON_FIELDS,
    success="BOOLEAN",
    n_requested="INT",
    n_returned="INT",
    response_time_ms="DOUBLE",
)

SERVED_ITEMS = f"""
SELECT line_id, generate_subscripts(movies, 1)::INT AS position, timezone('UTC', "timestamp") AS ts, user_id, model,
       unnest(movies) AS movie_id, n_requested, n_returned, response_time_ms
FROM (SELECT *, record ->> '$.recommendations[*]' AS movies FROM ({REQUESTS}) WHERE success)
"""


def _select_responses(
    log_name: str, event_type: str, rating_field: str = "rating_value"
) -> str:
    text_fields = dict.fromkeys(
        ("event_type", "movie_id", "interaction_type", "session_id"), "TEXT"
    )
    records_sql = select_log_records(
        log_name,
        **_COMMON_FIELDS,
        **text_fields,
        position="INT",
        watch_duration_minutes="DOUBLE",
    )
    return f"""
        SELECT line_id, event_type, timezone('UTC', "timestamp") AS ts, user_id, movie_id, model, interaction_type,
               session_id, position, watch_duration_minutes, (record ->> '{rating_field}')::DOUBLE AS rating
        FROM ({records_sql}) WHERE event_type = '{event_type}'"""


_INTERACTIONS = _select_responses("interaction", "interaction")
_IMPRESSIONS = _select_responses("impression", "recommendation")
_WATCHES = _select_responses("watch", "watch")

RESPONSE_EVENTS = " UNION ALL ".join(
    [
        _INTERACTIONS,
        _IMPRESSIONS,
        _WATCHES,
        _select_responses("ab", "feedback", "rating"),
    ]
)

_SCOPES = "(VALUES ('A'), ('B'), ('all')) scopes(model)"


def _union_scopes(source_sql: str) -> str:
    return f"FROM ({source_sql}) WHERE model IN ('A', 'B') UNION ALL SELECT * REPLACE ('all' AS model) FROM ({source_sql})"


LIST_SCORES = f"""
WITH responses AS (
    SELECT model, user_id, movie_id, bool_or(interaction_type = 'click') AS clicked,
           max(CASE interaction_type WHEN 'watch' THEN 1 WHEN 'click' THEN 0.5 ELSE 0.3 END) AS best_gain
    FROM ({_union_scopes(_INTERACTIONS)}) GROUP BY ALL
), items AS (
    SELECT *, if(position <= 10, best_gain, NULL) AS gain,
           row_number() OVER (PARTITION BY model, line_id ORDER BY gain DESC NULLS LAST) AS ideal_position
    FROM ({_union_scopes(SERVED_ITEMS)}) LEFT JOIN responses USING (model, user_id, movie_id)
)
SELECT model, line_id, count(*) AS shown, count(*) FILTER (clicked) AS clicks, count(gain) AS hits,
       coalesce(sum(gain / log2(position + 1)) / sum(gain / log2(ideal_position + 1)), 0) AS ndcg
FROM items GROUP BY model, line_id
"""
_LISTS_BY_SCOPE = (
    f"FROM {_SCOPES} LEFT JOIN ({LIST_SCORES}) USING (model) GROUP BY model"
)


def _ratio_or_zero(numerator: str, denominator: str, digits: int) -> str:
    return f"coalesce({rounded_ratio(numerator, denominator, digits)}, 0)"


CLICK_THROUGH = f"""
SELECT model, coalesce(sum(shown), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicked,
       {_ratio_or_zero("100 * clicked", "impressions", 2)} AS ctr_percent
{_LISTS_BY_SCOPE}
"""

ONLINE_PRECISION = f"""
SELECT model, count(line_id) AS lists, {_ratio_or_zero("sum(hits)", "10 * lists", 4)} AS avg_precision,
       {_ratio_or_zero("stddev_pop(hits)", "10", 4)} AS std_precision
{_LISTS_BY_SCOPE}
"""

ONLINE_NDCG = f"""
SELECT model, count(line_id) AS lists, {_ratio_or_zero("sum(ndcg)", "lists", 4)} AS avg_ndcg,
       {_ratio_or_zero("stddev_pop(ndcg)", "1", 4)} AS std_ndcg
{_LISTS_BY_SCOPE}
"""

ARM_ASSIGNMENTS = f"""
SELECT user_id, count(*) AS requests, {arm_for_user("user_id")} AS model FROM request_events GROUP BY user_id
"""

LONGEST_WATCHES = f"""
SELECT user_id, movie_id, ts AS watched_at, watch_duration_minutes AS minutes FROM ({_WATCHES})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND minutes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY minutes DESC, line_id) = 1
"""

ARM_WATCH_THROUGH = f"""
SELECT model, count(ts) AS impressions, count(minutes) AS watched,
       count(*) FILTER (epoch_us(watched_at) - epoch_us(ts) <= 7 * 86400e6) AS watched_in_window,
       {_ratio_or_zero("100 * watched", "impressions", 2)} AS watch_rate_percent,
       {_ratio_or_zero("100 * watched_in_window", "impressions", 2)} AS wtr_percent,
       {_ratio_or_zero("sum(minutes::DECIMAL(24, 6)) * 1000", "1000 * watched", 2)} AS avg_watch_minutes
FROM {_SCOPES}
LEFT JOIN (FROM ({_union_scopes(_IMPRESSIONS)}) WHERE ts IS NOT NULL) USING (model)
LEFT JOIN (FROM ({LONGEST_WATCHES}) WHERE minutes >= 20) USING (user_id, movie_id)
GROUP BY model
"""

WATCH_THROUGH_COMPARISON = f"""
SELECT impressions_a, impressions_b, a::DOUBLE AS wtr_percent_a, b::DOUBLE AS wtr_percent_b,
       (b - a)::DOUBLE AS difference, {_ratio_or_zero("10000 * (b - a)", "100 * a", 2)} AS lift_percent,
       CASE WHEN b > a THEN 'B' WHEN b < a THEN 'A' ELSE 'tie' END AS better_model, abs(b - a) > 2 AS meaningful
FROM (SELECT max(impressions) FILTER (model = 'A') AS impressions_a,
             max(impressions) FILTER (model = 'B') AS impressions_b,
             (max(wtr_percent) FILTER (model = 'A'))::DECIMAL(12, 2) AS a,
             (max(wtr_percent) FILTER (model = 'B'))::DECIMAL(12, 2) AS b
      FROM ({ARM_WATCH_THROUGH}))
"""

ARM_REQUEST_STATS = f"""
SELECT model, count(success) AS total_requests, count(*) FILTER (success) AS successful_requests,
       count(*) FILTER (NOT success) AS failed_requests,
       {_ratio_or_zero("100 * successful_requests", "total_requests", 2)} AS success_percent,
       {_ratio_or_zero("sum(latency) * 1000", "1000 * count(latency)", 2)} AS avg_response_ms,
       {_ratio_or_zero("sum(items)", "count(items)", 2)} AS avg_items
FROM (VALUES ('A'), ('B')) arms(model)
LEFT JOIN (SELECT *, if(success, response_time_ms, NULL)::DECIMAL(24, 6) AS latency,
                  if(success, n_returned, NULL) AS items
           FROM ({REQUESTS})) USING (model)
GROUP BY model
"""

ASSIGNMENT_AUDIT = f"""
SELECT count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (model = 'A') AS users_a,
       count(DISTINCT user_id) FILTER (model = 'B') AS users_b, count(*) FILTER (model = 'A') AS requests_a,
       count(*) FILTER (model = 'B') AS requests_b, count(DISTINCT user_id) FILTER (arms > 1) AS inconsistent_users,
       inconsistent_users = 0 AS passed
FROM (SELECT *, count(DISTINCT model) OVER (PARTITION BY user_id) AS arms
      FROM ({REQUESTS}) WHERE success AND user_id IS NOT NULL AND model IS NOT NULL)
"""
