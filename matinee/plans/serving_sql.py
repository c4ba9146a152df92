"""DuckDB reference SQL for the serving queries."""

from matinee.plans.common_sql import arm_for_user, array_join, select_log_records, strip
from matinee.plans.features_sql import POPULAR_MOVIES
from matinee.plans.inputs import CHALLENGER_VERSION, HYBRID_VERSION
from matinee.plans.scoring_sql import hybrid_recommendations_with_fallback


def _parse_positive_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(expr)}, '[+]?[0-9]+') THEN nullif(ltrim({strip(expr)}, '+0'), '') END"


_UNEXPECTED_PARAMS = "list_sort(list_distinct(list_transform(params, lambda param: nullif(param.name, 'n'))))"

VALIDATED_REQUESTS = f"""
WITH asked AS (
    SELECT *, list_filter(params, lambda param: param.name = 'n')[1] AS wish FROM serve_requests
), checked AS (
    SELECT request_no, {_parse_positive_integer("raw_user_id")} AS id, {array_join(_UNEXPECTED_PARAMS, ",")} AS others,
           CASE WHEN wish IS NULL THEN 20 ELSE try_cast({_parse_positive_integer("wish.value")} AS INT) END AS wanted,
           CASE WHEN id IS NULL THEN 'INVALID_USER_ID' WHEN (wanted <= 100) IS NOT TRUE THEN 'INVALID_PARAMETER' END
               AS error_code
    FROM asked
)
SELECT request_no, error_code IS NULL AS accepted, error_code, if(accepted, id, NULL) AS user_id,
       if(accepted, wanted, NULL) AS n, if(accepted, others, NULL) AS unexpected_params
FROM checked
"""

_ACCEPTED_REQUESTS = (
    f"FROM ({VALIDATED_REQUESTS}) JOIN serve_requests USING (request_no) WHERE accepted"
)


def _select_user_rankings(version: str) -> str:
    return f"""
        SELECT user_id, list(movie_id ORDER BY rank) AS ranking
        FROM ({hybrid_recommendations_with_fallback(_ACCEPTED_REQUESTS, version, 100)}) GROUP BY user_id"""


RESPONSES = f"""
SELECT request_no, if(accepted, 200, 400) AS http_status, error_code, user_id,
       if(accepted, {array_join("movies", ",")}, NULL) AS recommendations,
       if(accepted, len(movies), NULL)::INT AS n_returned
FROM (SELECT *, coalesce(ranking, (SELECT list(movie_id ORDER BY rank) FROM ({POPULAR_MOVIES})), [])[:n] AS movies
      FROM ({VALIDATED_REQUESTS}) LEFT JOIN ({_select_user_rankings(HYBRID_VERSION)}) USING (user_id))
"""

EXPERIMENT_RESPONSES = f"""
SELECT request_no, ts, user_id, model, n AS n_requested, coalesce(len(ranking[:n]), 0)::INT AS n_returned,
       {array_join("ranking[:least(n, 10)]", ",")} AS recommendations
FROM (SELECT *, {arm_for_user("user_id")} AS model FROM ({_ACCEPTED_REQUESTS}))
LEFT JOIN (SELECT 'A' AS model, * FROM ({_select_user_rankings(HYBRID_VERSION)})
           UNION ALL SELECT 'B', * FROM ({_select_user_rankings(CHALLENGER_VERSION)})) USING (model, user_id)
"""

_OPTIONAL_FIELDS = (
    "serving_image",
    "feature_schema_version",
    "experiment_id",
    "ab_arm",
)
_PREDICTIONS = select_log_records(
    "prediction",
    latency_ms="INT",
    **dict.fromkeys(("request_id", "ts", "model_version", *_OPTIONAL_FIELDS), "TEXT"),
)

REQUEST_TRACES = f"""
SELECT request_id, log_file, ts AS logged_ts, model_version, latency_ms, {", ".join(_OPTIONAL_FIELDS)},
       created_at IS NOT NULL AS card_found, training_commit, artifact_hash, manifest.window_start, manifest.window_end
FROM ({_PREDICTIONS}) LEFT JOIN model_cards USING (model_version)
WHERE request_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY log_file, line_id) = 1
"""

LATENCY_SUMMARY = f"""
SELECT coalesce(model_version, 'unknown') AS model_version, count(*) AS requests, avg(latency_ms) AS mean_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, if(mean_ms > 0, 1000 / mean_ms, 0) AS requests_per_second,
       count(*) FILTER (latency_ms > 600) AS slow_requests
FROM ({_PREDICTIONS}) WHERE latency_ms IS NOT NULL GROUP BY 1
"""

RECOMMENDATION_DIVERSITY = f"""
WITH lists AS (
    SELECT coalesce(model_version, 'unknown') AS model_version, record ->> '$.topk[*].item_id' AS movies
    FROM ({_PREDICTIONS})
)
SELECT model_version, count(*) AS lists, list_count(flatten(list(movies))) AS items,
       len(list_distinct(flatten(list(movies)))) AS distinct_movies,
       (SELECT count(DISTINCT movie) FROM (SELECT unnest(movies) AS movie FROM lists)) AS overall_distinct_movies
FROM lists GROUP BY model_version
"""
