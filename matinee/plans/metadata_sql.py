"""DuckDB reference SQL for the metadata queries."""

from matinee.plans.common_sql import (
    parse_genres,
    array_join,
    rounded_ratio,
    strip,
    clean_string_list,
)

SUCCESSFUL_RESPONSES = (
    "SELECT * FROM api_responses WHERE http_status = 200 AND json_valid(body)"
)
CACHED_MOVIES = "SELECT cache_key AS movie_id, doc FROM metadata_cache WHERE NOT starts_with(cache_key, 'user_')"


def _json_text(field: str) -> str:
    return f"(j ->> '{field}')"


def _json_type(field: str) -> str:
    return f"json_type(j, '$.{field}')"


def _json_string(field: str) -> str:
    return f"(CASE WHEN {_json_type(field)} = 'VARCHAR' THEN {_json_text(field)} END)"


def _json_number(field: str, number_pattern: str = r"(\d+\.?\d*|\.\d+)") -> str:
    return f"""(CASE WHEN {_json_type(field)} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR regexp_full_match({strip(_json_string(field))}, '[+-]?{number_pattern}')
                     THEN {strip(_json_text(field))}::DOUBLE END)"""


def _json_integer(field: str) -> str:
    return f"trunc({_json_number(field, '[0-9]+')})"


def parse_movie_documents(documents_sql: str) -> str:
    string_elements_expr = "list_filter(json_extract(j, '$.genres[*]'), lambda element: json_type(element) = 'VARCHAR')"
    genre_array_expr = clean_string_list(
        f"list_transform({string_elements_expr}, lambda element: element ->> '$')"
    )
    genres_expr = f"CASE WHEN {_json_type('genres')} = 'ARRAY' THEN {genre_array_expr} ELSE {parse_genres(_json_string('genres'))} END"
    numeric_fields = (
        "runtime",
        "vote_average",
        "vote_count",
        "popularity",
        "revenue",
        "budget",
    )
    return f"""
        SELECT * EXCLUDE (doc, j), {_json_string("title")} AS title, {_json_string("director")} AS director,
               {array_join(genres_expr, "|")} AS genres, {_json_number("year")} AS year, {_json_number("rating")} AS movie_rating,
               {", ".join(f"{_json_number(field)} AS {field}" for field in numeric_fields)}
        FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM ({documents_sql}))"""


MOVIE_TABLE = parse_movie_documents(CACHED_MOVIES)

REFRESHED_CACHE = f"""
SELECT cache_key, doc, false AS is_new FROM metadata_cache
UNION ALL
SELECT if(entity_type = 'user', 'user_', '') || entity_id AS cache_key, arg_min(body, call_id), true
FROM ({SUCCESSFUL_RESPONSES})
WHERE entity_type IN ('movie', 'user')
  AND cache_key IN (
      SELECT movie_id FROM watch_events UNION SELECT 'user_' || user_id FROM watch_events
      EXCEPT SELECT metadata_cache.cache_key FROM metadata_cache)
GROUP BY 1
"""


def _build_checks_query(
    entity_type: str, error_rules: dict[str, str], warning_rules: dict[str, str]
) -> str:
    def concat_issue_codes(rules: dict[str, str]) -> str:
        return (
            "concat_ws(','"
            + "".join(
                f", CASE WHEN {condition} THEN '{code}' END"
                for code, condition in rules.items()
            )
            + ")"
        )

    error_rules = {
        "id": f"coalesce({_json_text('id')}, '') = ''",
        **error_rules,
        "id_mismatch": f"{_json_text('id')} <> entity_id",
    }
    return f"""
        SELECT call_id, entity_id,
               CASE WHEN json_type(j) = 'OBJECT' THEN {concat_issue_codes(error_rules)} ELSE 'no_data' END AS errors,
               CASE WHEN json_type(j) = 'OBJECT' THEN {concat_issue_codes(warning_rules)} ELSE '' END AS warnings,
               errors = '' AS is_valid, errors = '' AND warnings = '' AS is_valid_strict
        FROM (SELECT *, try_cast(body AS JSON) AS j FROM ({SUCCESSFUL_RESPONSES}) WHERE entity_type = '{entity_type}')"""


def _is_present_and_invalid(field: str, valid_condition: str) -> str:
    return f"{_json_text(field)} IS NOT NULL AND ({valid_condition}) IS NOT TRUE"


def _missing_field_checks(*fields: str) -> dict[str, str]:
    return {f"missing_{field}": f"{_json_text(field)} IS NULL" for field in fields}


MOVIE_CHECKS = _build_checks_query(
    "movie",
    {
        "title": f"coalesce({_json_text('title')}, '') = ''",
        "year": _is_present_and_invalid("year", f"{_json_integer('year')} >= 1888"),
        "rating": _is_present_and_invalid(
            "rating", f"{_json_number('rating')} BETWEEN 0 AND 10"
        ),
        "runtime": _is_present_and_invalid(
            "runtime", f"{_json_integer('runtime')} >= 1"
        ),
        "genres": _is_present_and_invalid(
            "genres", f"{_json_type('genres')} IN ('ARRAY', 'VARCHAR')"
        ),
    },
    {
        **_missing_field_checks("genres", "year", "rating", "director", "runtime"),
        "future_year": f"{_json_integer('year')} > 2027",
        "short_runtime": f"{_json_integer('runtime')} BETWEEN 1 AND 29",
        "long_runtime": f"{_json_integer('runtime')} > 600",
        "empty_genres": f"{_json_type('genres')} = 'ARRAY' AND json_array_length(j, '$.genres') = 0",
    },
)

USER_CHECKS = _build_checks_query(
    "user",
    {"age": _is_present_and_invalid("age", f"{_json_integer('age')} >= 0")},
    {
        **_missing_field_checks("age", "gender", "occupation", "zip_code"),
        "low_age": f"{_json_integer('age')} BETWEEN 0 AND 12",
        "high_age": f"{_json_integer('age')} > 120",
        "odd_gender": f"{_json_text('gender')} NOT IN ('', 'M', 'F', 'Male', 'Female', 'Other', 'Non-binary')",
        "odd_zip_code": f"length({_json_text('zip_code')}) NOT IN (5, 10)",
    },
)

_ALL_CHECKS = f"""
SELECT entity_type, is_valid, regexp_extract_all(errors, '[^,]+') AS errors,
       regexp_extract_all(warnings, '[^,]+') AS warnings
FROM (SELECT 'movie' AS entity_type, * FROM ({MOVIE_CHECKS}) UNION ALL SELECT 'user', * FROM ({USER_CHECKS}))
"""

COMMON_ISSUES = f"""
WITH checks AS ({_ALL_CHECKS})
SELECT severity, (row_number() OVER (PARTITION BY severity ORDER BY count(*) DESC, issue))::INT AS rank,
       issue, count(*) AS occurrences
FROM (SELECT 'error' AS severity, unnest(errors) AS issue FROM checks
      UNION ALL SELECT 'warning', unnest(warnings) FROM checks)
GROUP BY severity, issue QUALIFY rank <= 3
"""

QUALITY_SUMMARY = f"""
SELECT count(*) AS total_checks, count(*) FILTER (entity_type = 'movie') AS movies_checked,
       count(*) FILTER (entity_type = 'user') AS users_checked, count(*) FILTER (is_valid) AS valid,
       count(*) FILTER (NOT is_valid) AS invalid, {rounded_ratio("100 * valid", "total_checks", 1)} AS validity_percent,
       coalesce(sum(len(errors)), 0)::BIGINT AS total_errors, coalesce(sum(len(warnings)), 0)::BIGINT AS total_warnings
FROM ({_ALL_CHECKS})
"""
