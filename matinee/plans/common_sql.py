"""Shared SQL fragments and helpers for the DuckDB reference queries."""

SPACE = r"[\t-\r\x{85}\p{Z}]"

ROWS_WITH_IDS = (
    "SELECT * FROM interactions WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
)
RATED_ROWS = (
    f"SELECT * FROM ({ROWS_WITH_IDS}) WHERE isfinite(rating) AND rating BETWEEN 1 AND 5"
)


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def clean_string_list(list_expr: str) -> str:
    return f"list_filter(list_transform({list_expr}, lambda raw: {strip('raw')}), lambda item: item <> '')"


def split_on_commas(expr: str) -> str:
    return clean_string_list(f"string_split({expr}, ',')")


def parse_genres(expr: str) -> str:
    return split_on_commas(
        f"""regexp_replace(trim(coalesce({expr}, ''), '[]'), '[''"]', '', 'g')"""
    )


def array_join(list_expr: str, separator: str) -> str:
    return f"coalesce(array_to_string({list_expr}, '{separator}'), '')"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for a ratio with half-even rounding. The ratio is null when the denominator is 0."""
    return f"(round_even(({numerator}) * {10**digits}::DOUBLE / nullif({denominator}, 0), 0) / {10**digits})"


def arm_for_user(user_id: str) -> str:
    return f"(CASE WHEN ('0x' || right(md5({user_id}), 1))::INT % 2 = 0 THEN 'A' ELSE 'B' END)"


def select_log_records(log_name: str, **field_types: str) -> str:
    """Return SQL that selects the JSON objects in a log and casts each given field to its type."""
    columns = "".join(
        f", (record ->> '{name}')::{sql_type} AS \"{name}\""
        for name, sql_type in field_types.items()
    )
    return f"""
        SELECT line_id, log_file, record {columns}
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS record FROM service_logs)
        WHERE log_name = '{log_name}' AND json_type(record) = 'OBJECT'"""


def rank_by_popularity(ratings_sql: str, n: int) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY score DESC, movie_id))::INT AS rank, * REPLACE (score::DOUBLE AS score)
        FROM (
            SELECT movie_id, count(*) AS rating_count, {rounded_ratio("sum(rating)", "count(*)", 2)} AS avg_rating,
                   rating_count * avg_rating::DECIMAL(4, 2) AS score
            FROM ({ratings_sql}) GROUP BY movie_id)
        QUALIFY rank <= {n}"""
