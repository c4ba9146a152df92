"""DuckDB reference SQL for the silver and gold queries."""

from matinee.plans.bronze_sql import RATING_EVENTS, WATCH_EVENTS
from matinee.plans.common_sql import rank_by_popularity
from matinee.plans.metadata_sql import (
    CACHED_MOVIES,
    SUCCESSFUL_RESPONSES,
    MOVIE_TABLE,
    parse_movie_documents,
)


def build_silver_query(watches_sql: str, ratings_sql: str) -> str:
    return f"""
        WITH given AS ({ratings_sql}), watched AS (
            SELECT user_id, movie_id, count(minute) AS watch_minutes, max(ts) AS timestamp FROM ({watches_sql}) GROUP BY ALL
        ), latest AS (
            SELECT * FROM given
            QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC NULLS LAST) = 1
        ), of_active_users AS (
            SELECT watched.*,
                   CASE WHEN EXISTS (FROM given) THEN least(greatest(coalesce(rating, 1), 1), 5)
                        WHEN watch_minutes = 0 THEN 1 WHEN watch_minutes <= 20 THEN 2
                        WHEN watch_minutes <= 45 THEN 3 WHEN watch_minutes <= 90 THEN 4 ELSE 5 END AS rating
            FROM watched LEFT JOIN latest USING (user_id, movie_id)
            QUALIFY count(*) OVER (PARTITION BY user_id) >= 2
        )
        SELECT * FROM of_active_users QUALIFY count(*) OVER (PARTITION BY movie_id) >= 2"""


SILVER = build_silver_query("FROM watch_events", "FROM rating_events")
SILVER_BY_WATCH_TIME = build_silver_query(
    "FROM watch_events", "FROM rating_events WHERE false"
)
_SILVER_FROM_TOPIC = build_silver_query(WATCH_EVENTS, RATING_EVENTS)

SILVER_QUALITY = f"""
SELECT initial_rows, final_rows, initial_rows - final_rows AS rows_removed,
       if(initial_rows = 0, 0, final_rows / initial_rows) AS retention_rate, users, movies,
       if(final_rows = 0, 0, 1 - final_rows / (users * movies)) AS sparsity, avg_rating, COLUMNS('^rating_')
FROM (
    SELECT (SELECT count(DISTINCT (user_id, movie_id)) FROM watch_events) AS initial_rows, count(*) AS final_rows,
           count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
           {", ".join(f"count(*) FILTER (rating = {rating}) AS rating_{rating}" for rating in range(1, 6))}
    FROM ({SILVER}))
"""

GOLD = f"""
SELECT silver.*, movie.movie_id IS NOT NULL AS has_metadata, movie.* EXCLUDE (movie_id)
FROM ({SILVER}) silver LEFT JOIN ({MOVIE_TABLE}) movie ON silver.movie_id = movie.movie_id
"""

_CACHED_OR_FETCHED_MOVIES = f"""
SELECT *, 'cache' AS metadata_source FROM ({CACHED_MOVIES})
UNION ALL
SELECT entity_id, arg_min(body, call_id), 'service' FROM ({SUCCESSFUL_RESPONSES})
WHERE entity_type = 'movie' AND entity_id NOT IN (SELECT movie_id FROM ({CACHED_MOVIES})) GROUP BY entity_id
"""

GOLD_FROM_TOPIC = f"""
SELECT silver.*, coalesce(metadata_source, 'none') AS metadata_source, title, genres, runtime, vote_average, popularity
FROM ({_SILVER_FROM_TOPIC}) silver LEFT JOIN ({parse_movie_documents(_CACHED_OR_FETCHED_MOVIES)}) USING (movie_id)
"""

POPULAR_MOVIES_FROM_TOPIC = rank_by_popularity(_SILVER_FROM_TOPIC, 20)
