"""DuckDB reference SQL for the feature queries."""

from matinee.plans.common_sql import (
    ROWS_WITH_IDS,
    RATED_ROWS,
    finite_or_null,
    parse_genres,
    array_join,
    rank_by_popularity,
)

CLEANED_INTERACTIONS = f"""
SELECT user_id, movie_id, row_no, ts, trunc(coalesce({finite_or_null("watch_minutes")}, 0))::BIGINT AS watch_minutes,
       trunc(least(greatest(coalesce({finite_or_null("rating")}, 1), 1), 5))::INT AS rating
FROM ({ROWS_WITH_IDS})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS FIRST, row_no DESC) = 1
"""

DERIVED_RATINGS = f"""
WITH both_ways AS (
    SELECT row_no, user_id, movie_id, {finite_or_null("rating")} AS stars, {finite_or_null("watch_minutes")} AS minutes,
           if({finite_or_null("runtime")} > 0, 'runtime', 'minutes') AS implicit_rule,
           CASE WHEN (minutes > 0) IS NOT TRUE THEN NULL
                WHEN implicit_rule = 'minutes' THEN
                    CASE WHEN minutes <= 10 THEN 2 WHEN minutes <= 30 THEN 3 WHEN minutes <= 60 THEN 4 ELSE 5 END
                WHEN minutes / runtime < 0.15 THEN 1 WHEN minutes / runtime < 0.35 THEN 2
                WHEN minutes / runtime < 0.60 THEN 3 WHEN minutes / runtime < 0.85 THEN 4 ELSE 5 END AS implicit
    FROM ({ROWS_WITH_IDS})
), pairs AS (
    SELECT * FROM (
        SELECT *, 'explicit_only' AS strategy, stars AS rating, 'explicit' AS rule FROM both_ways
        UNION ALL SELECT *, 'implicit_only', implicit, implicit_rule FROM both_ways
        UNION ALL
        SELECT *, 'hybrid', coalesce(stars, implicit), if(stars IS NULL, implicit_rule, 'explicit') FROM both_ways)
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_no = max(row_no) OVER (PARTITION BY strategy, user_id, movie_id)
)
SELECT strategy, user_id, movie_id, rating, rule FROM pairs
QUALIFY count(*) OVER (PARTITION BY strategy, user_id) >= 3 AND count(*) OVER (PARTITION BY strategy, movie_id) >= 3
"""


def split_by_time(source_sql: str) -> str:
    """Build SQL for a temporal 80/20 train/test split, adding ``place`` (1-based), ``n_train`` and ``split``."""
    return f"""
        SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, row_no) AS place, count(*) OVER () * 4 // 5 AS n_train,
               if(place <= n_train, 'train', 'test') AS split
        FROM ({source_sql})"""


TEMPORAL_SPLIT = f"""
WITH labelled AS ({split_by_time("FROM interactions")})
SELECT row_no, split,
       (split = 'test' AND isfinite(rating) AND rating BETWEEN 1 AND 5
        AND user_id IN (SELECT user_id FROM labelled WHERE split = 'train')
        AND movie_id IN (SELECT movie_id FROM labelled WHERE split = 'train')) IS TRUE AS scorable
FROM labelled
"""

RATING_BIASES = f"""
WITH rated AS ({RATED_ROWS})
SELECT entity_type, entity_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM rated) AS bias
FROM (SELECT 'user' AS entity_type, user_id AS entity_id, rating FROM rated
      UNION ALL SELECT 'movie', movie_id, rating FROM rated UNION ALL SELECT 'global', '', rating FROM rated)
GROUP BY entity_type, entity_id
"""

BIAS_RESIDUALS = f"""
SELECT user_id, movie_id, count(*) AS n_ratings, sum(rating) AS rating_sum, sum(unexplained) AS residual
FROM (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) - avg(rating) OVER (PARTITION BY movie_id)
                + avg(rating) OVER () AS unexplained
      FROM ({RATED_ROWS}))
GROUP BY user_id, movie_id
"""

POPULAR_MOVIES = rank_by_popularity(RATED_ROWS, 50)

SEQUENTIALLY_FILTERED_RATINGS = f"""
SELECT row_no, user_id, movie_id, rating FROM (FROM ({RATED_ROWS}) QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
QUALIFY count(*) OVER (PARTITION BY movie_id) >= 3
"""

JOINTLY_FILTERED_RATINGS = f"""
SELECT row_no, user_id, movie_id, rating FROM ({RATED_ROWS})
QUALIFY count(*) OVER (PARTITION BY user_id) >= 3 AND count(*) OVER (PARTITION BY movie_id) >= 3
"""

SORTED_INDEX = f"""
SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY entity_id) - 1 AS idx
FROM (SELECT 'user' AS entity_type, user_id AS entity_id FROM ({RATED_ROWS}) UNION SELECT 'movie', movie_id FROM ({RATED_ROWS}))
"""

RATING_MATRIX = f"""
WITH surviving AS ({SEQUENTIALLY_FILTERED_RATINGS}), users AS (
    SELECT user_id, row_number() OVER (ORDER BY min(row_no)) - 1 AS user_idx, avg(rating) AS user_mean
    FROM surviving GROUP BY user_id
), movies AS (
    SELECT movie_id, row_number() OVER (ORDER BY min(row_no)) - 1 AS movie_idx, avg(rating) AS movie_mean
    FROM surviving GROUP BY movie_id
), cells AS (
    SELECT user_id, movie_id, sum(rating) AS cell_value, (SELECT avg(rating) FROM surviving) AS global_mean
    FROM surviving GROUP BY user_id, movie_id
)
SELECT user_id, movie_id, user_idx, movie_idx, cell_value, global_mean,
       user_mean - global_mean AS user_bias, movie_mean - global_mean AS movie_bias
FROM cells JOIN users USING (user_id) JOIN movies USING (movie_id)
"""

USER_HISTORIES = f"""
SELECT user_id, count(*) AS n_seen, string_agg(movie_id, ',' ORDER BY movie_id) AS seen_movies,
       count(rating) AS n_rated, avg(rating) AS mean_rating
FROM (SELECT DISTINCT user_id, movie_id FROM ({ROWS_WITH_IDS}))
LEFT JOIN (SELECT user_id, movie_id, arg_max(rating, row_no) AS rating FROM ({RATED_ROWS}) GROUP BY ALL)
USING (user_id, movie_id)
GROUP BY user_id
"""

MOVIE_FEATURE_LISTS = f"""
SELECT movie_id, {parse_genres("genres")} AS genres, coalesce({finite_or_null("popularity")}, 0) AS popularity,
       coalesce({finite_or_null("vote_average")}, 0) AS vote_average, coalesce(vote_count, 0) AS vote_count
FROM ({ROWS_WITH_IDS}) QUALIFY row_no = min(row_no) OVER (PARTITION BY movie_id)
"""

MOVIE_FEATURES = f"SELECT * REPLACE ({array_join('genres', '|')} AS genres) FROM ({MOVIE_FEATURE_LISTS})"

GENRE_PROFILES = f"""
WITH votes AS (
    SELECT user_id, unnest({parse_genres("genres")}) AS genre, greatest(coalesce({finite_or_null("rating")}, 3), 3) AS vote
    FROM ({ROWS_WITH_IDS})
), ranked AS (
    SELECT user_id, genre, (row_number() OVER (PARTITION BY user_id ORDER BY sum(vote) DESC, genre))::INT AS rank,
           sum(vote) / sum(sum(vote)) OVER (PARTITION BY user_id) AS weight
    FROM votes GROUP BY user_id, genre
)
SELECT * FROM ranked WHERE ranked.rank <= 10
"""

TASTE_PROFILES = f"""
SELECT user_id, count(*) AS n_rows, avg(vote_average) FILTER ({finite_or_null("vote_average")} > 0) AS quality_pref,
       avg(popularity) FILTER ({finite_or_null("popularity")} > 0) AS popularity_pref
FROM ({ROWS_WITH_IDS}) GROUP BY user_id
"""

USER_PROFILES = f"""
FROM ({TASTE_PROFILES})
LEFT JOIN (SELECT user_id, list(struct_pack(genre, weight) ORDER BY genre) AS favourites
           FROM ({GENRE_PROFILES}) GROUP BY user_id) USING (user_id)
"""

GENRE_VECTORS = f"""
WITH listed AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM ({MOVIE_FEATURE_LISTS})), vocabulary AS (
    SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INT AS genre_idx, (count(*) OVER ())::INT AS n_genres
    FROM listed GROUP BY genre
)
SELECT entity_type, entity_id, genre_idx, genre, value, n_genres
FROM (SELECT 'user' AS entity_type, user_id AS entity_id, genre, weight AS value FROM ({GENRE_PROFILES})
      UNION ALL SELECT 'movie', movie_id, genre, 1 FROM listed)
JOIN vocabulary USING (genre)
"""


def _standardize(name: str) -> str:
    value_expr = f"coalesce({finite_or_null(name + '::DOUBLE')}, 0)"
    return f"coalesce(({value_expr} - avg({value_expr}) OVER ()) / nullif(stddev_pop({value_expr}) OVER (), 0), 0) AS scaled_{name}"


NEURAL_FEATURES = f"""
WITH rated AS (SELECT *, {parse_genres("genres")} AS names FROM ({RATED_ROWS})), described AS (
    SELECT *, (SELECT list(DISTINCT genre ORDER BY genre) FROM (SELECT unnest(names) AS genre FROM rated)) AS vocabulary
    FROM rated
)
SELECT row_no, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_idx, rating,
       {array_join("list_transform(vocabulary, lambda genre: list_contains(names, genre)::INT)", "")} AS genre_flags,
       {", ".join(map(_standardize, ("runtime", "vote_average", "vote_count", "popularity", "revenue", "budget")))}
FROM described
"""

_SHARED_GENRES = (
    "list_filter(favourites, lambda favourite: list_contains(genres, favourite.genre))"
)


def content_score_columns(
    quality_pref: str = "quality_pref", popularity_pref: str = "popularity_pref"
) -> str:
    """Build SQL expressions for the content score and its terms. Requires user profile and movie feature columns."""
    return f"""
        2 * coalesce(list_sum(list_transform({_SHARED_GENRES}, lambda shared: shared.weight)), 0) AS genre_term,
        CASE WHEN vote_average > 0 AND {quality_pref} IS NOT NULL
             THEN 0.5 * greatest(0, 1 - abs({quality_pref} - vote_average) / 5) ELSE 0 END AS quality_term,
        CASE WHEN popularity > 0 AND {popularity_pref} IS NOT NULL
             THEN 0.3 * greatest(0, 1 - abs(ln(1 + {popularity_pref}) - ln(1 + greatest(popularity, 0))) / 5)
             ELSE 0 END AS popularity_term,
        genre_term + quality_term + popularity_term AS content_score"""


CONTENT_SCORES = f"""
SELECT user_id, movie_id, {content_score_columns()}
FROM (SELECT DISTINCT user_id, movie_id FROM rating_events)
LEFT JOIN ({USER_PROFILES}) USING (user_id) LEFT JOIN ({MOVIE_FEATURE_LISTS}) USING (movie_id)
"""
