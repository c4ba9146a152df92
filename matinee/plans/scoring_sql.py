"""DuckDB reference SQL for the scoring queries. Ranking is brute force, so it only suits test-sized data."""

from matinee.plans.common_sql import array_join
from matinee.plans.features_sql import (
    MOVIE_FEATURE_LISTS,
    USER_PROFILES,
    content_score_columns,
)
from matinee.plans.inputs import CHALLENGER_VERSION, HYBRID_VERSION, SVD_VERSION

_RATED_PAIRS = "SELECT DISTINCT user_id, movie_id FROM rating_events"
_RELEVANT_PAIRS = f"{_RATED_PAIRS} WHERE rating >= 3.5"
_COLLABORATIVE_SCORE = (
    "global_mean + u.bias + m.bias + list_dot_product(u.factors, m.factors)"
)


def _select_model_users(version: str) -> str:
    return f"FROM model_users WHERE model_version = '{version}'"


def _select_predictions(pairs_sql: str, version: str, content_weight: float) -> str:
    matching_genres_expr = array_join(
        "list_sort(list_intersect(genres, list_transform(favourites, lambda liked: liked.genre)))",
        "|",
    )
    return f"""
        SELECT pair.*, {content_score_columns()}, {matching_genres_expr} AS matching_genres,
               {_COLLABORATIVE_SCORE} + {content_weight} * content_score AS total, total IS NOT NULL AS known,
               CASE WHEN NOT isnan(total) THEN least(greatest(total, 1), 5) ELSE global_mean END AS predicted
        FROM (SELECT '{version}' AS model_version, * FROM ({pairs_sql})) pair JOIN model_cards USING (model_version)
        LEFT JOIN model_users u USING (model_version, user_id) LEFT JOIN model_movies m USING (model_version, movie_id)
        LEFT JOIN ({USER_PROFILES}) USING (user_id) LEFT JOIN ({MOVIE_FEATURE_LISTS}) USING (movie_id)"""


SVD_PREDICTIONS = f"SELECT user_id, movie_id, known, predicted FROM ({_select_predictions(_RATED_PAIRS, SVD_VERSION, 0)})"

HYBRID_PREDICTIONS = " UNION ALL ".join(
    f"SELECT model_version, user_id, movie_id, known, predicted FROM ({_select_predictions(_RATED_PAIRS, version, 0.25)})"
    for version in (HYBRID_VERSION, CHALLENGER_VERSION)
)


def _top_n_per_user(scores_sql: str, n: int) -> str:
    return f"""
        SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS rank,
               movie_id, score
        FROM ({scores_sql}) QUALIFY rank <= {n}"""


SVD_RECOMMENDATIONS = _top_n_per_user(
    f"""SELECT user_id, movie_id, {_COLLABORATIVE_SCORE} AS total, if(isnan(total), global_mean, total) AS score
        FROM ({_select_model_users(SVD_VERSION)}) u
        JOIN model_movies m USING (model_version) JOIN model_cards USING (model_version)""",
    20,
)


def _known_user_recommendations(version: str, n: int) -> str:
    scores_sql = f"""
        SELECT user_id, movie_id, {content_score_columns("coalesce(quality_pref, 5)", "coalesce(popularity_pref, 1)")},
               {_COLLABORATIVE_SCORE} + 0.25 * content_score AS base,
               if(isnan(base), global_mean, base) - 0.2 * ln(1 + greatest(popularity, 0)) AS score
        FROM (FROM ({_select_model_users(version)}) LEFT JOIN ({USER_PROFILES}) USING (user_id)) u
        JOIN (FROM model_movies JOIN ({MOVIE_FEATURE_LISTS}) USING (movie_id)) m USING (model_version)
        JOIN model_cards USING (model_version)"""
    return _top_n_per_user(
        f"FROM ({scores_sql}) ANTI JOIN interactions USING (user_id, movie_id)", n
    )


def _cold_start_recommendations(users_sql: str, version: str, n: int) -> str:
    scores_sql = f"""
        SELECT user_id, movie_id, popularity AS score
        FROM (SELECT DISTINCT user_id, '{version}' AS model_version FROM ({users_sql}))
        ANTI JOIN model_users USING (model_version, user_id)
        JOIN model_movies USING (model_version) JOIN ({MOVIE_FEATURE_LISTS}) USING (movie_id)"""
    return _top_n_per_user(scores_sql, n)


def hybrid_recommendations_with_fallback(users_sql: str, version: str, n: int) -> str:
    """Build SQL that ranks movies for all known users, with a cold-start fallback for unknown users in ``users_sql``."""
    return f"({_known_user_recommendations(version, n)}) UNION ALL ({_cold_start_recommendations(users_sql, version, n)})"


HYBRID_RECOMMENDATIONS = _known_user_recommendations(HYBRID_VERSION, 20)

POPULAR_RECOMMENDATIONS = f"SELECT * RENAME (score AS popularity) FROM ({_cold_start_recommendations('FROM request_events', HYBRID_VERSION, 20)})"

EXPLANATIONS = f"""
SELECT user_id, rank, movie_id, predicted, matching_genres FROM ({_select_predictions(HYBRID_RECOMMENDATIONS, HYBRID_VERSION, 0.25)})
"""


def _count_hits(relevant_sql: str, recommendations_sql: str) -> str:
    return f"""
        SELECT user_id, count(*) AS n_relevant, count(*) FILTER (rank <= 5) AS hits_at_5,
               count(*) FILTER (rank <= 10) AS hits_at_10, count(*) FILTER (rank <= 20) AS hits_at_20
        FROM ({relevant_sql}) LEFT JOIN ({recommendations_sql}) USING (user_id, movie_id) GROUP BY user_id"""


SVD_HITS = _count_hits(
    f"FROM ({_RELEVANT_PAIRS}) SEMI JOIN ({_select_model_users(SVD_VERSION)}) USING (user_id)",
    SVD_RECOMMENDATIONS,
)


def _hybrid_evaluation(version: str) -> str:
    metrics_at_k_sql = " UNION ALL ".join(
        f"""SELECT {k} AS k, count(*) AS users, coalesce(avg(hits_at_{k} / {k}), 0) AS precision_at_k,
                   coalesce(avg(hits_at_{k} / n_relevant), 0) AS recall_at_k FROM hits"""
        for k in (5, 10, 20)
    )
    return f"""(
        WITH hits AS MATERIALIZED ({_count_hits(_RELEVANT_PAIRS, hybrid_recommendations_with_fallback(_RELEVANT_PAIRS, version, 20))}),
             tested AS MATERIALIZED ({_select_predictions("FROM rating_events WHERE rating IS NOT NULL", version, 0.25)})
        SELECT '{version}' AS model_version, k, (SELECT count(*) FROM tested) AS n_test,
               (SELECT sqrt(avg((predicted - rating) ** 2)) FROM tested) AS rmse, * EXCLUDE (k)
        FROM ({metrics_at_k_sql}))"""


HYBRID_EVALUATION = " UNION ALL ".join(
    map(_hybrid_evaluation, (HYBRID_VERSION, CHALLENGER_VERSION))
)
