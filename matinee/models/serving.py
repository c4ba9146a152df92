"""Serve recommendations for validated requests and format the responses as prediction log records.

``response_seconds`` is measured inside the task that generates the recommendations and covers the time to rank one
small batch of users. It excludes loading, task scheduling delay and work done for other models, so latencies are
comparable across experiment arms.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    md5,
    regexp_replace,
    size,
    when,
)

from matinee.functions.arms import assign_arm
from matinee.functions.times import utc_date
from matinee.models.recommenders import ModelCard, Recommender
from matinee.operators.joins import (
    HotKeys,
    find_hot_keys,
    salted_lookup_join,
    union_by_name,
)
from matinee.operators.online_metrics import LATENCY_BUDGET_MS
from matinee.operators.ordering import exact_quantile
from matinee.operators.requests import MAX_LIST_LENGTH
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.scratch import materialize

log = logging.getLogger(__name__)

MaterializeFn = Callable[[DataFrame], DataFrame]


def _max_requested_n_per_user(requests: DataFrame) -> DataFrame:
    return requests.filter("accepted").groupBy("user_id").agg(F.max("n").alias("n"))


def _generate_recommendations(model: Recommender, wishes: DataFrame) -> DataFrame:
    return model.recommend(wishes, MAX_LIST_LENGTH, "response_seconds")


def _materialize_recommendations(
    requests: DataFrame,
    recommend_fn: Callable[[], DataFrame],
    materialize_fn: MaterializeFn,
) -> tuple[DataFrame, bool, HotKeys]:
    """Materialize the recommendations and log a warning if any exceed the latency budget.

    Returns the recommendations, whether any list is empty, and the hot ``user_id`` keys in ``requests``.
    """

    def materialize_and_check() -> tuple[DataFrame, bool]:
        recs = materialize_fn(recommend_fn())
        is_slow = 1000 * col("response_seconds") > LATENCY_BUDGET_MS
        n_empty, n_slow = recs.agg(
            count_if(size("movies") == 0), count_if(is_slow)
        ).first()
        if n_slow:
            log.warning(
                "%d users waited longer than %d ms for their answers",
                n_slow,
                LATENCY_BUDGET_MS,
            )
        return recs, n_empty > 0

    result, hot_users = run_concurrently(
        requests.sparkSession,
        materialize_and_check,
        lambda: find_hot_keys(requests, "user_id"),
    )
    return *result, hot_users


def _join_recommendations(
    requests: DataFrame, recs: DataFrame, hot_users: HotKeys
) -> DataFrame:
    responses = salted_lookup_join(
        requests, recs.drop("known"), "user_id", hot=hot_users
    )
    top_n_columns = {name: F.slice(name, 1, col("n")) for name in ("movies", "scores")}
    return responses.withColumns(top_n_columns).withColumnRenamed(
        "movies", "recommendations"
    )


def serve_requests(
    requests: DataFrame, model: Recommender, materialize_fn: MaterializeFn = materialize
) -> DataFrame:
    """Add ``recommendations``, ``scores``, ``source`` and ``response_seconds`` columns, null for rejected requests.

    ``source`` is 'model', 'cold_start' for an unknown user, or 'fallback' when popular movies replace an empty list.
    Requests are deduplicated by user, so each user is ranked only once, for their largest requested ``n``.
    """
    recommend_fn = partial(
        _generate_recommendations, model, _max_requested_n_per_user(requests)
    )
    recs, has_empty_lists, hot_users = _materialize_recommendations(
        requests, recommend_fn, materialize_fn
    )
    recs = recs.withColumn(
        "source", when(col("known"), "model").otherwise("cold_start")
    )
    if has_empty_lists:
        fallback = {
            "movies": model.popular_list(),
            "scores": model.popular_list("score"),
            "source": lit("fallback"),
        }
        is_empty = size("movies") == 0
        recs = recs.withColumns(
            {
                name: when(is_empty, fallback[name]).otherwise(col(name))
                for name in fallback
            }
        )
    return _join_recommendations(requests, recs, hot_users)


def serve_requests_by_arm(
    requests: DataFrame, models: Mapping[str, Recommender]
) -> DataFrame:
    """Serve accepted requests with the model for each user's experiment arm, recorded in the ``model`` column.

    If only one model is given, it serves all users.
    """
    arm = assign_arm("user_id") if len(models) > 1 else lit(next(iter(models)))
    routed_requests = requests.filter("accepted").withColumn("model", arm)
    user_requests = _max_requested_n_per_user(routed_requests)

    def recommend_by_arm() -> DataFrame:
        return union_by_name(
            [
                _generate_recommendations(model, user_requests.filter(arm == name))
                for name, model in models.items()
            ]
        )

    recs, _, hot_users = _materialize_recommendations(
        routed_requests, recommend_by_arm, materialize
    )
    return _join_recommendations(routed_requests, recs, hot_users)


def build_prediction_records(
    responses: DataFrame, card: ModelCard, run_id: str
) -> DataFrame:
    """Build one prediction log record per accepted request, rebalanced by date ``dt`` to avoid small or skewed files.

    ``request_id`` is derived from the run ID and request number, so it is stable across task retries.
    """
    digest = md5(concat_ws("/", lit(run_id), "request_no"))
    rebalanced = (
        responses.filter("accepted")
        .withColumn("dt", utc_date("ts"))
        .hint("rebalance", "dt")
    )
    return rebalanced.select(
        regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        ).alias("request_id"),
        "request_no",
        "ts",
        "user_id",
        expr(
            "transform(recommendations, movie -> struct(movie AS item_id, double(NULL) AS score)) AS topk"
        ),
        expr("int(1000 * response_seconds) AS latency_ms"),
        lit(card.model_version or "unknown").alias("model_version"),
        lit("unknown" if card.training_commit is None else card.training_commit).alias(
            "pipeline_git_commit"
        ),
        "dt",
    )


def measure_inference_times(model: Recommender, n: int) -> dict[str, Any]:
    """Generate the top ``n`` movies for every user in the model and return output totals and latency stats in ms."""
    score_sum = "aggregate(scores, 0D, (total, score) -> total + score) AS score_sum"
    user_metrics = model.timed_top_movies(n).selectExpr(
        "size(movies) AS items", score_sum, "1000 * list_seconds AS ms"
    )
    materialized_metrics = materialize(user_metrics)
    total_exprs = (
        "count(*) AS users",
        "sum(items) AS items",
        "sum(score_sum) AS score_sum",
    )
    stats = materialized_metrics.selectExpr(
        *total_exprs, "min(ms) AS min_ms", "avg(ms) AS mean_ms", "max(ms) AS max_ms"
    ).first()
    if not stats["users"]:
        return stats.asDict()
    # Clamp the mean: floating-point error can push the average of many equal values just outside [min, max].
    mean_ms = min(max(stats["mean_ms"], stats["min_ms"]), stats["max_ms"])
    return stats.asDict() | {
        "mean_ms": mean_ms,
        "p95_ms": exact_quantile(materialized_metrics, "ms", stats["users"], 0.95),
        "requests_per_second": 1000 / mean_ms if mean_ms else 0.0,
    }
