"""Compare the solver-independent outputs of the long-running queries with reference SQL."""

from __future__ import annotations

import pytest

from matinee.plans import experiments, scoring, serving, training
from matinee.plans.common_sql import RATED_ROWS, select_log_records
from matinee.plans.experiments_sql import (
    ASSIGNMENT_AUDIT,
    CLICK_THROUGH,
    ONLINE_PRECISION,
    REQUESTS,
)
from matinee.plans.features_sql import POPULAR_MOVIES, split_by_time
from matinee.plans.inputs import SVD_VERSION
from matinee.plans.layers_sql import SILVER
from matinee.plans.serving_sql import VALIDATED_REQUESTS
from tests.builders import single_row, rows_of
from tests.comparison import run_sql


def assert_fields_match_sql(actual: dict, sql: str, data_dir: str) -> None:
    (expected,) = run_sql(sql, data_dir).to_pylist()
    for name, value in expected.items():
        assert actual[name] == (
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
        ), name


def test_hybrid_training_matches_sql_and_beats_baseline(spark, data_dir):
    result = single_row(training.train_hybrid(spark, data_dir))
    sql = f"""
        WITH labelled AS (SELECT *, place <= n_train * 4 // 5 AS fits FROM ({split_by_time(RATED_ROWS)}))
        SELECT count(*) FILTER (fits) AS n_fit, count(*) FILTER (split = 'train' AND NOT fits) AS n_validation,
               count(*) FILTER (split = 'test') AS n_test, count(DISTINCT user_id) FILTER (fits) AS n_users,
               count(DISTINCT movie_id) FILTER (fits) AS n_movies, avg(rating) FILTER (fits) AS global_mean,
               sqrt(avg((rating - (SELECT avg(rating) FROM labelled WHERE fits)) ** 2) FILTER (split = 'test'))
                   AS baseline_rmse
        FROM labelled"""
    assert_fields_match_sql(result, sql, data_dir)
    assert result["rmse"] < 0.9 * result["baseline_rmse"]


def test_scheduled_retraining_matches_sql(spark, data_dir):
    release = single_row(training.automated_retraining(spark, data_dir))
    sql = f"""
        SELECT 'recsys-20250412-0200' AS model_version, count(*) AS n_silver, count(*) FILTER (trains) AS n_train,
               count(*) FILTER (NOT trains) AS n_test, min(timestamp::DATE) FILTER (trains) AS window_start,
               max(timestamp::DATE) FILTER (trains) AS window_end
        FROM (SELECT *, row_number() OVER (ORDER BY timestamp, user_id, movie_id) <= count(*) OVER () * 4 // 5 AS trains
              FROM ({SILVER}))"""
    assert_fields_match_sql(release, sql, data_dir)
    assert release["drift_detected"] and 0 < release["rmse"] < 2


def test_experiment_report_matches_component_queries(spark, data_dir):
    report = single_row(experiments.experiment_report(spark, data_dir))
    sql = f"""
        SELECT users, requests_a, requests_b, passed AS assignment_passed,
               (SELECT ctr_percent FROM ({CLICK_THROUGH}) WHERE model = 'A') AS ctr_percent_a,
               (SELECT avg_precision FROM ({ONLINE_PRECISION}) WHERE model = 'B') AS precision_b
        FROM ({ASSIGNMENT_AUDIT})"""
    assert_fields_match_sql(report, sql, data_dir)
    latency_result, ctr_result = (
        single_row(query(spark, data_dir))
        for query in (experiments.latency_t_test, experiments.ctr_z_test)
    )
    assert (report["latency_p_value"], report["ctr_p_value"]) == pytest.approx(
        (latency_result["p_value"], ctr_result["p_value"])
    )
    arm_a_sql = f"FROM ({REQUESTS}) WHERE success AND model = 'A'"
    assert_fields_match_sql(
        latency_result,
        f"SELECT count(response_time_ms) AS n_a, avg(response_time_ms) AS mean_a {arm_a_sql}",
        data_dir,
    )


def test_cold_start_recommendations_are_sampled_from_popular_movies(spark, data_dir):
    recommendations = rows_of(scoring.cold_start_diversified(spark, data_dir))
    known_users_sql = (
        f"SELECT user_id FROM model_users WHERE model_version = '{SVD_VERSION}'"
    )
    cold_start_users = run_sql(
        f"SELECT user_id FROM request_events EXCEPT {known_users_sql}", data_dir
    )["user_id"].to_pylist()
    assert [row[:2] for row in recommendations] == [
        (user, rank) for user in sorted(cold_start_users) for rank in range(1, 21)
    ]
    assert {movie for *_, movie in recommendations} == set(
        run_sql(POPULAR_MOVIES, data_dir)["movie_id"].to_pylist()
    )


def test_approx_serving_summary_matches_sql_per_log_file(spark, data_dir):
    sql = f"""
        SELECT log_file, count(*) AS requests, count(DISTINCT user_id) AS users,
               len(list_distinct(flatten(list(record ->> '$.topk[*].item_id')))) AS movies,
               quantile_disc(latency_ms, 0.95) AS p95
        FROM ({select_log_records("prediction", user_id="TEXT", latency_ms="INT")}) GROUP BY 1 ORDER BY 1"""
    expected_rows = run_sql(sql, data_dir).to_pylist()
    for actual, expected in zip(
        rows_of(serving.approx_serving_summary(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert (*actual[:2], actual[4]) == (
            expected["log_file"],
            expected["requests"],
            expected["p95"],
        )
        assert actual[2:4] == pytest.approx(
            (expected["users"], expected["movies"]), rel=0.02
        )


def test_newly_trained_model_serves_every_accepted_request(spark, tiny_dir):
    recommendations = rows_of(training.train_and_serve(spark, tiny_dir))
    fit_pairs = run_sql(
        f"SELECT user_id, movie_id FROM ({split_by_time(RATED_ROWS)}) WHERE place <= n_train * 4 // 5",
        tiny_dir,
    )
    users, movies = (column.to_pylist() for column in fit_pairs.columns)
    for request in run_sql(
        f"FROM ({VALIDATED_REQUESTS}) WHERE accepted", tiny_dir
    ).to_pylist():
        _, _, sources, ranks, recommended_movies, scores = zip(
            *(row for row in recommendations if row[0] == request["request_no"])
        )
        candidates = set(movies) - {
            movie for user, movie in zip(users, movies) if user == request["user_id"]
        }
        assert set(sources) == {
            "model" if request["user_id"] in users else "cold_start"
        }
        assert ranks == tuple(range(1, min(request["n"], len(candidates)) + 1))
        assert set(recommended_movies) <= candidates and list(scores) == sorted(
            scores, reverse=True
        )
