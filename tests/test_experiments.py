from __future__ import annotations

import json
import math

import numpy as np
import pytest

from matinee.jobs import experiments as jobs
from matinee.operators import experiments, online_metrics
from matinee.operators.watch_through import WatchRule
from matinee.plans import experiments as queries
from matinee.plans.experiments_sql import LIST_SCORES
from tests.builders import time_at, log_lines, single_row, rows_of
from tests.comparison import run_sql

# All log records below are synthetic.


def iso_timestamp(**offset):
    return time_at(**offset).replace(tzinfo=None).isoformat()


def make_request_record(user_id, model, movies, **fields):
    return {
        "user_id": user_id,
        "model": model,
        "recommendations": movies,
        "success": True,
        **fields,
    }


def make_interaction_record(user_id, movie_id, model, interaction_type="click"):
    return {
        "event_type": "interaction",
        "user_id": user_id,
        "movie_id": movie_id,
        "model": model,
        "interaction_type": interaction_type,
    }


def scores(spark, requests, interactions, k=10):
    return online_metrics.compute_arm_metrics(
        log_lines(spark, "ab", requests),
        log_lines(spark, "interaction", interactions),
        k,
    )


def write_log(path, records):
    path.write_text("".join(f"{json.dumps(record)}\n" for record in records))
    return str(path)


def test_overall_metrics_are_not_the_sum_of_per_arm_metrics(spark):
    requests = [
        make_request_record("1", "A", ["a", "b", "a"]),
        make_request_record("2", "all", ["a"]),
        make_request_record(None, "A", ["a"]),
        make_request_record("1", "B", []),
    ]
    interactions = [
        make_interaction_record("1", "a", "A"),
        make_interaction_record("1", "a", "A"),
        make_interaction_record("1", "b", "B"),
        make_interaction_record(None, "a", "A"),
    ]
    actual = rows_of(
        scores(spark, requests, interactions),
        "model",
        "lists",
        "impressions",
        "clicked",
        "ctr_percent",
    )
    assert actual == [("A", 2, 4, 2, 50), ("B", 0, 0, 0, 0), ("all", 3, 5, 3, 60)]


def test_ranking_metrics_use_most_relevant_interaction_within_top_k(spark):
    events = [("b", "click"), ("c", None), ("c", "watch"), ("d", "click")]
    interactions = [
        make_interaction_record("1", movie, "A", interaction_type)
        for movie, interaction_type in events
    ]
    metrics = single_row(
        scores(
            spark, [make_request_record("1", "A", list("abcd"))], interactions, k=3
        ).where("model = 'A'")
    )
    assert (
        metrics["ndcg"]["mean"],
        metrics["avg_precision"],
        metrics["clicked"],
    ) == pytest.approx((0.619906, 0.6667, 2))


def make_click_logs(n_clicks_a, n_clicks_b):
    requests = [
        make_request_record(f"{arm}{user}", arm, ["m"])
        for arm in "AB"
        for user in range(100)
    ]
    return requests, [
        make_interaction_record(f"{arm}{user}", "m", arm)
        for arm, n in zip("AB", (n_clicks_a, n_clicks_b))
        for user in range(n)
    ]


def test_ctr_z_test(spark):
    actual = rows_of(
        experiments.ctr_z_test(scores(spark, *make_click_logs(20, 30))),
        "z_statistic",
        "p_value",
        "ci_low",
        "ci_high",
    )
    assert actual[0] == pytest.approx(
        (1.632993, 0.102470, -0.019222, 0.219222), abs=1e-6
    )


def test_results_are_not_significant_when_one_arm_is_empty(spark):
    single_arm_df = scores(
        spark,
        [make_request_record("1", "A", ["m"])] * 2,
        [make_interaction_record("1", "m", "A")],
    )
    assert rows_of(
        experiments.ctr_z_test(single_arm_df), "z_statistic", "p_value", "ci_low"
    ) == [(0, 1, None)]
    actual = rows_of(
        experiments.ranking_t_test(single_arm_df),
        "t_statistic",
        "p_value",
        "significant",
    )
    assert actual == [(None, 1, False)] * 2


def run_latency_t_test(spark, latencies_a, latencies_b):
    requests = [
        make_request_record("1", arm, [], response_time_ms=ms)
        for arm, latencies in zip("AB", (latencies_a, latencies_b))
        for ms in latencies
    ]
    return experiments.latency_t_test(
        online_metrics.compute_arm_latency_moments(log_lines(spark, "ab", requests))
    )


def test_latency_t_test(spark):
    (actual,) = rows_of(
        run_latency_t_test(spark, range(1, 6), range(3, 8)),
        "t_statistic",
        "p_value",
        "ci_high",
        "faster_arm",
    )
    assert actual == pytest.approx((-2, 0.080516, 4.062553, None), abs=1e-6)
    assert single_row(run_latency_t_test(spark, [50, 51], [1, 2]))["faster_arm"] == "B"
    assert rows_of(
        run_latency_t_test(spark, [0.1] * 7, [0.3] * 9), "t_statistic", "p_value"
    ) == [(None, None)]
    assert run_latency_t_test(spark, [1, 2], [3, None]).isEmpty()
    assert run_latency_t_test(spark, [], []).isEmpty()


def test_ranking_t_test_matches_brute_force(spark, data_dir):
    list_scores = run_sql(LIST_SCORES, data_dir).to_pandas()
    for metric, t in rows_of(
        queries.ranking_t_test(spark, data_dir), "metric", "t_statistic"
    ):
        a, b = (
            list_scores.loc[
                list_scores["model"] == arm, "ndcg" if metric == "ndcg" else "hits"
            ].to_numpy()
            for arm in "AB"
        )
        pooled_variance = np.square(
            np.concatenate([a - a.mean(), b - b.mean()])
        ).sum() / (len(a) + len(b) - 2)
        assert t == pytest.approx(
            (a.mean() - b.mean())
            / math.sqrt(pooled_variance / len(a) + pooled_variance / len(b))
        )


def test_request_stats_exclude_requests_before_start_time(spark):
    requests = [
        make_request_record(
            "1", "A", [], timestamp=iso_timestamp(days=day), response_time_ms=ms
        )
        for day, ms in enumerate([9, 1, 1.01])
    ]
    log_df = log_lines(
        spark,
        "ab",
        [
            *requests,
            {"timestamp": iso_timestamp(days=1), "model": "A", "success": False},
        ],
    )
    assert rows_of(
        online_metrics.compute_arm_request_stats(log_df, since=time_at(days=1))
    ) == [
        ("A", 3, 2, 1, 66.67, 1.0, 0),
        ("B", 0, 0, 0, 0, 0, 0),
    ]


def test_arm_watch_through_uses_longest_watch_and_breaks_ties_by_log_order(
    spark, tmp_path
):
    pairs = {arm: {"user_id": arm, "movie_id": "m"} for arm in "AB"}
    impressions = [
        {
            "event_type": "recommendation",
            "timestamp": iso_timestamp(),
            **pairs[arm],
            "model": arm,
        }
        for arm in "AB"
    ]
    watches = [
        {
            "event_type": "watch",
            "timestamp": iso_timestamp(days=day),
            **pairs[arm],
            "watch_duration_minutes": minutes,
        }
        for arm, day, minutes in [
            ("A", 8, 30),
            ("A", 1, 30),
            ("A", 1, 25),
            ("B", -9, 20),
        ]
    ]
    log_paths = write_log(tmp_path / "shown.jsonl", impressions), write_log(
        tmp_path / "watch.jsonl", watches
    )
    result_cols = ("difference", "lift_percent", "better_model", "meaningful")
    assert rows_of(jobs.compare_watch_through(spark, *log_paths), *result_cols) == [
        (100, 0, "B", True)
    ]
    assert rows_of(
        jobs.compare_watch_through(spark, *log_paths, rule=WatchRule(21, 8)),
        *result_cols,
    ) == [(-100, -100, "A", True)]
    assert rows_of(
        jobs.compare_watch_through(spark, log_paths[0], str(tmp_path / "absent")),
        *result_cols,
    ) == [(0, 0, "tie", False)]
    log_dfs = log_lines(spark, "impression", impressions), log_lines(
        spark, "watch", watches
    )
    assert (
        rows_of(
            online_metrics.compute_arm_watch_through(*log_dfs, allow_earlier=False),
            "wtr_percent",
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    ("clicked", "decision"), [((20, 30), "continue"), ((50, 20), "deploy_a")]
)
def test_report_decision_is_based_on_ctr(spark, tmp_path, clicked, decision):
    requests, interactions = make_click_logs(*clicked)
    requests.append(make_request_record("A0", "B", []))
    log_paths = write_log(tmp_path / "ab.jsonl", requests), write_log(
        tmp_path / "in.jsonl", interactions
    )
    report = single_row(
        jobs.report_experiment(spark, *log_paths, str(tmp_path / "report.json"))
    )
    assert json.loads((tmp_path / "report.json").read_text()) == report
    assert (
        report["decision"],
        report["assignment_passed"],
        report["latency_p_value"],
    ) == (decision, False, None)
    assert report["fields_logged"] == "user_id,model,recommendations"
    assert (
        report["ctr_ci_low"] < (clicked[1] - clicked[0]) / 100 < report["ctr_ci_high"]
    )


def test_report_raises_when_request_log_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.report_experiment(
            spark,
            str(tmp_path / "absent"),
            str(tmp_path),
            str(tmp_path / "report.json"),
        )
