from __future__ import annotations

import json
import time
from dataclasses import replace

import pytest

from matinee.jobs import serving
from matinee.kernels.ranking import HybridRanker
from matinee.models import recommenders
from matinee.models.recommenders import ContentFeatures
from matinee.models.store import CARD_SCHEMA, save_model, version_path
from matinee.operators import experiments, online_metrics, prediction_log, tracking
from matinee.operators.interactions import normalize_interactions
from matinee.operators.joins import union_by_name
from matinee.operators.requests import REQUEST_SCHEMA, validate_requests
from matinee.plans import scoring_sql
from matinee.plans.serving import model_inference_time
from matinee.runtime.frames import collect_records
from matinee.sources.logs import ARCHIVE_SCHEMA, read_log
from tests.builders import (
    RATINGS_SCHEMA,
    time_at,
    make_df,
    log_lines,
    single_row,
    rows_of,
    write_parquet_file,
)
from tests.comparison import run_sql
from tests.models import make_hybrid_model, random_parameters, make_svd_model

MOVIES = random_parameters("m", 15, seed=2)


def read_log_records(log_dir):
    return [
        json.loads(line)
        for file in sorted(log_dir.rglob("part-*"))
        for line in file.read_text().splitlines()
    ]


def write_request_file(tmp_path, *requests):
    rows = [
        (request_no, time_at(hours=12 * request_no), *request)
        for request_no, request in enumerate(requests)
    ]
    return write_parquet_file(tmp_path / "requests.parquet", REQUEST_SCHEMA, rows)


def test_request_validation(spark):
    cases = [
        (("\xa0+007\n", None), (None, "7", 20, [])),
        (("9" * 40, [("n", " 0100 "), ("n", "x")]), (None, "9" * 40, 100, [])),
        (
            ("7", [("b", "1"), None, (None, "1"), ("N", None), ("b", "2")]),
            (None, "7", 20, ["N", "b"]),
        ),
        *(
            (("7", [("n", n)]), ("INVALID_PARAMETER", None, None, None))
            for n in (None, "0", "101", "5.0", "9" * 40)
        ),
        *(
            ((user, [("n", "0")]), ("INVALID_USER_ID", None, None, None))
            for user in (None, "", "-7", "00", "7 7", "٧")
        ),
    ]
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [(i, time_at(), *request) for i, (request, _) in enumerate(cases)],
    )
    actual = rows_of(
        validate_requests(requests_df),
        "request_no",
        "error_code",
        "user_id",
        "n",
        "unexpected_params",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_responses_use_fallbacks_and_are_logged_by_date_and_traceable(spark, tmp_path):
    models_dir = str(tmp_path / "models")
    logs_dir = tmp_path / "logs"
    all_seen_model = make_hybrid_model(
        spark, [("1", 0.0, [0.0] * 4)], MOVIES, popular=["p1", "p2"]
    )
    save_model(all_seen_model, version_path(models_dir, "v1"))
    requests_path = write_request_file(
        tmp_path,
        ("1", None),
        ("2", [("n", "2")]),
        ("02", [("n", "1"), ("x", "y")]),
        ("bad", None),
    )
    with pytest.raises(FileNotFoundError):
        serving.recommend(
            spark, requests_path, models_dir, str(logs_dir), version="absent"
        )
    for _ in range(2):
        responses_df = serving.recommend(
            spark, requests_path, models_dir, str(logs_dir), version="v1"
        )
    recommendations = [
        movies for _, movies in rows_of(responses_df, "request_no", "recommendations")
    ]
    assert recommendations == [["p1", "p2"], ["m14", "m13"], ["m14"], None]

    assert (
        len(
            {
                record["request_id"]
                for record in read_log_records(logs_dir / "prediction")
            }
        )
        == 6
    )
    record = read_log_records(logs_dir / "prediction" / "dt=2025-04-04")[0]
    assert (record["ts"], record["topk"]) == (
        "2025-04-04T00:00:00.000Z",
        [{"item_id": "m14", "score": None}],
    )
    assert (record["model_version"], record["pipeline_git_commit"]) == ("v1", "abc1234")
    errors = {
        (entry["raw_user_id"], entry["error_type"])
        for entry in read_log_records(logs_dir / "malformed")
    }
    assert errors == {("bad", "INVALID_USER_ID"), ("02", "UNEXPECTED_PARAMETERS")}

    traced_df, missing_ids = serving.trace(
        spark,
        str(logs_dir / "prediction"),
        models_dir,
        request_ids=[record["request_id"], "?"],
    )
    assert missing_ids == ["?"]
    assert "dt=2025-04-04" in single_row(traced_df)["log_file"]


def test_missing_arm_falls_back_to_other_arm(spark, tmp_path):
    models_dir = str(tmp_path / "models")
    for version in ("a", "b"):
        save_model(
            make_svd_model(
                spark, [], MOVIES, popular=[f"{version}{n}" for n in range(12)]
            ),
            version_path(models_dir, version),
        )
    requests_path = write_request_file(
        tmp_path, ("1", None), ("+01", None), ("2", None)
    )

    def serve_top_movies(version_a, version_b):
        responses_df = serving.recommend_by_arm(
            spark,
            requests_path,
            models_dir,
            version_a,
            version_b,
            str(tmp_path / version_b),
        )
        return [
            (arm, movies[0])
            for _, arm, movies in rows_of(
                responses_df, "request_no", "model", "recommendations"
            )
        ]

    assert serve_top_movies("a", "b") == [("B", "b0"), ("B", "b0"), ("A", "a0")]
    assert serve_top_movies("a", "absent") == [("A", "a0")] * 3
    with pytest.raises(FileNotFoundError, match="Neither"):
        serve_top_movies("gone", "absent")
    items_df = tracking.explode_served_items(
        read_log(spark, str(tmp_path / "b" / "ab"), "ab"), "n_returned"
    )
    assert rows_of(items_df, "n_returned") == [(12,)] * 30


def test_response_logs_append_and_round_trip(spark, tmp_path):
    schema = "event_type string, ts timestamp, user_id string, movie_id string, position int, rating double"
    special_char_id = ' "é\\\n\N{LINE SEPARATOR}\N{GRINNING FACE}'
    events = [
        (
            "feedback",
            time_at(days=-25_000, microseconds=1),
            "7",
            special_char_id,
            None,
            4.5,
        ),
        ("interaction", time_at(), "7", "", None, 3.0),
        ("recommendation", time_at(days=30_000), None, "a", 2, None),
        ("watch", time_at(), "7", "a", None, None),
    ]
    events_df = make_df(spark, schema, events)
    for _ in range(2):
        serving.log_responses(events_df, str(tmp_path))
    lines_df = union_by_name(
        [
            read_log(spark, str(tmp_path / name), name)
            for name in tracking.LOG_NAME_BY_EVENT_TYPE.values()
        ]
    )
    assert rows_of(tracking.parse_response_events(lines_df), *events_df.columns) == [
        event for event in events for _ in range(2)
    ]


def test_failed_request_is_logged_with_error_and_latency_ms(spark, tmp_path):
    schema = "ts timestamp, user_id string, model string, n int, recommendations array<string>"
    requests_df = make_df(
        spark,
        f"{schema}, response_seconds double, error string",
        [(time_at(), "7", "A", 5, None, 0.1234567, "down")],
    )
    serving.log_requests(requests_df, str(tmp_path))
    (record,) = read_log_records(tmp_path / "ab")
    assert list(record.values()) == [
        "2025-04-03T00:00:00.000000",
        "7",
        "A",
        5,
        0,
        123.46,
        False,
        [],
        "down",
    ]


def test_batch_scoring_writes_recommendations_and_predictions(spark, tmp_path):
    models_dir, recommendations_dir, predictions_dir = (
        str(tmp_path / name) for name in ("models", "lists", "rated")
    )
    save_model(
        make_svd_model(spark, [("7", 0, [1.0])], [("1", 0, [1.0]), ("2", 0, [0.5])]),
        version_path(models_dir, "v1"),
    )
    serving.recommend_all(spark, models_dir, recommendations_dir, version="v1", n=1)
    assert rows_of(spark.read.parquet(recommendations_dir)) == [("7", 1, "1", 4)]
    pairs_path = write_parquet_file(
        tmp_path / "pairs.parquet", "user_id int, movie_id int", [(7, 2)]
    )
    serving.predict(spark, pairs_path, models_dir, predictions_dir, version="v1")
    assert rows_of(spark.read.parquet(predictions_dir)) == [("7", "2", True, 3.5)]


def test_latency_and_diversity_handle_incomplete_records(spark):
    records = [
        {"latency_ms": ms, "topk": [{"item_id": "a"}, None, {}]}
        for ms in (600, 601, 600)
    ]
    lines_df = log_lines(
        spark,
        "prediction",
        [*records, {"model_version": "v"}, {"model_version": "w", "latency_ms": 0}],
    )
    assert rows_of(
        prediction_log.summarize_latency(lines_df),
        "model_version",
        "p95_ms",
        "slow_requests",
    ) == [
        ("unknown", pytest.approx(600.9), 1),
        ("w", 0, 0),
    ]
    assert rows_of(prediction_log.compute_recommendation_diversity(lines_df)) == [
        ("unknown", 3, 3, 1, 1),
        ("v", 1, 0, 0, 1),
        ("w", 1, 0, 0, 1),
    ]


def test_approx_summary_is_within_tolerance_of_exact_values(spark):
    record_expr = "named_struct('user_id', if(id % 3 = 0, '', string(id)), 'latency_ms', id, 'topk', array(struct(item_id)))"
    df = spark.range(90_000).selectExpr("id", "string(id % 4000) AS item_id")
    summary = single_row(
        prediction_log.compute_approx_summary(
            df.selectExpr("'day' AS log_file", f"to_json({record_expr}) AS line")
        )
    )
    assert summary["requests"] == 90_000
    assert (summary["approx_users"], summary["approx_movies"]) == pytest.approx(
        (60_001, 4000), rel=0.03
    )
    assert summary["approx_p95_ms"] == pytest.approx(85_500, abs=90)


def test_explain_matches_hand_computed_values(spark):
    schema = f"{RATINGS_SCHEMA}, genres string, vote_average double, popularity double"
    history_df = normalize_interactions(
        make_df(
            spark,
            schema,
            [(1, "u", "seen", 4, "A, B", 8, 0), (2, "v", "new", 4, "C, B", 7, 0)],
        )
    )
    model = replace(
        make_hybrid_model(spark, [("u", 0.25, [1.0])], [("new", -0.5, [0.5])]),
        content=ContentFeatures.of(history_df),
    )
    explanation_df = model.explain(
        make_df(spark, "user_id string, movie_id string", [("u", "new")])
    )
    content_score = 2 * 0.5 + 0.5 * (1 - 1 / 5)
    assert rows_of(explanation_df, "predicted", "matching_genres") == [
        (pytest.approx(3.25 + content_score / 4), ["B"])
    ]


def test_trace_requests_uses_first_record_of_first_file(spark):
    occurrences = [(1, "day2", 10), (9, "day1", 20), (5, "day1", 30)]
    lines = [
        (line_id, "prediction", file, json.dumps({"request_id": "r", "latency_ms": ms}))
        for line_id, file, ms in occurrences
    ]
    traced_df = prediction_log.trace_requests(
        make_df(spark, ARCHIVE_SCHEMA, lines), make_df(spark, CARD_SCHEMA, [])
    )
    assert rows_of(traced_df, "log_file", "latency_ms", "card_found") == [
        ("day1", 30, False)
    ]


def test_content_features_are_filtered_to_requesting_users(spark):
    content = make_hybrid_model(spark, random_parameters("", 5, seed=1), MOVIES).content
    filtered = content.among(
        make_df(spark, "user_id string", [("3",), ("3",), ("stranger",)])
    )
    assert rows_of(filtered.profiles) == rows_of(
        content.profiles.filter("user_id = '3'")
    )
    assert set(rows_of(filtered.seen, "user_id")) == {("3",)}


def delay_rankers(monkeypatch, loading_seconds=0.0):
    """Patch hybrid rankers to sleep for ``content_weight / 5`` seconds per batch of users."""

    class DelayedRanker(HybridRanker):
        def prepare(self, movies):
            time.sleep(loading_seconds)
            super().prepare(movies)

        def rank(self, users):
            time.sleep(self.content_weight / 5)
            return super().rank(users)

    monkeypatch.setattr(recommenders, "HybridRanker", DelayedRanker)


def test_latency_is_measured_per_model_and_excludes_load_time(
    spark, tmp_path, monkeypatch
):
    delay_rankers(monkeypatch, loading_seconds=1)
    models_dir, logs_dir, report_path = (
        str(tmp_path / name) for name in ("models", "logs", "report.json")
    )
    model = make_hybrid_model(spark, random_parameters("", 10, seed=1), MOVIES)
    for version, weight in {"quick": 0.0, "slow": 2.5}.items():
        card = replace(
            model.card, model_version=version, hyperparams={"content_weight": weight}
        )
        save_model(replace(model, card=card), version_path(models_dir, version))
    requests_path = write_request_file(
        tmp_path, *((str(user), None) for user in range(1, 11))
    )
    serving.recommend_by_arm(
        spark, requests_path, models_dir, "quick", "slow", logs_dir
    )
    quick, slow = rows_of(
        serving.report_latency(spark, logs_dir), "model", "min_ms", "max_ms"
    )
    assert 0 < quick[1] <= quick[2] < 400 and 500 <= slow[1] <= slow[2] < 1000

    timings_df = serving.time_models(
        spark, models_dir, report_path, versions=["quick", "slow"], n=3
    )
    quick, slow = rows_of(timings_df, "model_version", "users", "items", "mean_ms")
    assert (
        quick[1:3] == slow[1:3] == (10, 30)
        and 0 < quick[3] < 40
        and 50 <= slow[3] < 100
    )
    assert json.loads((tmp_path / "report.json").read_text())["models"][1][
        "n_movies"
    ] == len(MOVIES)
    with pytest.raises(FileNotFoundError):
        serving.time_models(
            spark, models_dir, report_path, versions=["quick", "absent"]
        )


def test_inference_benchmark_matches_released_model_recommendations(spark, data_dir):
    timings = collect_records(model_inference_time(spark, data_dir))
    for row, query in zip(
        timings, (scoring_sql.SVD_RECOMMENDATIONS, scoring_sql.HYBRID_RECOMMENDATIONS)
    ):
        (expected,) = run_sql(
            f"SELECT count(*) AS items, sum(score) AS score_sum FROM ({query})",
            data_dir,
        ).to_pylist()
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert len(timings) == 3
    for row in timings:
        assert all(
            0 < row["min_ms"] <= row[name] <= row["max_ms"]
            for name in ("mean_ms", "p95_ms")
        )
        assert row["requests_per_second"] == pytest.approx(1000 / row["mean_ms"])


def test_latency_is_measured_for_cold_start_recommendations(spark):
    model = make_svd_model(
        spark, random_parameters("", 2, seed=1), MOVIES, popular=["a", "b", "c"]
    )
    recommendations_df = model.recommend(
        make_df(spark, "user_id string, n int", [("1", 2), ("new", 2)]),
        2,
        "response_seconds",
    )
    assert [
        0 < seconds < 0.4
        for (seconds,) in rows_of(recommendations_df, "response_seconds")
    ] == [True, True]


def test_measured_latency_is_logged_and_read_by_reports(
    spark, tmp_path, caplog, monkeypatch
):
    delay_rankers(monkeypatch)
    monkeypatch.setattr("matinee.models.serving.LATENCY_BUDGET_MS", 0)
    models_dir = str(tmp_path / "models")
    logs_dir = str(tmp_path / "logs")
    save_model(
        make_hybrid_model(spark, random_parameters("", 8, seed=1), MOVIES),
        version_path(models_dir, "v1"),
    )
    requests_path = write_request_file(
        tmp_path, *((str(user), [("n", "2")]) for user in range(21))
    )
    start_time = time.monotonic()
    serving.recommend(spark, requests_path, models_dir, logs_dir, version="v1")
    serving.recommend_by_arm(spark, requests_path, models_dir, "v1", "v1", logs_dir)
    elapsed_ms = 1000 * (time.monotonic() - start_time)

    report = collect_records(serving.report_latency(spark, logs_dir))
    assert (
        sum(row["timed_requests"] for row in report)
        == sum(row["items"] for row in report) / 2
        == 40
    )
    assert all(
        0 <= row["min_ms"] < row["mean_ms"] < 50 <= row["max_ms"] < elapsed_ms
        for row in report
    )
    assert (
        single_row(
            prediction_log.summarize_latency(
                read_log(spark, f"{logs_dir}/prediction", "prediction")
            )
        )["mean_ms"]
        > 0
    )
    assert (
        experiments.latency_t_test(
            online_metrics.compute_arm_latency_moments(
                read_log(spark, f"{logs_dir}/ab", "ab")
            )
        ).count()
        == 1
    )
    assert "20 users waited longer" in caplog.text
