"""Tests for model persistence, training runs and scheduled retraining."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from matinee.jobs import releases, serving, training
from matinee.models import store
from matinee.models.hybrid import HybridSettings
from matinee.models.ranking import explode_ranked_lists
from matinee.models.registry import Registry
from matinee.models.sharded import Sharding
from matinee.models.svd import SvdSettings
from matinee.operators.requests import REQUEST_SCHEMA
from matinee.plans import training as training_queries
from matinee.plans.inputs import CHALLENGER_VERSION
from tests.builders import (
    RATINGS_SCHEMA,
    time_at,
    single_row,
    make_synthetic_ratings,
    rows_of,
    write_parquet_file,
)
from tests.comparison import assert_same_rows, run_sql
from tests.models import make_hybrid_model, random_parameters, make_svd_model

USERS = random_parameters("", 5, seed=1)
MOVIES = random_parameters("m", 12, seed=2)
FAST_SETTINGS = HybridSettings(
    n_factors=4, n_epochs=10, sharding=Sharding(min_shards=2)
)


def test_reloaded_model_returns_same_recommendations(spark, tmp_path):
    model = make_hybrid_model(spark, USERS, MOVIES, popular=["m1"])
    model = replace(
        model,
        content_weight=0.5,
        card=replace(model.card, hyperparams={"content_weight": 0.5}),
    )
    store.save_model(model, str(tmp_path))
    loaded = store.load_model(spark, str(tmp_path))
    assert_same_rows(
        explode_ranked_lists(loaded.top_movies()),
        explode_ranked_lists(model.top_movies()),
    )
    assert loaded.describe()["n_movies_with_features"] == 11
    assert store.verify_model(spark, str(tmp_path))


def test_missing_empty_and_corrupt_models_are_invalid(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, str(tmp_path / "absent"))
    store.save_model(make_svd_model(spark, USERS, []), str(tmp_path / "empty"))
    store.save_model(make_svd_model(spark, USERS, MOVIES), str(tmp_path / "damaged"))
    # Deliberately write a corrupt Parquet file.
    (tmp_path / "damaged" / "part=users" / "extra.parquet").write_bytes(b"not Parquet")
    assert not any(
        store.verify_model(spark, str(tmp_path / name))
        for name in ("absent", "empty", "damaged")
    )


def test_replace_model_keeps_existing_model_if_replacement_is_invalid(spark, tmp_path):
    for n_movies in (3, 5):
        store.replace_model(
            make_svd_model(spark, USERS, MOVIES[:n_movies]), str(tmp_path)
        )
    with pytest.raises(RuntimeError, match="stays"):
        store.replace_model(make_svd_model(spark, USERS, []), str(tmp_path))
    assert store.load_model(spark, str(tmp_path)).movies.count() == 5


def test_versions_with_special_characters_are_saved_promoted_and_loaded(
    spark, tmp_path
):
    versions = ["2025-03-04T02:00", "team/a=100% [b]"]
    models_dir = str(tmp_path / "models")
    write_parquet_file(
        tmp_path / "model_cards.parquet",
        store.CARD_SCHEMA,
        [(name, time_at(), "svd", 3.0) for name in versions],
    )
    for part, rows in {"users": USERS, "movies": MOVIES}.items():
        schema = f"model_version string, {store.PART_SCHEMAS[part]}"
        write_parquet_file(
            tmp_path / f"model_{part}.parquet",
            schema,
            [(name, *row) for name in versions for row in rows],
        )
    store.ReleasedModelStore(spark, str(tmp_path)).save_all(models_dir)
    for version in versions:
        releases.promote(spark, models_dir, version, stage="default")
        assert (
            store.open_model_store(spark, models_dir).load("default").card.model_version
            == version
        )


def test_released_models_round_trip_without_data_loss(spark, data_dir, tmp_path):
    released_store = store.ReleasedModelStore(spark, data_dir)
    models_dir = str(tmp_path / "models")
    released_store.save_all(models_dir)
    original = released_store.load(CHALLENGER_VERSION)
    reloaded = store.open_model_store(spark, models_dir).load(CHALLENGER_VERSION)
    assert reloaded.card == original.card
    assert reloaded.movies.exceptAll(original.movies).isEmpty()
    expected = run_sql(
        """SELECT model_version, count(movie_id) AS n_movies, count(movie_id) > 0 AS is_valid,
                  coalesce(sum(list_sum([abs(x) FOR x IN factors IF isfinite(x)])), 0) AS factor_abs_sum
           FROM model_cards LEFT JOIN (FROM model_users UNION ALL BY NAME FROM model_movies) USING (model_version)
           GROUP BY model_version""",
        data_dir,
    )
    assert_same_rows(
        store.inspect_models(spark, models_dir)
        .filter("size_mib > 0")
        .select(expected.column_names),
        expected,
    )


def test_corrupt_model_is_not_promoted_and_does_not_affect_valid_models(
    spark, tmp_path
):
    models_dir = str(tmp_path / "models")
    for version in ("old", "new", "damaged"):
        store.save_model(
            make_svd_model(spark, USERS, MOVIES),
            store.version_path(models_dir, version),
        )
    # Deliberately write a corrupt Parquet file.
    Path(
        store.version_path(models_dir, "damaged"), "part=users", "extra.parquet"
    ).write_bytes(b"not Parquet")
    inspected = rows_of(
        store.inspect_models(spark, models_dir), "model_version", "n_users", "is_valid"
    )
    assert inspected == [("damaged", 5, False), ("new", 5, True), ("old", 5, True)]

    cases = [
        ("default", "new", "applied", 5, 12, None, None, "new"),
        ("default", "damaged", "invalid_model", 5, 12, None, None, "new"),
        ("Stable", "old", "bad_stage", None, None, None, None, "new"),
        (None, None, "bad_stage", None, None, None, None, "new"),
        ("stable", "old ", "unknown_version", None, None, None, None, "new"),
        ("stable", "new", "applied", 5, 12, None, "new", "new"),
        ("default", "old", "applied", 5, 12, None, "new", "old"),
    ]
    expected = [(command_no, *case) for command_no, case in enumerate(cases)]
    commands_path = write_parquet_file(
        tmp_path / "commands.parquet", releases.COMMAND_SCHEMA, expected[::-1]
    )
    assert (
        rows_of(releases.apply_release_commands(spark, commands_path, models_dir))
        == expected
    )
    assert [
        entry["model_version"]
        for entry in Registry(spark, models_dir).history().collect()
    ] == ["old", "new", "new"]


def test_long_command_history_forward_fills_across_ranges_and_commits_once(
    spark, tmp_path
):
    models_dir, versions = str(tmp_path / "models"), ("old", "new")
    for version in versions:
        store.save_model(
            make_svd_model(spark, USERS, MOVIES),
            store.version_path(models_dir, version),
        )
    registry = Registry(spark, models_dir)
    registry.assign("old", "candidate")
    commands = [
        (None, "stable", "new"),
        *((n * n, "default", versions[n % 2]) for n in range(300)),
    ]
    commands_path = write_parquet_file(
        tmp_path / "commands.parquet", releases.COMMAND_SCHEMA, commands[::-1]
    )

    result_df = releases.apply_release_commands(spark, commands_path, models_dir)
    assert rows_of(result_df, "command_no", "stable_version", "default_version") == [
        (command_no, "new", version if stage == "default" else None)
        for command_no, stage, version in commands
    ]
    assert len(list(Path(models_dir, "_registry").glob("*.json"))) == 2
    versions = [entry["model_version"] for entry in registry.history().collect()]
    assert versions == [*(row[2] for row in commands[::-1]), "old"]
    registry.assign("old", "stable")
    assert [registry.holder(stage) for stage in ("candidate", "default", "stable")] == [
        "old",
        "new",
        "old",
    ]


def test_serving_raises_if_model_table_is_missing(spark, data_dir, tmp_path):
    models_dir = str(tmp_path / "models")
    store.ReleasedModelStore(spark, data_dir).save_all(models_dir)
    requests_path = write_parquet_file(
        tmp_path / "requests.parquet", REQUEST_SCHEMA, [(1, time_at(), "1", None)]
    )
    with pytest.raises(ValueError, match="lacks.*features"):
        serving.recommend(
            spark,
            requests_path,
            models_dir,
            str(tmp_path / "logs"),
            version=CHALLENGER_VERSION,
        )
    with pytest.raises(ValueError, match="lacks.*features"):
        store.open_model_store(spark, models_dir).load(CHALLENGER_VERSION).top_movies()


@pytest.mark.parametrize("failing", ["verification", "evaluation"])
def test_rejected_model_does_not_write_baseline(spark, tmp_path, monkeypatch, failing):
    if failing == "verification":
        monkeypatch.setattr(training, "verify_model", lambda *_: False)
    else:
        monkeypatch.setattr(
            training,
            "evaluate",
            mock.Mock(side_effect=RuntimeError("The evaluation broke off")),
        )
    rows = [
        (row_id, *rating_row)
        for row_id, rating_row in enumerate(make_synthetic_ratings(30))
    ]
    paths = [write_parquet_file(tmp_path / "rows.parquet", RATINGS_SCHEMA, rows)]
    paths += [str(tmp_path / name) for name in ("model", "baseline", "reports")]
    with pytest.raises(RuntimeError, match=failing):
        training.train(spark, *paths, model_type="svd")
    assert not (tmp_path / "baseline").exists()


def test_training_checks_drift_once_baseline_exists(spark, tmp_path):
    rows = [
        (row_id, *rating_row)
        for row_id, rating_row in enumerate(
            [*make_synthetic_ratings(1000), (None, "m1", 3), ("1", "m1", 9)]
        )
    ]
    paths = [write_parquet_file(tmp_path / "rows.parquet", RATINGS_SCHEMA, rows)]
    paths += [str(tmp_path / name) for name in ("model", "baseline", "reports")]
    with pytest.raises(ValueError, match="Unknown model type"):
        training.train(spark, *paths, model_type="forest")
    first_run, second_run = (
        training.train(spark, *paths, model_type="svd", svd=SvdSettings(n_factors=2))
        for _ in range(2)
    )
    assert first_run["drift"] is None
    assert (
        second_run["drift"]["baseline_rows"],
        second_run["drift"]["recent_rows"],
    ) == (800, 1001)
    assert (
        first_run["quality"]["rows_removed"],
        first_run["split"]["window_start"],
    ) == (2, "unknown")
    assert [metrics["k"] for metrics in first_run["evaluation"]] == [5, 10, 20]
    assert (
        first_run["evaluation"][0]["rmse"] < first_run["evaluation"][0]["baseline_rmse"]
    )
    report_names = {report.stem for report in (tmp_path / "reports").glob("*.json")}
    assert report_names == {"drift_report", "quality_report", "training_report"}


def test_manifest_records_training_file_hash(spark, tiny_dir):
    manifest = single_row(training_queries.training_manifest(spark, tiny_dir))
    digest = hashlib.sha256(
        Path(tiny_dir, "interactions.parquet").read_bytes()
    ).hexdigest()
    assert (manifest["model_version"], manifest["data_hash"]) == (
        "recsys-20250412-0200",
        f"sha256:{digest}",
    )
