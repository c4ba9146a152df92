"""Model fitting, end-to-end training runs, and model persistence and versioning."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.jobs import drift, releases, training
from matinee.models import hybrid, neural, store, svd
from matinee.models.hybrid import HybridSettings
from matinee.models.ranking import explode_ranked_lists
from matinee.models.registry import Registry, version_for
from matinee.operators import splits
from matinee.operators.drift import compute_row_counts
from matinee.operators.joins import find_hot_keys
from matinee.plans import inputs
from matinee.runtime import storage
from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.tables import table_path

_TEST_COLUMNS = ("row_no", "user_id", "movie_id", "rating")


def fit_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the SVD model on all rated rows, and return its singular values and their explained energy."""
    model, spectrum = svd.fit_svd(inputs.read_rated_rows(spark, data_dir))
    store.save_model(model, create_scratch_dir(spark, "model"))
    return create_local_df(spark, spectrum, svd.SPECTRUM_SCHEMA)


def fit_hybrid(
    spark: SparkSession, data_dir: str, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Fit and save the hybrid model on a chronological split, and return its test set predictions."""
    split_df = splits.split_with_validation(inputs.read_rated_rows(spark, data_dir))
    model = hybrid.fit_hybrid(split_df.filter(col("split") != "test"), settings).model
    store.save_model(model, create_scratch_dir(spark, "model"))
    test_df = splits.rows_of(split_df, "test").select(*_TEST_COLUMNS)
    return model.predict(test_df, hot_users=find_hot_keys(test_df, "user_id"))


def fit_hybrid_epochs(
    spark: SparkSession, data_dir: str, settings: HybridSettings = HybridSettings()
) -> DataFrame:
    """Fit and save the hybrid model with SGD, and return its training and validation error per epoch."""
    split_df = splits.split_with_validation(inputs.read_rated_rows(spark, data_dir))
    fit_result = hybrid.fit_hybrid(
        split_df.filter(col("split") != "test"), replace(settings, solver="sgd")
    )
    model_path = create_scratch_dir(spark, "model")
    store.save_model(fit_result.model, model_path)
    storage.write_json(
        spark,
        storage.join(model_path, "_learning_curve.json"),
        fit_result.diagnostics(),
    )
    return create_local_df(spark, fit_result.history, hybrid.HISTORY_SCHEMA).drop(
        "seconds"
    )


def train_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the neural model on all rated rows, and return its loss per epoch."""
    history = training.train_neural(
        spark, table_path(data_dir, "interactions"), create_scratch_dir(spark, "model")
    )
    return create_local_df(spark, history, neural.HISTORY_SCHEMA)


def predict_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the neural model on a chronological split, and return its test set predictions."""
    split_df = splits.split_rows(inputs.read_rated_rows(spark, data_dir))
    model = neural.fit_neural(splits.rows_of(split_df, "train")).model
    return model.predict(splits.rows_of(split_df, "test"), *_TEST_COLUMNS)


def _summarize_run(report: Mapping[str, Any]) -> dict[str, Any]:
    """Flatten a training report into a single record, including its ranking metrics at k=10."""
    (metrics_at_10,) = (
        metrics for metrics in report["evaluation"] if metrics["k"] == 10
    )
    ranking_metrics = {
        "precision_at_10": metrics_at_10["precision_at_k"],
        "recall_at_10": metrics_at_10["recall_at_k"],
    }
    return {
        **report["split"],
        **report["model"],
        **report["model"]["hyperparams"],
        **metrics_at_10,
        **ranking_metrics,
    }


def _run_training(
    spark: SparkSession, data_dir: str, model_type: str
) -> dict[str, Any]:
    run_dir = create_scratch_dir(spark, "training-run")
    output_dirs = (
        storage.join(run_dir, name) for name in ("model", "baseline", "reports")
    )
    return _summarize_run(
        training.train(
            spark,
            table_path(data_dir, "interactions"),
            *output_dirs,
            model_type=model_type,
        )
    )


def train_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SVD training end to end, and return the dataset and model sizes and the test metrics."""
    schema = (
        "n_train bigint, n_test bigint, n_users bigint, n_movies bigint, n_factors int, global_mean double, "
        "rmse double, baseline_rmse double, precision_at_10 double, recall_at_10 double"
    )
    return create_local_df(spark, [_run_training(spark, data_dir, "svd")], schema)


def train_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid model training end to end, and return the dataset and model sizes and the test metrics."""
    schema = (
        "n_fit bigint, n_validation bigint, n_test bigint, n_users bigint, n_movies bigint, global_mean double, "
        "baseline_rmse double, rmse double, precision_at_10 double, recall_at_10 double"
    )
    return create_local_df(spark, [_run_training(spark, data_dir, "hybrid")], schema)


def train_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the hybrid model on the full training file, and return its error per user-movie pair rated later."""
    data_path = table_path(data_dir, "interactions")
    validation_path = table_path(data_dir, "rating_events")
    return training.train_with_validation(
        spark, data_path, validation_path, create_scratch_dir(spark, "model")
    )


def automated_retraining(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RETRAINING_TIME
) -> DataFrame:
    """Run a scheduled retraining from bronze, with the training file as drift baseline, and return a release summary."""
    run_dir = create_scratch_dir(spark, "retraining")
    silver_dir, models_dir, baseline_dir, reports_dir = (
        storage.join(run_dir, name)
        for name in ("silver", "models", "baseline", "reports")
    )
    drift.save_histograms(
        compute_row_counts(inputs.interactions(spark, data_dir)), baseline_dir
    )
    releases.retrain(
        spark,
        data_dir,
        silver_dir,
        models_dir,
        baseline_dir,
        reports_dir,
        run_time=run_time,
    )

    version = Registry(spark, models_dir).holder("candidate")
    model_card = storage.read_json(
        spark,
        storage.join(store.version_path(models_dir, version), store.MODEL_CARD_FILE),
    )
    report = storage.read_json(
        spark, storage.join(reports_dir, version, "retraining_report.json")
    )
    release = {
        **_summarize_run(report),
        **{
            name: date.fromisoformat(model_card["manifest"][name])
            for name in ("window_start", "window_end")
        },
        "stage": "candidate",
        "n_silver": report["quality"]["initial_rows"],
        "drift_detected": report["drift"]["any_drift"],
        "artifact_hash": model_card["artifact_hash"],
    }
    schema = (
        "model_version string, stage string, n_silver bigint, n_train bigint, n_test bigint, window_start date, "
        "window_end date, drift_detected boolean, rmse double, artifact_hash string"
    )
    return create_local_df(spark, [release], schema)


def training_manifest(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RETRAINING_TIME
) -> DataFrame:
    """Write and read back the training data manifest for a model trained at ``run_time``."""
    split_summary = training.describe_split(
        splits.split_rows(inputs.read_rated_rows(spark, data_dir))
    )
    data_path = table_path(data_dir, "interactions")
    models_dir = create_scratch_dir(spark, "models")
    manifest_path = releases.write_manifest(
        spark, data_path, split_summary, models_dir, version_for(run_time)
    )
    schema = "model_version string, n_train bigint, window_start string, window_end string, data_hash string"
    return create_local_df(spark, [storage.read_json(spark, manifest_path)], schema)


def _save_released_models(spark: SparkSession, data_dir: str) -> str:
    models_dir = storage.join(create_scratch_dir(spark, "models"), "versions")
    store.ReleasedModelStore(spark, data_dir).save_all(models_dir)
    return models_dir


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every released model under its version, then reload, validate and summarize each one."""
    return store.inspect_models(spark, _save_released_models(spark, data_dir))


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the release commands to a new registry, and return each outcome with the resulting version per stage."""
    commands_path = table_path(data_dir, "release_commands")
    return releases.apply_release_commands(
        spark, commands_path, _save_released_models(spark, data_dir)
    )


def train_and_serve(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RETRAINING_TIME
) -> DataFrame:
    """Train, save and reload the hybrid model, and return its recommendations for each accepted request."""
    data_path = table_path(data_dir, "interactions")
    requests_path = table_path(data_dir, "serve_requests")
    models_dir = create_scratch_dir(spark, "models")
    logs_dir = create_scratch_dir(spark, "logs")
    responses_df = releases.train_and_serve(
        spark, data_path, models_dir, requests_path, logs_dir, run_time=run_time
    )
    ranked_lists_df = responses_df.filter("accepted").withColumnRenamed(
        "recommendations", "movies"
    )
    return explode_ranked_lists(ranked_lists_df, ["request_no", "user_id", "source"])
