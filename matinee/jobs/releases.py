"""Scheduled retraining, model promotion and data lineage records for each model version."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    size,
    struct,
    when,
)

from matinee.functions.times import as_utc
from matinee.jobs.layers import build_silver
from matinee.jobs.serving import recommend
from matinee.jobs.training import train
from matinee.models.hybrid import HybridSettings
from matinee.models.registry import STAGES, Registry, version_for
from matinee.models.store import (
    MODEL_CARD_FILE,
    inspect_models,
    verify_model,
    version_path,
)
from matinee.runtime import storage
from matinee.runtime.concurrency import get_target_parallelism, run_concurrently
from matinee.runtime.scratch import materialize
from matinee.sources.digests import combined_digest, file_digests
from matinee.sources.replaced_table import current_data_path

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
SNAPSHOTS = "_snapshots"
COMMAND_SCHEMA = "command_no bigint, stage string, model_version string"


def write_manifest(
    spark: SparkSession,
    data_path: str,
    split: Mapping[str, Any],
    models_folder: str,
    version: str,
) -> str:
    """Write the training window and input file hashes to the version's folder, and return the manifest path."""
    model_path = version_path(models_folder, version)
    digests_df = materialize(file_digests(spark, data_path))
    digests_df.write.json(storage.join(model_path, SNAPSHOTS), "overwrite")
    manifest = {
        "model_version": version,
        **{name: split[name] for name in ("n_train", "window_start", "window_end")},
        "data_path": data_path,
        "data_hash": combined_digest(digests_df),
        "files_listed_in": SNAPSHOTS,
    }
    manifest_path = storage.join(model_path, MANIFEST)
    storage.write_json(spark, manifest_path, manifest)
    return manifest_path


def _try_rebuild_silver(
    spark: SparkSession, bronze_folder: str, silver_path: str
) -> bool:
    """Try to rebuild the silver table and return whether it was rebuilt. On failure, the existing table is kept."""
    try:
        return build_silver(spark, bronze_folder, silver_path) is not None
    except (FileNotFoundError, PySparkException, Py4JJavaError) as exc:
        log.warning(
            "Silver could not be refreshed, so the existing table is used: %s", exc
        )
        return False


def _get_unreleased_version(
    spark: SparkSession, models_folder: str, run_time: datetime
) -> str:
    version = version_for(run_time)
    if storage.exists(
        spark, storage.join(version_path(models_folder, version), MODEL_CARD_FILE)
    ):
        raise FileExistsError(f"Version {version} has been released already")
    return version


def _write_model_card(
    spark: SparkSession,
    data_path: str,
    models_folder: str,
    training_run: Mapping[str, Any],
    run_time: datetime,
) -> None:
    """Verify a trained version, then write its manifest and model card. Raise if verification fails."""
    version = version_for(run_time)
    model_path = version_path(models_folder, version)
    if not verify_model(spark, model_path):
        raise RuntimeError(
            f"The model at {model_path} failed verification and was not released"
        )
    manifest_path, artifact_hash = run_concurrently(
        spark,
        lambda: write_manifest(
            spark,
            current_data_path(spark, data_path),
            training_run["split"],
            models_folder,
            version,
        ),
        lambda: combined_digest(file_digests(spark, model_path)),
    )
    model_card = {
        **training_run["model"],
        "created_at": run_time,
        "manifest": storage.read_json(spark, manifest_path),
        "artifact_hash": artifact_hash,
        "metrics_offline": training_run["evaluation"],
    }
    storage.write_json(spark, storage.join(model_path, MODEL_CARD_FILE), model_card)


def retrain(
    spark: SparkSession,
    bronze_folder: str,
    silver_path: str,
    models_folder: str,
    baseline_folder: str,
    reports_folder: str,
    *,
    run_time: datetime | None = None,
    training_commit: str | None = None,
    hybrid: HybridSettings = HybridSettings(),
) -> dict[str, Any]:
    """Refresh the silver table, train and verify a hybrid model, and promote it to candidate and default.

    Each version has its own folder and the registry is updated last, so a failed run does not affect serving.
    """
    run_time = as_utc(run_time or datetime.now(UTC))
    version = _get_unreleased_version(spark, models_folder, run_time)
    registry = Registry(spark, models_folder)
    model_path = version_path(models_folder, version)
    reports_path = storage.join(reports_folder, version)
    silver_refreshed = _try_rebuild_silver(spark, bronze_folder, silver_path)
    version_info = {"model_version": version, "training_commit": training_commit}
    training_run = train(
        spark,
        silver_path,
        model_path,
        baseline_folder,
        reports_path,
        hybrid=hybrid,
        **version_info,
    )
    _write_model_card(spark, silver_path, models_folder, training_run, run_time)
    report = {
        "model_version": version,
        "silver_refreshed": silver_refreshed,
        "replaces": registry.holder("default"),
        **training_run,
    }
    storage.write_json(
        spark, storage.join(reports_path, "retraining_report.json"), report
    )
    for stage in ("candidate", "default"):
        registry.assign(version, stage)
    return report


def train_and_serve(
    spark: SparkSession,
    data_path: str,
    models_folder: str,
    requests_path: str,
    logs_folder: str,
    *,
    run_time: datetime | None = None,
    training_commit: str | None = None,
    hybrid: HybridSettings = HybridSettings(),
) -> DataFrame:
    """Train and verify a new hybrid model version, then serve a table of requests using only its saved artifacts.

    The version is not assigned a stage. Its reports and drift baseline are written to ``_runs/<version>`` in the
    models folder.
    """
    run_time = as_utc(run_time or datetime.now(UTC))
    version = _get_unreleased_version(spark, models_folder, run_time)
    model_path = version_path(models_folder, version)
    baseline_path, reports_path = (
        storage.join(models_folder, "_runs", version, name)
        for name in ("baseline", "reports")
    )
    version_info = {"model_version": version, "training_commit": training_commit}
    training_run = train(
        spark,
        data_path,
        model_path,
        baseline_path,
        reports_path,
        hybrid=hybrid,
        **version_info,
    )
    _write_model_card(spark, data_path, models_folder, training_run, run_time)
    return recommend(spark, requests_path, models_folder, logs_folder, version=version)


def promote(
    spark: SparkSession, models_folder: str, version: str, *, stage: str = "stable"
) -> None:
    """Verify a model version and promote it to a stage. To roll back, promote an earlier version to default."""
    if not verify_model(spark, version_path(models_folder, version)):
        raise RuntimeError(f"Version {version} is missing or damaged")
    Registry(spark, models_folder).assign(version, stage)


def _with_stage_versions(outcomes_df: DataFrame) -> DataFrame:
    """Add the version assigned to each stage after every command.

    Commands are bucketed into ranges of ``command_no``. Each row takes the latest assignment so far in its own
    range, falling back to the latest from any earlier range.
    """
    stages = ("candidate", "stable", "default")
    n_ranges = get_target_parallelism(outcomes_df.sparkSession)
    bounds = outcomes_df.approxQuantile(
        "command_no", [i / n_ranges for i in range(n_ranges)], 0.1 / n_ranges
    )
    bounds_below = F.filter(
        lit(bounds).cast("array<double>"), lambda bound: bound < col("command_no")
    )
    bucketed_df = outcomes_df.withColumn("range", size(bounds_below))

    def latest_assignment(stage: str) -> Column:
        is_assigned = (col("outcome") == "applied") & (col("stage") == stage)
        return F.max(when(is_assigned, struct("command_no", "model_version")))

    range_latest_df = bucketed_df.groupBy("range").agg(
        *(latest_assignment(stage).alias(stage) for stage in stages)
    )
    propagated_df = range_latest_df.withColumn(
        "range", explode(sequence(col("range") + 1, lit(n_ranges + 1)))
    )
    initial_state_df = propagated_df.groupBy("range").agg(
        *(F.max(stage).alias(stage) for stage in stages)
    )
    running_window = Window.partitionBy("range").orderBy("command_no")
    stage_versions = {
        f"{stage}_version": coalesce(
            latest_assignment(stage).over(running_window), stage
        )["model_version"]
        for stage in stages
    }
    return (
        bucketed_df.join(broadcast(initial_state_df), "range", "left")
        .withColumns(stage_versions)
        .drop("range", *stages)
    )


def apply_release_commands(
    spark: SparkSession, commands_path: str, models_folder: str
) -> DataFrame:
    """Apply a table of promotion commands in order, and return each outcome with the resulting version per stage.

    A command with an invalid stage, an unknown version or a model that fails verification is rejected and has no
    effect. Commands with the same number are applied together; if they target the same stage, the highest version wins.
    """
    models_df = inspect_models(spark, models_folder).select(
        "model_version", "n_users", "n_movies", "is_valid"
    )
    commands = (
        spark.read.schema(COMMAND_SCHEMA)
        .parquet(commands_path)
        .join(models_df, "model_version", "left")
    )
    is_valid_stage = coalesce(col("stage").isin(*STAGES), lit(False))
    outcome = (
        when(~is_valid_stage, "bad_stage")
        .when(isnull("is_valid"), "unknown_version")
        .when(~col("is_valid"), "invalid_model")
        .otherwise("applied")
    )
    size_cols = (
        when(is_valid_stage, col(name)).alias(name) for name in ("n_users", "n_movies")
    )
    outcomes_df = materialize(
        commands.select(
            "command_no", "stage", "model_version", outcome.alias("outcome"), *size_cols
        )
    )
    report_df = materialize(_with_stage_versions(outcomes_df))
    Registry(spark, models_folder).assign_all(outcomes_df.filter("outcome = 'applied'"))
    return report_df
