"""Training runs: split, fit, save, evaluate and report."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from matinee.functions.numbers import finite
from matinee.functions.times import utc_date
from matinee.jobs import drift
from matinee.models.evaluation import CUTOFFS, evaluate
from matinee.models.hybrid import (
    HybridSettings,
    fit_hybrid,
    validate_pairs,
    compute_validation_errors,
)
from matinee.models.neural import NeuralSettings, fit_neural
from matinee.models.recommenders import Recommender
from matinee.models.store import (
    BYTES_PER_MIB,
    load_model,
    open_model_store,
    replace_model,
    verify_model,
)
from matinee.models.svd import SvdSettings, fit_svd
from matinee.operators import splits
from matinee.operators.interactions import (
    PAIR_KEYS,
    normalize_interactions,
    filter_valid_ratings,
    find_time_column,
    time_order,
)
from matinee.operators.joins import union_by_name
from matinee.operators.silver import quality_report
from matinee.runtime import storage
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.frames import collect_records
from matinee.runtime.scratch import materialize
from matinee.sources.interactions import read_interactions, read_user_movie_table

MODEL_TYPES = ("hybrid", "svd")
VALIDATION_RECORD = "_validation.json"


def describe_split(split_df: DataFrame) -> dict[str, Any]:
    """Return the row count of each split and the UTC date range of the training rows."""
    is_train = col("split") != "test"
    train_ts = when(is_train, col("ts"))
    count_exprs = (
        count_if(col("split") == name).alias(f"n_{name}")
        for name in ("fit", "validation", "test")
    )
    date_range_exprs = (
        coalesce(utc_date(agg_fn(train_ts)).cast("string"), lit("unknown")).alias(name)
        for name, agg_fn in (("window_start", F.min), ("window_end", F.max))
    )
    return collect_records(
        split_df.agg(
            count_if(is_train).alias("n_train"), *count_exprs, *date_range_exprs
        )
    )[0]


def _run_data_checks(
    interactions_df: DataFrame, baseline_folder: str, reports_folder: str
) -> dict[str, Any]:
    """Write the data quality report and, if a baseline exists, the drift report."""
    spark = interactions_df.sparkSession
    (quality,) = collect_records(
        quality_report(interactions_df, filter_valid_ratings(interactions_df))
    )
    storage.write_json(
        spark, storage.join(reports_folder, "quality_report.json"), quality
    )
    if not drift.has_baseline(spark, baseline_folder):
        return {"quality": quality, "drift": None}
    report_path = storage.join(reports_folder, "drift_report.json")
    return {
        "quality": quality,
        "drift": drift.check_drift(interactions_df, baseline_folder, report_path),
    }


def train(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    baseline_folder: str,
    reports_folder: str,
    *,
    model_type: str = "hybrid",
    hybrid: HybridSettings = HybridSettings(),
    svd: SvdSettings = SvdSettings(),
    test_share: float = splits.TEST_FRACTION,
    cutoffs: Sequence[int] = CUTOFFS,
    model_version: str | None = None,
    training_commit: str | None = None,
) -> dict[str, Any]:
    """Train a recommender on older ratings, evaluate it on newer ones, and save the model and its reports.

    Tables without a time column are split randomly. If a drift baseline exists, the data is checked against it; drift
    is reported but does not fail the run. Evaluation uses the model reloaded from storage. The training rows become
    the new baseline only if the saved model passes verification.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(
            f"Unknown model type {model_type!r}; expected one of {MODEL_TYPES}"
        )
    start_time = time.monotonic()
    raw_df = read_user_movie_table(spark, data_path)
    interactions_df = normalize_interactions(raw_df)
    order = (
        time_order(interactions_df)
        if find_time_column(raw_df)
        else splits.random_order(interactions_df)
    )
    split_fn = (
        splits.split_rows if model_type == "svd" else splits.split_with_validation
    )
    # The split is a deterministic predicate, so each step can read only the columns it needs from the source files.
    split_df = split_fn(filter_valid_ratings(interactions_df), test_share, order)
    train_df = split_df.filter(col("split") != "test")
    if train_df.isEmpty():
        raise ValueError(f"{data_path} has too few rated rows to train on")

    def fit_and_save() -> dict[str, Any]:
        fit_result = (
            fit_svd(train_df, svd)
            if model_type == "svd"
            else fit_hybrid(train_df, hybrid)
        )
        card = replace(
            fit_result.model.card,
            model_version=model_version,
            training_commit=training_commit,
        )
        replace_model(replace(fit_result.model, card=card), model_path)
        return fit_result.diagnostics()

    checks, diagnostics, split_stats, baseline = run_concurrently(
        spark,
        lambda: _run_data_checks(interactions_df, baseline_folder, reports_folder),
        fit_and_save,
        lambda: describe_split(split_df),
        lambda: drift.prepare_baseline(train_df),
    )
    saved_model = load_model(spark, model_path)
    metrics, description, is_valid = run_concurrently(
        spark,
        lambda: collect_records(
            evaluate(saved_model, splits.rows_of(split_df, "test"), cutoffs)
        ),
        saved_model.describe,
        lambda: verify_model(spark, model_path),
    )
    if not is_valid:
        raise RuntimeError(f"The model at {model_path} failed verification")
    drift.publish_baseline(baseline, baseline_folder)
    report = {
        **checks,
        "split": split_stats,
        "model": {
            **description,
            "size_mib": storage.size_bytes(spark, model_path) / BYTES_PER_MIB,
        },
        "fit": diagnostics,
        "evaluation": metrics,
        "seconds": time.monotonic() - start_time,
    }
    storage.write_json(
        spark, storage.join(reports_folder, "training_report.json"), report
    )
    return report


def train_with_validation(
    spark: SparkSession,
    data_path: str,
    validation_path: str,
    model_path: str,
    *,
    hybrid: HybridSettings = HybridSettings(),
) -> DataFrame:
    """Train the hybrid recommender on all ratings and validate the saved model on a separate ratings table.

    The validation table needs only ``user_id``, ``movie_id`` and ``rating``, and does not affect the model. Returns
    the errors for each validation pair. The model's ``_validation.json`` records the training row count, the number
    of usable validation rows (those whose user and movie are known to the model) and the error over those rows.
    """
    validation_df = read_user_movie_table(spark, validation_path, "rating")
    fit_result = fit_hybrid(
        filter_valid_ratings(read_interactions(spark, data_path)).withColumn(
            "split", lit("fit")
        ),
        hybrid,
    )
    replace_model(fit_result.model, model_path)
    ratings_df = validation_df.select(
        *PAIR_KEYS, finite(col("rating").try_cast("double")).alias("rating")
    )
    errors_df, is_valid = run_concurrently(
        spark,
        lambda: materialize(validate_pairs(load_model(spark, model_path), ratings_df)),
        lambda: verify_model(spark, model_path),
    )
    if not is_valid:
        raise RuntimeError(f"The model at {model_path} failed verification")
    record = {
        "validation_path": validation_path,
        "n_fit": fit_result.history[-1]["n_fit"],
        **compute_validation_errors(errors_df),
    }
    storage.write_json(spark, storage.join(model_path, VALIDATION_RECORD), record)
    return errors_df


def train_neural(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    *,
    settings: NeuralSettings = NeuralSettings(),
) -> list[dict[str, Any]]:
    """Train the neural recommender on all ratings, save it with its encoders and return the loss per epoch."""
    model, history = fit_neural(
        filter_valid_ratings(read_interactions(spark, data_path)), settings
    )
    model.save(model_path)
    return history


def evaluate_versions(
    spark: SparkSession,
    models_folder: str,
    ratings_path: str,
    report_path: str,
    *,
    versions: Sequence[str] = ("default",),
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute error, precision and recall of saved models on newer ratings, and report them with model size stats."""
    model_store = open_model_store(spark, models_folder, store_content=True)
    test_df = read_user_movie_table(spark, ratings_path)
    models = [model_store.load(version) for version in versions]

    def evaluate_model(model: Recommender) -> DataFrame:
        version = lit(model.card.model_version).cast("string")
        return materialize(
            evaluate(model, test_df, cutoffs).withColumn("model_version", version)
        )

    metrics_df = union_by_name(
        run_concurrently(spark, *(partial(evaluate_model, model) for model in models))
    )
    report = {
        "models": run_concurrently(spark, *(model.describe for model in models)),
        "evaluation": collect_records(metrics_df),
    }
    storage.write_json(spark, report_path, report)
    return metrics_df
