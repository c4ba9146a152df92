"""Jobs that serve batches of requests, write serving logs and trace the lineage of logged requests."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.models import serving
from matinee.models.ranking import explode_ranked_lists
from matinee.models.recommenders import SvdModel
from matinee.models.store import open_model_store
from matinee.operators import prediction_log, tracking
from matinee.operators.joins import find_hot_keys
from matinee.operators.requests import (
    DEFAULT_LIST_LENGTH,
    REQUEST_SCHEMA,
    build_malformed_request_records,
    validate_requests,
)
from matinee.runtime import storage
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import materialize
from matinee.sources.interactions import read_user_movie_table
from matinee.sources.logs import UTC_TIMESTAMP_FORMAT, log_writer, read_log
from matinee.sources.tables import read_for_parsing

log = logging.getLogger(__name__)

_INFERENCE_SCHEMA = (
    "model_version string, users bigint, items bigint, score_sum double, "
    "min_ms double, mean_ms double, p95_ms double, max_ms double, requests_per_second double"
)


def screen_requests(
    spark: SparkSession, requests_path: str, logs_folder: str
) -> DataFrame:
    """Validate a table of requests, and append malformed ones to the 'malformed' log with the rejection reason."""
    requests = materialize(
        validate_requests(read_for_parsing(spark, requests_path, REQUEST_SCHEMA))
    )
    log_writer(build_malformed_request_records(requests)).save(
        storage.join(logs_folder, "malformed")
    )
    return requests


def recommend_all(
    spark: SparkSession,
    models_folder: str,
    output_path: str,
    *,
    version: str = "default",
    n: int = DEFAULT_LIST_LENGTH,
    recall: float | None = None,
) -> None:
    """Write the top-N movies for every user in a saved model. For SVD models, ``recall`` trades accuracy for speed."""
    model = open_model_store(spark, models_folder).load(version)
    if recall is not None and not isinstance(model, SvdModel):
        raise ValueError("Only an SVD model can rank approximately")
    recommendations = (
        model.top_movies(n)
        if recall is None
        else model.approximate_top_movies(n, recall)
    )
    explode_ranked_lists(recommendations).write.mode("overwrite").parquet(output_path)


def predict(
    spark: SparkSession,
    pairs_path: str,
    models_folder: str,
    output_path: str,
    *,
    version: str = "default",
) -> None:
    """Score a table of user-movie pairs with a saved model, and write the pairs with their predicted ratings."""
    model = open_model_store(spark, models_folder).load(version)
    pairs = read_user_movie_table(spark, pairs_path)
    model.predict(pairs, hot_users=find_hot_keys(pairs, "user_id")).write.mode(
        "overwrite"
    ).parquet(output_path)


def recommend(
    spark: SparkSession,
    requests_path: str,
    models_folder: str,
    logs_folder: str,
    *,
    version: str = "default",
) -> DataFrame:
    """Serve a table of requests with a saved model, and append responses to the date-partitioned 'prediction' log."""
    model = open_model_store(spark, models_folder).load(version)
    requests, _ = run_concurrently(
        spark,
        lambda: screen_requests(spark, requests_path, logs_folder),
        model.get_ready,
    )
    responses = serving.serve_requests(requests, model)
    predictions = serving.build_prediction_records(
        responses, model.card, run_id=uuid.uuid4().hex
    )
    log_writer(predictions, UTC_TIMESTAMP_FORMAT).partitionBy("dt").save(
        storage.join(logs_folder, "prediction")
    )
    return responses


def recommend_by_arm(
    spark: SparkSession,
    requests_path: str,
    models_folder: str,
    version_a: str,
    version_b: str,
    logs_folder: str,
) -> DataFrame:
    """Serve each request with the model for the user's experiment arm, and append the responses to the 'ab' log.

    If one model is missing, all requests fall back to the other.
    """
    model_store = open_model_store(spark, models_folder, store_content=True)
    models = {}
    for arm, version in {"A": version_a, "B": version_b}.items():
        try:
            models[arm] = model_store.load(version)
        except FileNotFoundError as exc:
            log.warning("Arm %s has no model: %s", arm, exc)
    if not models:
        raise FileNotFoundError(
            f"Neither {version_a!r} nor {version_b!r} is in {models_folder}"
        )
    warmup_tasks = (model.get_ready for model in models.values())
    requests, *_ = run_concurrently(
        spark, lambda: screen_requests(spark, requests_path, logs_folder), *warmup_tasks
    )
    responses = serving.serve_requests_by_arm(requests, models)
    log_requests(responses, logs_folder)
    return tracking.build_request_records(responses, "request_no")


def report_latency(spark: SparkSession, logs_folder: str) -> DataFrame:
    """Summarise response times by model version for the 'prediction' log, and by arm for the 'ab' log."""
    log_dfs = (
        read_log(spark, storage.join(logs_folder, name), name)
        for name in ("prediction", "ab")
    )
    return prediction_log.summarize_response_times(*log_dfs)


def time_models(
    spark: SparkSession,
    models_folder: str,
    report_path: str,
    *,
    versions: Sequence[str] = ("default",),
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Benchmark the inference latency of saved models per recommendation list, and report it with their descriptions.

    Each model generates a list for each of its users; models with no users are omitted from the returned DataFrame.
    Models run sequentially to avoid CPU contention. A missing version fails the job before any benchmark starts.
    """
    model_store = open_model_store(spark, models_folder, store_content=True)
    models = [model_store.load(version) for version in versions]
    timings = [
        {
            "model_version": model.card.model_version,
            **serving.measure_inference_times(model, n),
        }
        for model in models
    ]
    descriptions = run_concurrently(spark, *(model.describe for model in models))
    report = [
        {**description, "inference": timing}
        for description, timing in zip(descriptions, timings)
    ]
    storage.write_json(spark, report_path, {"list_length": n, "models": report})
    return create_local_df(
        spark, [timing for timing in timings if timing["users"]], _INFERENCE_SCHEMA
    )


def log_requests(served_requests: DataFrame, logs_folder: str) -> None:
    """Append served requests to the 'ab' log."""
    log_writer(tracking.build_request_records(served_requests)).save(
        storage.join(logs_folder, "ab")
    )


def log_responses(events: DataFrame, logs_folder: str) -> None:
    """Route impression, watch, interaction and feedback events by ``event_type`` and append them to their logs."""

    def append_events(event_type: str, log_name: str) -> None:
        records = tracking.build_response_records(
            events.filter(col("event_type") == event_type), event_type
        )
        log_writer(records).save(storage.join(logs_folder, log_name))

    run_concurrently(
        events.sparkSession,
        *(
            partial(append_events, *route)
            for route in tracking.LOG_NAME_BY_EVENT_TYPE.items()
        ),
    )


class Trace(NamedTuple):
    """The traced requests, and any requested ids that were not found in the logs."""

    requests: DataFrame
    not_found: list[str]


def trace(
    spark: SparkSession,
    log_location: str,
    models_folder: str,
    *,
    request_ids: Sequence[str] | None = None,
) -> Trace:
    """Trace all requests in the prediction log, or only the given ids, to their model, commit and training data."""
    log_df = read_log(spark, log_location, "prediction")
    model_cards = open_model_store(spark, models_folder).cards()
    if request_ids is None:
        return Trace(prediction_log.trace_requests(log_df, model_cards), [])
    request_ids_df = create_local_df(
        spark,
        [{"request_id": request_id} for request_id in set(request_ids)],
        "request_id string",
    )
    traced_df = materialize(
        prediction_log.trace_requests(log_df, model_cards, request_ids_df)
    )
    not_found = sorted(
        set(request_ids)
        - {row["request_id"] for row in traced_df.select("request_id").collect()}
    )
    if not_found:
        log.warning("These requests are in no log: %s", ", ".join(not_found))
    return Trace(traced_df, not_found)
