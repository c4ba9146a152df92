"""Command-line interface with one subcommand per job. Arguments are derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from matinee.jobs import (
    drift,
    experiments,
    ingest,
    layers,
    metadata,
    monitoring,
    releases,
    serving,
    training,
    watch_through,
)
from matinee.plans.named import run_query
from matinee.runtime.session import get_session
from matinee.streaming import jobs as streaming

log = logging.getLogger("matinee")

JOBS: tuple[Callable[..., Any], ...] = (
    ingest.ingest,
    ingest.load_new_events,
    ingest.index_bronze,
    ingest.scan_range,
    layers.build_silver,
    layers.build_gold,
    layers.build_all_layers,
    layers.build_features,
    metadata.refresh_cache,
    metadata.report_quality,
    training.train,
    training.train_with_validation,
    training.train_neural,
    training.evaluate_versions,
    releases.retrain,
    releases.train_and_serve,
    releases.promote,
    releases.apply_release_commands,
    serving.predict,
    serving.recommend_all,
    serving.recommend,
    serving.recommend_by_arm,
    serving.report_latency,
    serving.time_models,
    serving.trace,
    drift.profile,
    drift.report_drift,
    drift.publish_drift,
    monitoring.export_gauges,
    watch_through.report_watch_through,
    watch_through.publish_weekly_watch_through,
    experiments.report_experiment,
    experiments.compare_watch_through,
    streaming.stream_bronze,
    streaming.stream_silver,
    streaming.stream_watch_minutes,
    streaming.stream_watch_through,
    streaming.stream_logs_to_watch_through,
    streaming.stream_arm_counters,
    streaming.stream_recommend,
    run_query,
)


def _apply_overrides(settings: Any, overrides: dict[str, Any]) -> Any:
    """Return a copy of a settings dataclass with the overrides applied recursively."""
    nested = {
        name: _apply_overrides(getattr(settings, name), override)
        for name, override in overrides.items()
        if isinstance(override, dict)
    }
    return replace(settings, **overrides | nested)


def _get_argparse_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Return the argparse options for a parameter's type. Settings are passed as JSON, and None as 'none'."""
    param_type = parameter.annotation
    is_optional = NoneType in get_args(param_type)
    if is_optional:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}

    def value(text: str) -> Any:
        if is_optional and text == "none":
            return None
        if is_dataclass(param_type):
            return _apply_overrides(parameter.default, json.loads(text))
        return (
            param_type.fromisoformat(text)
            if param_type in (date, datetime)
            else param_type(text)
        )

    return {"type": value}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "matinee", description="The data work of a movie recommender, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            arg_options = _get_argparse_options(parameter)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **arg_options,
                )
    return parser


def _print_result(result: Any) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, tuple):
        for name, value in result._asdict().items():
            _print_result(value if isinstance(value, DataFrame) else {name: value})
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print its result and return the exit code: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _print_result(job(get_session(f"matinee {job.__name__}"), **options))
    except Exception:
        log.exception("%s failed", job.__name__)
        return 1
    return 0
