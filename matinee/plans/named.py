"""Discover and run named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matinee.plans import (
    bronze,
    drift,
    experiments,
    features,
    layers,
    metadata,
    scoring,
    serving,
    training,
    watch_through,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        bronze,
        layers,
        metadata,
        features,
        training,
        scoring,
        serving,
        drift,
        watch_through,
        experiments,
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, *, output_path: str | None = None
) -> DataFrame | None:
    """Run a named query on a data directory and return the result, or write it as Parquet if ``output_path`` is set."""
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"Unknown query {name!r}; expected one of {', '.join(queries)}"
        )
    result_df = queries[name](spark, data_dir)
    if output_path is None:
        return result_df
    result_df.write.parquet(output_path)
    return None
