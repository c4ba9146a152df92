"""Builders for small test inputs. All IDs, log lines and documents are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.operators.interactions import normalize_interactions
from matinee.runtime.frames import collect_records
from matinee.sources.bronze import EVENT_SCHEMAS
from matinee.sources.logs import ARCHIVE_SCHEMA

START = datetime(2025, 4, 3, tzinfo=UTC)
RATINGS_SCHEMA = "row_no bigint, user_id string, movie_id string, rating double"


def time_at(**offset: float) -> datetime:
    """Return a timestamp offset from Thursday, 2025-04-03, midnight UTC."""
    return START + timedelta(**offset)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_table(schema, rows), schema)


def write_parquet_file(path: Path, schema: str, rows: list[tuple]) -> str:
    """Write a single Parquet file atomically."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_table(schema, rows), temp_path)
    return str(temp_path.rename(path))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def single_row(df: DataFrame) -> dict:
    (row,) = collect_records(df)
    return row


def ratings(spark: SparkSession, triples: list[tuple]) -> DataFrame:
    return normalize_interactions(
        make_df(
            spark,
            RATINGS_SCHEMA,
            [(row_no, *triple) for row_no, triple in enumerate(triples)],
        )
    )


def make_watch_events(
    user_id: str, movie_id: str, minutes: int, start: datetime = START
) -> list[tuple]:
    return [
        (start + timedelta(minutes=minute), user_id, movie_id, minute)
        for minute in range(minutes)
    ]


def make_request_event(user_id: str, result: str | None, ts: datetime = START) -> tuple:
    return ts, user_id, "200", "10", result


def write_bronze(bronze_dir: Path, name: str = "part", **events: list[tuple]) -> str:
    for event_type, rows in events.items():
        write_parquet_file(
            bronze_dir / f"{event_type}_events" / f"{name}.parquet",
            EVENT_SCHEMAS[event_type],
            rows,
        )
    return str(bronze_dir)


def as_line(record: dict | str | None) -> str | None:
    return json.dumps(record) if isinstance(record, dict) else record


def log_lines(
    spark: SparkSession, log_name: str, records: list[dict | str | None]
) -> DataFrame:
    rows = [
        (i, log_name, f"{log_name}.jsonl", as_line(record))
        for i, record in enumerate(records)
    ]
    return make_df(spark, ARCHIVE_SCHEMA, rows)


def make_synthetic_ratings(
    n_rows: int, n_users: int = 60, n_movies: int = 40, hot_share: float = 0.0
) -> list[tuple]:
    """Generate ratings from user and movie biases plus two latent factors.

    To simulate key skew, one user and one movie each account for ``hot_share`` of the rows.
    """
    rng = np.random.default_rng(7)
    users, movies = (rng.integers(size, size=n_rows) for size in (n_users, n_movies))
    users[rng.random(n_rows) < hot_share] = 0
    movies[rng.random(n_rows) < hot_share] = 0
    user_factors = rng.normal(0, 0.6, (n_users, 3))[users]
    movie_factors = rng.normal(0, 0.6, (n_movies, 3))[movies]
    raw_ratings = (
        3
        + user_factors[:, 0]
        + movie_factors[:, 0]
        + (user_factors * movie_factors)[:, 1:].sum(axis=1)
        + rng.normal(0, 0.2, n_rows)
    )
    rounded_ratings = np.clip(np.rint(raw_ratings * 2) / 2, 1, 5)
    return [
        (f"{user + 1}", f"m{movie}", float(rating))
        for user, movie, rating in zip(users, movies, rounded_ratings)
    ]
