"""Copy a data directory, deliberately injecting synthetic corrupt values that still respect each table's keys."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    *(
        "log_lines",
        "watch_events",
        "rating_events",
        "request_events",
        "interactions",
        "metadata_cache",
    ),
    *(
        "api_responses",
        "serve_requests",
        "service_logs",
        "model_cards",
        "model_users",
        "model_movies",
    ),
)
EDGE_CASE_IDS = [
    "",
    " ",
    "user_7",
    "a,b",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "A\tB",
    "o'x\"",
    "7",
    "07",
    "all",
]
EDGE_CASE_DATES = [
    (1850, 1, 1),
    (1969, 12, 28),
    (1970, 1, 1),
    (2024, 12, 16),
    (2025, 4, 3),
    (2025, 4, 10),
    (2100, 1, 1),
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5, 1e6, 3.25, None]
EDGE_CASE_LISTS = [
    "",
    ",",
    "[[]]",
    " [A] ",
    "[A],[B]",
    "a|b,\xa0é ,\n x\ny ",
    "7, all",
    None,
]
JSON_FIELD_VALUES = [
    None,
    "",
    " 12 ",
    "+5",
    "1e3",
    ".5",
    True,
    [],
    {},
    [1, "A", None, " B "],
    0,
    -0.5,
    12345,
    "['A',' b']",
]
INSERTIONS = [",", "/", "=", " ", "\xa0", "\n", "Z", " GET /rate/q=4", " result: "]

REPLACEMENTS = {
    **dict.fromkeys(["user_id", "movie_id", "raw_user_id", "entity_id"], EDGE_CASE_IDS),
    **dict.fromkeys(["genres", "result_raw"], EDGE_CASE_LISTS),
    "ts": [datetime(*day, tzinfo=UTC) for day in EDGE_CASE_DATES],
    "rating": [0, -3, 9, None],
}


def _mutate_json(rng: random.Random, text: str, values: list) -> str:
    try:
        record = json.loads(text)
        record[rng.choice(list(record))] = rng.choice(values)
    except (ValueError, TypeError, IndexError):
        return rng.choice(["[]", "12", '"x"', " null ", "{}"])
    return rng.choice(
        [json.dumps(record)] * 9 + [text + text, f"{text} x", f"[{text}]"]
    )


def _mutate_value(rng: random.Random, table_name: str, field: pa.Field, value):
    if table_name.startswith("model_"):
        return (
            [math.nan] * len(value)
            if field.name == "factors" and rng.random() < 0.03
            else value
        )
    if field.name in ("doc", "body", "line") and value and rng.random() < 0.3:
        if table_name != "log_lines":
            return _mutate_json(
                rng,
                value,
                [None] if table_name == "service_logs" else JSON_FIELD_VALUES,
            )
        pos = rng.randrange(len(value))
        return value[:pos] + rng.choice(INSERTIONS) + value[pos + rng.randrange(2) :]
    choices = (
        EDGE_CASE_NUMBERS
        if field.type == pa.float64()
        else REPLACEMENTS.get(field.name)
    )
    return rng.choice(choices) if choices and rng.random() < 0.05 else value


def write_mutated_copy(source: Path, target: Path, seed: int = 3) -> None:
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        columns = [
            [
                _mutate_value(rng, name, field, value)
                for value in table[field.name].to_pylist()
            ]
            for field in table.schema
        ]
        pq.write_table(pa.table(columns, table.schema), target / f"{name}.parquet")
