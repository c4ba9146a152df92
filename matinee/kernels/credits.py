"""Track the watch attributed to each user-movie pair's impressions, updating Spark's state store as events arrive."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

# Each bucket's state is a JSON list with one row of running totals per user-movie pair.
STATE_SCHEMA = "totals string"
TOTAL_SCHEMA = "user_id string, movie_id string, minutes bigint, first_micros bigint"
CHANGE_SCHEMA = "user_id string, movie_id string, first_micros bigint, credit bigint"

_CHANGE_COLUMNS = pd.Index(["user_id", "movie_id", "first_micros", "credit"])


def partial_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``TOTAL_SCHEMA`` rows by pair within each batch, so hot keys send fewer rows to the state store."""
    for batch in batches:
        grouped = pa.table(batch).group_by(["user_id", "movie_id"], use_threads=False)
        totals = grouped.aggregate([("minutes", "sum"), ("first_micros", "min")])
        yield from totals.rename_columns(batch.schema.names).to_batches()


def revise(
    totals: Iterator[pd.DataFrame], state: GroupState, min_minutes: float
) -> Iterator[pd.DataFrame]:
    """Merge partial totals into a bucket's state and emit change records.

    A pair's first watch is emitted with ``credit`` 1 once its total reaches ``min_minutes``, and retracted with -1
    if an earlier watch arrives late.
    """
    state_rows = json.loads(state.get[0]) if state.exists else []
    totals_by_pair = {
        (user_id, movie_id): (minutes, first_ts)
        for user_id, movie_id, minutes, first_ts in state_rows
    }
    previously_emitted = {}
    for user_id, movie_id, new_minutes, new_ts, *_ in (
        row for pdf in totals for row in pdf.to_numpy().tolist()
    ):
        minutes, first_ts = totals_by_pair.get((user_id, movie_id), (0, None))
        previously_emitted.setdefault(
            (user_id, movie_id), first_ts if minutes >= min_minutes else None
        )
        totals_by_pair[user_id, movie_id] = minutes + new_minutes, (
            new_ts if first_ts is None else min(first_ts, new_ts)
        )
    state.update(
        (
            json.dumps(
                [pair + total for pair, total in totals_by_pair.items()],
                separators=(",", ":"),
            ),
        )
    )

    changes = []
    for pair, previous_ts in previously_emitted.items():
        minutes, first_ts = totals_by_pair[pair]
        if minutes >= min_minutes and first_ts != previous_ts:
            retractions = [] if previous_ts is None else [(*pair, previous_ts, -1)]
            changes += [*retractions, (*pair, first_ts, 1)]
    if changes:
        yield pd.DataFrame(changes, columns=_CHANGE_COLUMNS)
