"""Model registry that tracks which saved model version is assigned to each stage."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, struct

from matinee.functions.times import as_utc
from matinee.operators.joins import union_by_name
from matinee.runtime import storage
from matinee.runtime.frames import create_local_df

# candidate: latest trained model; default: served when no version is specified; stable: approved for long-term use.
STAGES = ("candidate", "default", "stable")

_BATCH = "batch"
_ASSIGNMENT_SCHEMA = "model_version string, stage string, assigned_at string, entry_no int, command_no bigint"


def version_for(run_time: datetime) -> str:
    """Return the model version name for a run at ``run_time``."""
    return f"recsys-{as_utc(run_time):%Y%m%d-%H%M}"


def _validate_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; expected one of {STAGES}")


@dataclass(frozen=True)
class Registry:
    """Append-only log of stage assignments, stored alongside the models.

    Assigning a stage writes one small JSON file and moves no model data, so it is atomic and can be rolled back by
    reassigning the previous version. A batch of assignments is written as one table and committed by one such file.
    """

    spark: SparkSession
    models_folder: str

    @property
    def _folder(self) -> str:
        return storage.join(self.models_folder, "_registry")

    def _entries(self) -> list[str]:
        return [
            name
            for name in storage.children(self.spark, self._folder)
            if name.endswith(".json")
        ]

    def _read(self, name: str) -> dict[str, Any]:
        return storage.read_json(self.spark, storage.join(self._folder, name))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(storage.join(self._folder, name))

    def _add(self, entry_type: str, entry: dict[str, Any]) -> None:
        name = f"{len(self._entries()):08d}-{entry_type}.json"
        storage.create_json_atomically(
            self.spark,
            storage.join(self._folder, name),
            {**entry, "assigned_at": datetime.now(UTC)},
        )

    def assign(self, version: str, stage: str) -> None:
        _validate_stage(stage)
        self._add(stage, {"model_version": version, "stage": stage})

    def assign_all(self, assignments: DataFrame) -> None:
        """Atomically record ``(command_no, stage, model_version)`` rows, ordered by command number, then version."""
        table_name = f"{_BATCH}-{uuid.uuid4().hex}"
        latest_version = F.max(struct("command_no", "model_version"))["model_version"]
        version_by_stage = dict(
            assignments.groupBy("stage").agg(latest_version).collect()
        )
        for stage in version_by_stage:
            _validate_stage(stage)
        if version_by_stage:
            assignments.select("command_no", "stage", "model_version").write.parquet(
                storage.join(self._folder, table_name)
            )
            self._add(_BATCH, {"table": table_name, "holders": version_by_stage})

    def history(self) -> DataFrame:
        """Return all assignments, newest first. Batch tables can be large, so they are not collected to the driver."""
        entries = [
            {**self._read(name), "entry_no": entry_no}
            for entry_no, name in enumerate(self._entries())
        ]
        single_entries_df = create_local_df(
            self.spark,
            [entry for entry in entries if "table" not in entry],
            _ASSIGNMENT_SCHEMA,
        )
        batch_dfs = (
            self._table(entry["table"]).withColumns(
                {name: lit(entry[name]) for name in ("assigned_at", "entry_no")}
            )
            for entry in entries
            if "table" in entry
        )
        sort_keys = desc("entry_no"), desc("command_no"), desc("model_version"), "stage"
        return (
            union_by_name([single_entries_df, *batch_dfs])
            .orderBy(*sort_keys)
            .drop("entry_no", "command_no")
        )

    def holder(self, stage: str) -> str | None:
        """Return the version most recently assigned to ``stage``, or None if there is none."""
        for name in reversed(self._entries()):
            if name.endswith(f"-{_BATCH}.json"):
                if stage in (version_by_stage := self._read(name)["holders"]):
                    return version_by_stage[stage]
            elif name.endswith(f"-{stage}.json"):
                return self._read(name)["model_version"]
        return None
