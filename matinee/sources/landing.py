"""Staged writes that expose only committed files in the target folder.

Data is written to a staging folder that readers ignore, committed with a small JSON record, and only then moved into
place. Readers therefore need no transaction log, and the target works as an ordinary streaming file source. Atomic
directory renames are not required: the next writer completes any interrupted move.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from matinee.runtime import storage


@dataclass(frozen=True)
class StagedWriter:
    """Commits numbered writes to ``target``. Commit records and staged files go in ``work``, on the same filesystem."""

    spark: SparkSession
    target: str
    work: str

    def _record_path(self, commit_number: int) -> str:
        return storage.join(self.work, "commits", f"{commit_number:012d}.json")

    def _staged(self, *path_parts: str) -> str:
        return storage.join(self.work, "staging", *path_parts)

    def next_number(self) -> int:
        """Return the last commit number plus one, or 0 if there are no commits."""
        names = storage.children(self.spark, storage.join(self.work, "commits"))
        return max(
            (
                int(name.removesuffix(".json")) + 1
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def record(self, commit_number: int) -> dict[str, Any] | None:
        """Return a write's commit record, or None if it was never committed."""
        path = self._record_path(commit_number)
        return (
            storage.read_json(self.spark, path)
            if storage.exists(self.spark, path)
            else None
        )

    def recover(self) -> None:
        """Finish moving the files of committed writes. Files from failed writes remain in staging."""
        for attempt_id in storage.children(self.spark, self._staged()):
            if (self.record(int(attempt_id.partition("-")[0])) or {}).get(
                "attempt"
            ) == attempt_id:
                self._move_contents(self._staged(attempt_id), self.target)

    @contextmanager
    def attempt(self, commit_number: int, **commit_metadata: Any) -> Iterator[str]:
        """Yield a new staging folder, and commit it with ``commit_metadata`` if the block succeeds.

        If two attempts share a commit number, the second to commit fails.
        """
        attempt_id = f"{commit_number}-{uuid.uuid4().hex}"
        yield self._staged(attempt_id)
        storage.create_json_atomically(
            self.spark,
            self._record_path(commit_number),
            {"attempt": attempt_id, **commit_metadata},
        )
        self._move_contents(self._staged(attempt_id), self.target)
        fs, staging_path = storage.get_file_system(self.spark, self._staged(attempt_id))
        fs.delete(staging_path, True)

    def _move_contents(self, source_dir: str, target_dir: str) -> None:
        """Move entries that are missing from the target, and recursively merge folders that already exist."""
        for name in storage.children(self.spark, source_dir):
            if name.startswith(("_", ".")):
                continue
            source_path = storage.join(source_dir, name)
            target_path = storage.join(target_dir, name)
            fs, hadoop_path = storage.get_file_system(self.spark, target_path)
            if not fs.exists(hadoop_path):
                storage.move(self.spark, source_path, target_path)
            elif fs.getFileStatus(hadoop_path).isDirectory():
                self._move_contents(source_path, target_path)
