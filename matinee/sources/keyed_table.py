"""A Parquet table with upsert support, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.operators.joins import salted_lookup_join
from matinee.operators.ordering import keep_last
from matinee.runtime import storage
from matinee.runtime.frames import create_local_df

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-(changes|full)")
# The overhead of opening a version is roughly the cost of reading this many bytes.
_SMALLEST_VERSION_BYTES = 4 << 20


class KeyedTable:
    """A merge-on-read table: each upsert writes a numbered delta version, and reads return the latest row per key.

    A version is committed once its marker exists, so failed writes are invisible and rewriting a committed version is
    a no-op. Using a stream's batch ID as the version therefore applies a replayed batch exactly once. When there are
    ``compact_after`` versions and the deltas have reached half the size of the last full snapshot, the upsert compacts
    the table into a new snapshot instead. This bounds read amplification at a constant amortized cost per changed row.

    Only versions written by this instance are ever deleted. Use :meth:`superseded` to list those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, _version bigint"
        self._keys = list(keys)
        self._compact_after = compact_after
        self._written: list[str] = []

    def _live_versions(self, before: int | None = None) -> dict[int, str]:
        """Return the committed versions and their paths, newest first, back to the latest full snapshot."""
        live_versions = {}
        for match in filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                reversed(storage.children(self._spark, self._folder)),
            ),
        ):
            version = int(match[1])
            path = storage.join(self._folder, match[0])
            if (before is None or version < before) and storage.exists(
                self._spark, storage.join(path, _COMMIT_MARKER)
            ):
                live_versions[version] = path
                if match[2] == "full":
                    break
        return live_versions

    def _stored(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*versions.values())

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_last(df, self._keys, ["_version"])

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those ``before`` a version, optionally only for the distinct ``matching`` keys."""
        versions = self._live_versions(before)
        df = self._stored(versions)
        if matching is not None:
            df = salted_lookup_join(df, matching, matching.columns, "left_semi")
        return (self._newest(df) if len(versions) > 1 else df).select(*df.columns[:-1])

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows by key and commit them as ``version``, which defaults to the next version."""
        live_versions = self._live_versions()
        next_version = max(live_versions, default=-1) + 1
        if version is None:
            version = next_version
        elif version < next_version:
            return
        df = df.withColumn("_version", lit(version).cast("long"))
        version_type = "changes"
        if len(live_versions) >= self._compact_after and self._is_mostly_changes(
            live_versions
        ):
            df = self._newest(df.unionByName(self._stored(live_versions)))
            version_type = "full"
        path = storage.join(self._folder, f"v{version:012d}-{version_type}")
        df.write.mode("overwrite").parquet(path)
        storage.write_text(self._spark, storage.join(path, _COMMIT_MARKER), "")
        if version_type == "full":
            self._remove_own_versions_before(min(live_versions.values()))
        self._written.append(path)

    def superseded(self) -> list[str]:
        """List the version folders superseded by a later snapshot, for cleanup by a retention policy."""
        oldest_live_path = min(self._live_versions().values(), default="")
        version_dirs = filter(
            _VERSION_DIR_PATTERN.fullmatch, storage.children(self._spark, self._folder)
        )
        return [
            path
            for name in version_dirs
            if (path := storage.join(self._folder, name)) < oldest_live_path
        ]

    def _is_mostly_changes(self, live_versions: dict[int, str]) -> bool:
        *delta_sizes, base_size = (
            storage.size_bytes(self._spark, path) for path in live_versions.values()
        )
        return (
            not delta_sizes
            or 2 * sum(max(size, _SMALLEST_VERSION_BYTES) for size in delta_sizes)
            >= base_size
        )

    def _remove_own_versions_before(self, oldest_retained_path: str) -> None:
        """Delete this instance's older versions. The generation just compacted is kept for in-flight readers."""
        while self._written and self._written[0] < oldest_retained_path:
            fs, hadoop_path = storage.get_file_system(self._spark, self._written.pop(0))
            fs.delete(hadoop_path, True)
