"""The bronze layer: parsed events stored as Parquet, partitioned by event type."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from fractions import Fraction
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    endswith,
    input_file_name,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    startswith,
    substring_index,
    xxhash64,
)

from matinee.functions.times import as_utc, utc_date
from matinee.operators.joins import union_by_name
from matinee.operators.ordering import first_n_conditions, with_row_index
from matinee.operators.parsing import EVENT_TYPES
from matinee.runtime import storage
from matinee.runtime.frames import input_files, create_local_df
from matinee.runtime.scratch import materialize
from matinee.sources.file_table import FileIndex, file_key, list_external_file_versions
from matinee.sources.landing import StagedWriter
from matinee.sources.tables import stream_table
from matinee.sources.topic import PartitionOffsets

EVENT_SCHEMAS = {
    "watch": "ts timestamp, user_id string, movie_id string, minute int",
    "rating": "ts timestamp, user_id string, movie_id string, rating int",
    "request": "ts timestamp, user_id string, status string, response_ms string, result_raw string",
}
_PARSED_SCHEMA = (
    "msg_offset bigint, event_type string, ts timestamp, user_id string, movie_id string, minute int, rating int, "
    "status string, response_ms string, result_raw string"
)
_LOADED_SCHEMA = f"{_PARSED_SCHEMA}, load string, event_date date"
_STREAMED_SCHEMA = f"{_PARSED_SCHEMA}, dt date, hour int"

DEFAULT_FILE_SAMPLE_FRACTION = 0.3

_LOADED = "loaded"
_STREAMED = "streamed"
_IMPORTED = "imported"
_FILE_INDEX_DIR = "_files"
_PARQUET_MAGIC = b"PAR1"
_MAX_EMPTY_FILE_BYTES = 1 << 16


def _column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _imported_folders(event_type: str) -> list[str]:
    return [f"{event_type}_events", f"{event_type}_events.parquet"]


def _ingested_folders(event_type: str) -> list[str]:
    return [f"{source}/event_type={event_type}" for source in (_LOADED, _STREAMED)]


def _decode_file_paths(files_df: DataFrame) -> list[str]:
    """Collect and URL-decode file paths. Spark lists files as encoded URIs but expects plain paths when reading."""
    return [unquote(row["path"]) for row in files_df.select("path").collect()]


@dataclass(frozen=True)
class Bronze:
    """Reads and writes a bronze layer directory.

    Batch loads are written to ``loaded/event_type=<type>/load=<time>/event_date=<day>/<type>_<time>*`` and streaming
    output to ``streamed/event_type=<type>``. Imported files may be at any depth under ``<type>_events`` or
    ``<type>_events.parquet``. Reads cover all three sources, and an event type with no files reads as empty. A batch
    load or micro-batch becomes visible only after it is committed.

    With ``skip_unreadable``, corrupt files are skipped instead of failing the job. ``period`` is a file pruning hint,
    not a row filter: loaded and streamed files with no events in that range are skipped. Imported files are pruned
    too, once :meth:`index_imports` has indexed them.
    """

    spark: SparkSession
    folder: str
    skip_unreadable: bool = False
    period: tuple[datetime, datetime] | None = None

    def _scan(
        self, paths: str | Sequence[str], schema: str, recursive: bool
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "ignoreCorruptFiles", self.skip_unreadable
        )
        return reader.load(paths, "parquet", recursiveFileLookup=recursive)

    @property
    def stream_folder(self) -> str:
        return storage.join(self.folder, _STREAMED)

    @property
    def progress_folder(self) -> str:
        return storage.join(self.folder, "_progress")

    def _existing(self, *names: str) -> list[str]:
        paths = (storage.join(self.folder, name) for name in names)
        return [path for path in paths if storage.exists(self.spark, path)]

    @property
    def _loads(self) -> StagedWriter:
        return StagedWriter(
            self.spark,
            storage.join(self.folder, _LOADED),
            storage.join(self.folder, "_loads"),
        )

    def _file_table(self, source: str) -> FileIndex:
        """Return the file index for a source. Each source has its own so that they can be updated concurrently."""
        return FileIndex(self.spark, storage.join(self.folder, _FILE_INDEX_DIR, source))

    @property
    def _file_tables(self) -> list[FileIndex]:
        return [self._file_table(source) for source in (_LOADED, _STREAMED, _IMPORTED)]

    def _scans(self, event_type: str, subdirs: Sequence[str]) -> list[DataFrame]:
        return [
            self._scan(path, EVENT_SCHEMAS[event_type], recursive=True)
            for path in self._existing(*subdirs)
        ]

    def _scans_of_files(self, event_type: str, files_df: DataFrame) -> list[DataFrame]:
        paths = _decode_file_paths(files_df)
        return (
            [self._scan(paths, EVENT_SCHEMAS[event_type], recursive=True)]
            if paths
            else []
        )

    def _paths(self, scans: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(
            [create_local_df(self.spark, [], "path string"), *map(input_files, scans)]
        )

    def _keyed_files(self, event_type: str) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return listings (``path`` and ``file`` key) of the files that may be indexed, and scans of the rest."""
        ingested_scans = self._scans(event_type, _ingested_folders(event_type))
        listings = (
            [self._paths(ingested_scans).select("path", file_key("path"))]
            if ingested_scans
            else []
        )
        import_dirs = self._existing(*_imported_folders(event_type))
        if import_dirs and self._existing(f"{_FILE_INDEX_DIR}/{_IMPORTED}"):
            return [*listings, list_external_file_versions(self.spark, import_dirs)], []
        return listings, self._scans(event_type, _imported_folders(event_type))

    def _with_coverage(self, listings: Sequence[DataFrame]) -> DataFrame:
        coverage_df = union_by_name(
            [file_index.coverage(*self.period) for file_index in self._file_tables]
        )
        return union_by_name(listings).join(coverage_df, "file", "left")

    def index_imports(self, event_type: str) -> None:
        """Index the imported files that were added or modified since the last call. No other files are read."""
        if import_dirs := self._existing(*_imported_folders(event_type)):
            file_index = self._file_table(_IMPORTED)
            unindexed_df = materialize(
                list_external_file_versions(self.spark, import_dirs).join(
                    file_index.read(), "file", "left_anti"
                )
            )
            for scan in self._scans_of_files(event_type, unindexed_df):
                file_index.add_editions(unindexed_df, scan)

    def calendar(self, event_type: str) -> DataFrame:
        """Return ``n_files``, ``n_rows``, ``first_ts`` and ``last_ts`` per ``event_date``.

        The statistics cover indexed files only and are computed without reading any data files.
        """
        current_files_df = union_by_name(
            [
                create_local_df(self.spark, [], "file string"),
                *self._keyed_files(event_type)[0],
            ]
        )
        stats_df = union_by_name(
            [file_index.read() for file_index in self._file_tables]
        ).join(current_files_df, "file", "left_semi")
        return stats_df.groupBy(lit(event_type).alias("event_type"), "event_date").agg(
            count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    def read(self, event_type: str, files_df: DataFrame | None = None) -> DataFrame:
        """Read events of one type. If ``files_df``, a subset of :meth:`files`, is given, only those files are read."""
        schema = EVENT_SCHEMAS[event_type]
        if files_df is not None:
            scans = self._scans_of_files(event_type, files_df)
        elif self.period:
            listings, scans = self._keyed_files(event_type)
            if listings:
                candidate_files_df = self._with_coverage(listings).filter(
                    "`overlaps` IS NOT FALSE"
                )
                scans += self._scans_of_files(event_type, candidate_files_df)
        else:
            scans = self._scans(
                event_type,
                [*_ingested_folders(event_type), *_imported_folders(event_type)],
            )
        columns = [f"'{event_type}' AS event_type", *_column_names(schema)]
        return union_by_name(
            [
                scan.selectExpr(*columns)
                for scan in scans or [create_local_df(self.spark, [], schema)]
            ]
        )

    def events(self, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
        """Union events of several types into one DataFrame. Columns missing from a type are null."""
        return union_by_name([self.read(event_type) for event_type in event_types])

    def count_outside_period(self, event_type: str) -> int:
        """Count events outside ``period``. An indexed file is read only if a period boundary splits one of its days."""
        (listings, scans), count_dfs = self._keyed_files(event_type), []
        if listings:
            files_df = self._with_coverage(listings)
            scans += self._scans_of_files(
                event_type, files_df.filter(isnull("rows_outside"))
            )
            count_dfs.append(files_df.select("rows_outside"))
        is_in_period = col("ts").between(*map(as_utc, self.period))
        count_dfs += [
            scan.filter(~is_in_period | isnull("ts")).selectExpr("1L AS rows_outside")
            for scan in scans
        ]
        return (
            union_by_name(count_dfs)
            .selectExpr("zeroifnull(sum(rows_outside))")
            .first()[0]
            if count_dfs
            else 0
        )

    def follow(self, event_type: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream events of one type: existing files first, then new files from any source as they arrive.

        A single file source globs all of the type's directories, and the glob is re-evaluated for each micro-batch.
        The directories therefore need not exist when the stream starts or restarts.
        """
        subdirs = ",".join(
            [*_imported_folders(event_type), *_ingested_folders(event_type)]
        )
        pattern = storage.join(storage.escape_glob(self.folder), f"{{{subdirs}}}")
        return stream_table(
            self.spark, pattern, EVENT_SCHEMAS[event_type], files_per_batch
        )

    def ingested(self) -> DataFrame:
        """Read ingested events with their offset and ``load_stamp`` (batch) or arrival ``dt`` and ``hour`` (stream)."""
        scans = [
            create_local_df(self.spark, [], f"{_STREAMED_SCHEMA}, load_stamp string")
        ]
        scans += [
            self._scan(path, _STREAMED_SCHEMA, recursive=False)
            for path in self._existing(_STREAMED)
        ]
        for path in self._existing(_LOADED):
            loaded_df = self._scan(path, _LOADED_SCHEMA, recursive=False)
            scans.append(
                loaded_df.select(
                    *_column_names(_PARSED_SCHEMA),
                    substring_index("load", "_", 2).alias("load_stamp"),
                )
            )
        return union_by_name(scans)

    def files(self, event_type: str) -> DataFrame:
        """Return the ``path`` of every file of one event type."""
        return self._paths(
            self._scans(
                event_type,
                [*_imported_folders(event_type), *_ingested_folders(event_type)],
            )
        )

    def inventory(self, event_type: str) -> DataFrame:
        """Return each file's row count, time range and membership in :func:`latest_files` and :func:`sample_files`."""
        files_df = self.files(event_type)
        stats_df = (
            self.read(event_type)
            .select(input_file_name().alias("path"), "ts")
            .groupBy("path")
            .agg(
                count("*").alias("n_rows"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        return (
            files_df.join(
                latest_files(files_df).withColumn("in_latest", lit(True)),
                "path",
                "left",
            )
            .join(
                sample_files(files_df).withColumn("sampled", lit(True)), "path", "left"
            )
            .join(stats_df, "path", "left")
            .fillna({"in_latest": False, "sampled": False, "n_rows": 0})
        )

    def count_unreadable(self, event_type: str) -> int:
        """Count files with no readable Parquet footer. The scan selects no data columns, so it decodes only footers."""
        nonempty_files_df = (
            replace(self, skip_unreadable=True)
            .read(event_type)
            .select(input_file_name().alias("path"))
        )
        zero_row_paths = _decode_file_paths(
            self.files(event_type).join(
                nonempty_files_df.distinct(), "path", "left_anti"
            )
        )
        if not zero_row_paths:
            return 0
        magic = lit(_PARQUET_MAGIC)
        small_files_df = (
            self.spark.read.format("binaryFile")
            .load(zero_row_paths)
            .filter(col("length") <= _MAX_EMPTY_FILE_BYTES)
        )
        return (
            len(zero_row_paths)
            - small_files_df.filter(
                startswith("content", magic) & endswith("content", magic)
            ).count()
        )

    def _position_after(self, load_number: int) -> PartitionOffsets:
        return (self._loads.record(load_number) or {"end": {}})["end"]

    def loaded_position(self) -> PartitionOffsets:
        """Return the latest topic offsets recorded by batch loads, after recovering any partially published load."""
        self._loads.recover()
        return self._position_after(self._loads.next_number() - 1)

    def _name_by_type(self, staging_dir: str) -> None:
        """Prefix each staged file name with its event type, since one write cannot set a prefix per partition."""
        fs, pattern = storage.get_file_system(
            self.spark, storage.escape_glob(staging_dir) + "/*/*/*/*.parquet"
        )
        for file_path in [status.getPath() for status in fs.globStatus(pattern)]:
            partition_dir = file_path.getParent().toString()
            event_type = partition_dir.rpartition("/event_type=")[2].partition("/")[0]
            storage.move(
                self.spark,
                file_path.toString(),
                storage.join(partition_dir, f"{event_type}_{file_path.getName()}"),
            )

    @contextmanager
    def loading(
        self,
        events_df: DataFrame,
        run_time: datetime,
        end_offsets: PartitionOffsets | None = None,
    ) -> Iterator[None]:
        """Stage parsed events as one load up to ``end_offsets``, and commit it if the context exits without error."""
        self._loads.recover()
        load_number = self._loads.next_number()
        load_id = f"{as_utc(run_time):%Y%m%d_%H%M%S}_{load_number:06d}"
        output_df = events_df.withColumns(
            {"load": lit(load_id), "event_date": utc_date("ts")}
        )
        writer = output_df.hint("rebalance", "event_type", "event_date").write.option(
            "mapreduce.output.basename", load_id
        )
        with self._loads.attempt(
            load_number, end=end_offsets or self._position_after(load_number - 1)
        ) as staging_dir:
            writer.parquet(
                staging_dir, partitionBy=["event_type", "load", "event_date"]
            )
            self._name_by_type(staging_dir)
            self._file_table(_LOADED).add(staging_dir)
            yield

    def append(
        self,
        events_df: DataFrame,
        run_time: datetime,
        end_offsets: PartitionOffsets | None = None,
    ) -> None:
        """Append parsed events as one load; see :meth:`loading`."""
        with self.loading(events_df, run_time, end_offsets):
            pass

    def batch_writer(self, *partition_cols: str) -> Callable[[DataFrame, int], None]:
        """Return an idempotent ``foreachBatch`` function that writes each micro-batch exactly once, even on replay."""
        staged_writer = StagedWriter(
            self.spark,
            self.stream_folder,
            storage.join(self.progress_folder, "landing"),
        )
        file_index = self._file_table(_STREAMED)

        def write_batch(events_df: DataFrame, batch_id: int) -> None:
            if staged_writer.record(batch_id):
                staged_writer.recover()
                return
            with staged_writer.attempt(batch_id) as staging_dir:
                events_df.write.parquet(
                    staging_dir, partitionBy=["event_type", *partition_cols]
                )
                file_index.add(staging_dir)

        return write_batch


def latest_files(files_df: DataFrame, n: int = 10_000) -> DataFrame:
    """Return the ``n`` most recent files by the load or arrival time in their paths, breaking ties by path."""
    time_partition = regexp_extract(
        "path", "/(load=[0-9_]+|dt=[0-9-]+(?:/hour=[0-9]+)?)/", 1
    )
    return files_df.orderBy(
        regexp_replace(time_partition, "[^0-9]", "").desc(), desc("path")
    ).limit(n)


def sample_files(
    files_df: DataFrame,
    fraction: float = DEFAULT_FILE_SAMPLE_FRACTION,
    seed: int = 42,
    sampling_threshold: int = 100,
) -> DataFrame:
    """Return a uniform random sample of the files, or all of them if there are at most ``sampling_threshold``.

    Sampling hashes each file's index in path order, so it is reproducible for a copy of the layer in another directory.
    """
    n_files = files_df.count()
    if n_files <= sampling_threshold:
        return files_df
    sample_size = max(1, math.floor(n_files * Fraction(str(fraction))))
    indexed_df = with_row_index(files_df, ["path"], "place")
    (is_sampled,) = first_n_conditions(
        indexed_df, [xxhash64(lit(seed), "place")], [sample_size], n_files
    )
    return indexed_df.filter(is_sampled).drop("place")
