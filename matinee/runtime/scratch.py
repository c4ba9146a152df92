"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from matinee.runtime import storage


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="matinee-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    path = storage.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = storage.get_file_system(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it and to truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def held_for_now() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames until the context exits.

    Use it instead of :func:`materialize` when results must be released, as in a streaming micro-batch.
    """
    with ExitStack() as stack:

        def persist(frame: DataFrame) -> DataFrame:
            stack.callback(frame.unpersist)
            return frame.persist()

        yield persist


@contextmanager
def held_blocks() -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that persists RDDs until the context exits; see :func:`held_for_now`."""
    with ExitStack() as stack:

        def persist(rdd: RDD) -> RDD:
            stack.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        yield persist


class RollingCheckpoint:
    """Checkpoints the state of an iterative job, keeping only the latest copy to bound storage use."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, prefix)
        self._saves = 0

    def save(self, state_df: DataFrame) -> DataFrame:
        """Write the next state and read it back. This invalidates the DataFrame returned by the previous call."""
        previous_path, path = (
            storage.join(self._folder, f"state-{self._saves + offset}")
            for offset in (0, 1)
        )
        state_df.write.option("parquet.enable.dictionary", "false").parquet(path)
        if self._saves:
            fs, hadoop_path = storage.get_file_system(self._spark, previous_path)
            fs.delete(hadoop_path, True)
        self._saves += 1
        return self._spark.read.schema(state_df.schema).parquet(path)
