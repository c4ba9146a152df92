"""Spark session setup for the CLI. Library functions also accept a user-supplied session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Tracking the state row count only feeds a metric and costs an extra read per write.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE chooses broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The legacy INT96 encoding has no min/max statistics, which prevents row group skipping on time range filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state has one entry per user-movie pair, which is too large for the JVM heap.
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "matinee") -> SparkSession:
    """Return the active session, or create one using the recommended settings for any config not already set."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # Intermediate results are stored as checkpoints, which Spark does not clean up by default.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    spark = builder.getOrCreate()
    submitted_conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for streams started in this context, unless a provider is already set."""
    with ExitStack() as stack:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            for key, value in _ROCKSDB_SETTINGS.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                    stack.callback(spark.conf.unset, key)
        yield
