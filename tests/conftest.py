from __future__ import annotations

import os
import pickle
from unittest import mock

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession. Its time zone is deliberately far from UTC, since no result should depend on it."""
    return (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )


@pytest.fixture(scope="session", autouse=True)
def portable_broadcasts():
    """Reject broadcasts that reference a matinee class. Local workers can import it, but cluster executors cannot."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc: SparkContext, value: object):
        references_library = b"matinee." in pickle.dumps(value)
        assert (
            not references_library
        ), "Executors without the library could not read this broadcast"
        return original_broadcast(sc, value)

    with mock.patch.object(SparkContext, "broadcast", checked_broadcast):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def settings(spark):
    """Override Spark session configs for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
