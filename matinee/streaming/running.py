"""Run a streaming query until all available data is processed or a shutdown is requested."""

from __future__ import annotations

import signal
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def _stop_on_signals(stop: threading.Event) -> Iterator[None]:
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set()) for signum in signals
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _await_end_of_batch(query: StreamingQuery) -> None:
    """Wait for the current micro-batch to finish. Stopping mid-batch is safe, but discards the work done so far."""
    last_progress = query.lastProgress
    while query.status["isTriggerActive"] and query.lastProgress == last_progress:
        if query.awaitTermination(0.2):
            return


def run_until_stopped(
    writer: DataStreamWriter, every_seconds: float, stop: threading.Event | None = None
) -> None:
    """Trigger a micro-batch every ``every_seconds`` until SIGINT or SIGTERM is received or ``stop`` is set.

    The in-flight batch completes before the query stops.
    """
    stop = stop or threading.Event()
    query = writer.trigger(
        processingTime=f"{round(every_seconds * 1000)} milliseconds"
    ).start()
    try:
        with _stop_on_signals(stop):
            while not stop.is_set() and not query.awaitTermination(1):
                pass
        _await_end_of_batch(query)
    finally:
        query.stop()


def run(
    writer: DataStreamWriter,
    every_seconds: float | None = None,
    stop: threading.Event | None = None,
) -> None:
    """Process all available data and return. If ``every_seconds`` is given, call :func:`run_until_stopped` first."""
    if every_seconds is not None:
        run_until_stopped(writer, every_seconds, stop)
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def alongside(
    spark: SparkSession,
    writer: DataStreamWriter,
    every_seconds: float,
    stop: threading.Event,
) -> Iterator[None]:
    """Run a stream in a background thread during the ``with`` block, then stop it and process any remaining data.

    ``stop`` is set when either the stream or the block ends.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(spark)(run), writer, every_seconds, stop
        )
        future.add_done_callback(lambda _: stop.set())
        try:
            yield
        finally:
            stop.set()
    future.result()
