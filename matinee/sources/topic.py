"""Read the activity topic as rows of ``msg_offset``, ``received_at`` and ``line``.

A source is either ``kafka://<servers>/<topic>``, which requires Spark's Kafka connector on the classpath, or the path
to a Parquet archive of the topic.
"""

from __future__ import annotations

import json
from contextlib import closing
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8

from matinee.functions.times import as_utc
from matinee.runtime import storage
from matinee.sources.tables import read_for_parsing, stream_table

TOPIC_SCHEMA = "msg_offset bigint, received_at timestamp, line string"
EARLIEST, LATEST = "earliest", "latest"

PartitionOffsets = dict[str, int]
"""The next offset per partition. An archive has the single partition '0'; a missing entry means the earliest offset."""

_KAFKA_SCHEME = "kafka://"
_ARCHIVE_PARTITION = "0"


def kafka_options(
    source: str,
    start: PartitionOffsets | str | None = None,
    end: PartitionOffsets | None = None,
) -> dict[str, str]:
    """Build reader options from ``start`` (offsets, 'earliest' or 'latest') to ``end``. Offsets need all partitions."""
    servers, _, topic = source.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected {_KAFKA_SCHEME}<servers>/<topic>, not {source!r}")
    starting_offsets = (
        json.dumps({topic: start})
        if start and isinstance(start, dict)
        else start or EARLIEST
    )
    end_options = {} if end is None else {"endingOffsets": json.dumps({topic: end})}
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        **end_options,
    }


def kafka_batching_options(
    batch_size: int | None, flush_size: int | None, flush_seconds: float | None
) -> dict[str, str]:
    """Build Kafka options that cap the batch size and trigger on message count or delay, whichever is reached first."""
    options = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
    if flush_size and flush_seconds:
        options["minOffsetsPerTrigger"] = str(min(flush_size, batch_size or flush_size))
        options["maxTriggerDelay"] = f"{round(1000 * flush_seconds)}ms"
    return options


def from_kafka(messages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert Kafka records to the topic schema. Invalid UTF-8 bytes are replaced rather than failing the job."""
    return messages_df.select(
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
        *passthrough_cols,
    )


def is_before_offsets(position: PartitionOffsets) -> Column:
    """Return a predicate for rows whose ``msg_offset`` is below the given offset for their ``partition``."""
    is_before = lit(False)
    for partition, offset in position.items():
        is_before |= (col("partition") == int(partition)) & (col("msg_offset") < offset)
    return is_before


def _kafka_messages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.read.format("kafka").options(**options).load()


def _kafka_bounds(
    spark: SparkSession, source: str
) -> tuple[PartitionOffsets, PartitionOffsets]:
    """Query the brokers for start and end offsets using the Spark connector's Kafka client. No messages are fetched."""
    options, jvm = kafka_options(source), spark._jvm
    deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
    consumer = getattr(jvm, "org.apache.kafka.clients.consumer.KafkaConsumer")(
        {
            "bootstrap.servers": options["kafka.bootstrap.servers"],
            "key.deserializer": deserializer,
            "value.deserializer": deserializer,
        }
    )
    with closing(consumer):
        topic_partition_cls = getattr(jvm, "org.apache.kafka.common.TopicPartition")
        partitions = [
            topic_partition_cls(info.topic(), info.partition())
            for info in consumer.partitionsFor(options["subscribe"])
        ]
        bounds = consumer.beginningOffsets(partitions), consumer.endOffsets(partitions)
        return tuple(
            {str(tp.partition()): offsets[tp] for tp in partitions}
            for offsets in bounds
        )


def get_offset_bounds(
    spark: SparkSession, source: str
) -> tuple[PartitionOffsets, PartitionOffsets]:
    """Return the current start and end offsets of each partition."""
    if source.startswith(_KAFKA_SCHEME):
        return _kafka_bounds(spark, source)
    archive_df = spark.read.schema(TOPIC_SCHEMA).parquet(source)
    min_offset, max_offset = archive_df.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    return (
        ({}, {})
        if min_offset is None
        else ({_ARCHIVE_PARTITION: min_offset}, {_ARCHIVE_PARTITION: max_offset + 1})
    )


def fill_missing_partitions(
    spark: SparkSession, source: str, position: PartitionOffsets
) -> PartitionOffsets:
    """Default missing partitions to their earliest offsets, since Kafka requires an offset for every partition."""
    return (
        _kafka_bounds(spark, source)[0] | position
        if source.startswith(_KAFKA_SCHEME)
        else position
    )


def _from_archive(rows: DataFrame, start: PartitionOffsets) -> DataFrame:
    return rows.withColumn("partition", lit(int(_ARCHIVE_PARTITION))).filter(
        ~is_before_offsets(start)
    )


def read_topic_with_partition(
    spark: SparkSession,
    source: str,
    start: PartitionOffsets,
    end: PartitionOffsets | None = None,
) -> DataFrame:
    """Read an offset range of the topic, including the ``partition`` column. Only that range is fetched from Kafka."""
    if not source.startswith(_KAFKA_SCHEME):
        rows = _from_archive(read_for_parsing(spark, source, TOPIC_SCHEMA), start)
        return rows if end is None else rows.filter(is_before_offsets(end))
    start = fill_missing_partitions(spark, source, start)
    options = kafka_options(source, start, None if end is None else start | end)
    return from_kafka(_kafka_messages(spark, options), "partition")


def read_topic(
    spark: SparkSession,
    source: str,
    start: PartitionOffsets | None = None,
    end: PartitionOffsets | None = None,
) -> DataFrame:
    """Read all messages currently in the topic, or those between the ``start`` and ``end`` offsets."""
    return read_topic_with_partition(spark, source, start or {}, end).drop("partition")


def get_end_offsets(
    spark: SparkSession,
    source: str,
    start: PartitionOffsets,
    at: datetime | None = None,
) -> PartitionOffsets:
    """Return the offsets just past the last messages (received before ``at``, if given), never below ``start``."""
    if at is None:
        return start | {
            partition: max(end, start.get(partition, end))
            for partition, end in get_offset_bounds(spark, source)[1].items()
        }
    received_df = read_topic_with_partition(spark, source, start).filter(
        col("received_at") < as_utc(at)
    )
    return start | {
        str(partition): max_offset + 1
        for partition, max_offset in received_df.groupBy("partition")
        .max("msg_offset")
        .collect()
    }


def resolve_start_offsets(
    spark: SparkSession, source: str, start: str, progress_folder: str
) -> PartitionOffsets | str:
    """Resolve a stream's starting offsets from 'earliest', 'latest', an offset, or per-partition offsets as JSON.

    The first result is saved in the checkpoint folder and reused on every restart, regardless of ``start``.
    """
    offsets_path = storage.join(progress_folder, "start.json")
    if not storage.exists(spark, offsets_path):
        if start == LATEST:
            position = (
                LATEST
                if source.startswith(_KAFKA_SCHEME)
                else get_end_offsets(spark, source, {})
            )
        else:
            position = {} if start == EARLIEST else json.loads(str(start))
        storage.create_json_atomically(
            spark,
            offsets_path,
            {_ARCHIVE_PARTITION: position} if isinstance(position, int) else position,
        )
    return storage.read_json(spark, offsets_path)


def stream_topic(
    spark: SparkSession,
    source: str,
    batch_size: int | None = None,
    start: PartitionOffsets | str | None = None,
    flush_size: int | None = None,
    flush_seconds: float | None = None,
) -> DataFrame:
    """Stream the topic from the result of :func:`resolve_start_offsets`, batched by :func:`kafka_batching_options`.

    For an archive, ``batch_size`` counts files, and batches are never delayed to wait for more data.
    """
    if not source.startswith(_KAFKA_SCHEME):
        return _from_archive(
            stream_table(spark, source, TOPIC_SCHEMA, batch_size), start or {}
        ).drop("partition")
    options = kafka_options(source, start) | kafka_batching_options(
        batch_size, flush_size, flush_seconds
    )
    return from_kafka(spark.readStream.format("kafka").options(**options).load())
