"""Storage for monitoring gauges, with one current value per metric name and label set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    format_string,
    map_entries,
    map_from_entries,
    regexp_replace,
    sort_array,
    transform,
)

from matinee.sources.keyed_table import KeyedTable

GAUGE_SCHEMA = "metric string, labels map<string, string>, value double"

# Spark cannot group by a map column, so labels are stored as a sorted array of entries.
_STORED_SCHEMA = (
    "metric string, labels array<struct<key string, value string>>, value double"
)


class MetricStore:
    """Stores gauges in a folder. Jobs that publish to the same folder must not run concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _STORED_SCHEMA, ["metric", "labels"])

    def publish(self, gauges_df: DataFrame) -> None:
        """Upsert the given gauges, leaving all others unchanged."""
        self._table.upsert(
            gauges_df.select(
                "metric", sort_array(map_entries("labels")).alias("labels"), "value"
            )
        )

    def gauges(self) -> DataFrame:
        return self._table.read().withColumn("labels", map_from_entries("labels"))

    def exposition(self) -> DataFrame:
        """Return one ``line`` per gauge in the Prometheus text exposition format."""

        def format_label(entry: Column) -> Column:
            escaped = regexp_replace(
                regexp_replace(entry["value"], r'["\\]', r"\\$0"), "\n", r"\\n"
            )
            return format_string('%s="%s"', entry["key"], escaped)

        labels = array_join(transform("labels", format_label), ",")
        return self._table.read().select(
            format_string("%s{%s} %s", "metric", labels, "value").alias("line")
        )
