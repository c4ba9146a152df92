"""Tables maintained incrementally by upserting the rows that each micro-batch changes.

Per-key state lives in Spark's state store, so the cost of a batch depends on its size rather than on the full history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_micros, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from matinee.functions.times import utc_date
from matinee.kernels import credits
from matinee.operators import online_metrics, silver, watch_through
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.parsing import parse_events
from matinee.operators.silver import SilverRules
from matinee.operators.watch_through import WatchRule
from matinee.runtime import storage
from matinee.runtime.frames import create_local_df, collect_records
from matinee.runtime.scratch import materialize
from matinee.sources.keyed_table import KeyedTable

_WATCH_TOTALS_SCHEMA = "user_id string, movie_id string, watch_minutes bigint, first_ts timestamp, last_ts timestamp"
_DAILY_WATCH_THROUGH_SCHEMA = (
    "event_date date, impressions bigint, watched_through bigint, watch_minutes bigint"
)
# State is keyed by bucket, so a stream cannot resume from its checkpoint with a different bucket count.
_PAIR_BUCKETS = 1 << 14


class LiveTable(ABC):
    """Base class for streaming tables. The checkpoint and data share one folder, and batch replays are idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.progress_folder = storage.join(folder, "progress")

    def _keyed(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self._spark, storage.join(self._folder, name), schema, keys)

    def _writer(self, rows: DataFrame, mode: str = "update") -> DataStreamWriter:
        stream_writer = rows.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress_folder
        )
        return stream_writer.foreachBatch(self.apply)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the underlying tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the latest batch."""


class LiveWatchMinutes(LiveTable):
    """Watch minutes, first and last watch time, and whether the minimum watch time is met, per user-movie pair."""

    def __init__(self, spark: SparkSession, folder: str, rule: WatchRule = WatchRule()):
        super().__init__(spark, folder)
        self._rule = rule
        self._pairs = self._keyed("pairs", _WATCH_TOTALS_SCHEMA, PAIR_KEYS)

    def writer(self, watches_df: DataFrame) -> DataStreamWriter:
        return self._writer(watch_through.aggregate_watches(watches_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Rows are running totals, not increments, so upserting a replayed batch is idempotent.
        self._pairs.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._pairs.read().withColumn(
            "qualified", self._rule.is_long_enough("watch_minutes")
        )


class LiveArmCounters(LiveTable):
    """Daily request counts, failure counts and latency per experiment arm."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "model string, request_date date, total_requests bigint, failed_requests bigint, "
            "avg_response_ms double, slow_requests bigint"
        )
        self._counters = self._keyed("counters", schema, ["model", "request_date"])

    def writer(self, request_lines_df: DataFrame) -> DataStreamWriter:
        return self._writer(online_metrics.compute_daily_arm_counters(request_lines_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counters.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._counters.read()


class LiveSilver(LiveTable):
    """The silver table, updated incrementally from the topic instead of being rebuilt.

    Aggregates are stored for all user-movie pairs, including unwatched and sparse ones. Silver rules apply at read
    time, so an early rating counts once its watch event arrives, and a filtered pair reappears once it qualifies.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: SilverRules = SilverRules()
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._history = self._keyed("history", silver.PAIR_FACTS_SCHEMA, PAIR_KEYS)
        self._streamed = self._keyed("pairs", silver.PAIR_FACTS_SCHEMA, PAIR_KEYS)

    def writer(self, history_df: DataFrame, lines_df: DataFrame) -> DataStreamWriter:
        """Bootstrap from the bronze events in ``history_df`` (first run only) and return a writer for ``lines_df``."""
        self._history.upsert(silver.pair_facts(history_df), version=0)
        return self._writer(
            silver.pair_facts(
                parse_events(lines_df.select("line"), ["watch", "rating"])
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._streamed.upsert(batch_df)

    def read(self) -> DataFrame:
        pair_facts_df = silver.merge_pair_facts(
            self._history.read().unionByName(self._streamed.read())
        )
        return silver.silver_table(materialize(pair_facts_df), self._rules)


class LiveWatchThrough(LiveTable):
    """Daily watch-through, updated as late request and watch events arrive.

    State tracks the watch minutes and first watch time of each user-movie pair. A pair emits a changelog record once
    it meets the minimum watch time, and retracts it if an earlier watch arrives. A stream-stream join matches every
    record with every impression of its pair exactly once, regardless of arrival order. The summed credits therefore
    reflect the pair's latest record.

    Passing one state row to Python costs as much as updating hundreds of pairs. Pair totals therefore share state
    rows, bucketed by a hash of user and movie, which also avoids skew from a hot user or movie.
    """

    def __init__(self, spark: SparkSession, folder: str, rule: WatchRule = WatchRule()):
        super().__init__(spark, folder)
        self._rule = rule
        self._days = self._keyed("days", _DAILY_WATCH_THROUGH_SCHEMA, ["event_date"])

    def _announcements(self, watched: DataFrame) -> DataFrame:
        watch_values_df = watched.selectExpr(
            *PAIR_KEYS,
            "bigint(minute IS NOT NULL) AS minutes",
            "unix_micros(ts) AS first_micros",
        )
        partial_totals_df = watch_values_df.mapInArrow(
            credits.partial_totals, credits.TOTAL_SCHEMA
        )
        by_bucket = partial_totals_df.withColumn(
            "bucket", pmod(xxhash64(*PAIR_KEYS), lit(_PAIR_BUCKETS))
        ).groupBy("bucket")
        update_state = partial(credits.revise, min_minutes=self._rule.min_minutes)
        changelog_df = by_bucket.applyInPandasWithState(
            lambda _, totals, state: update_state(totals, state),
            credits.CHANGE_SCHEMA,
            credits.STATE_SCHEMA,
            "append",
            "NoTimeout",
        )
        return changelog_df.withColumn(
            "first_watch_ts", timestamp_micros("first_micros")
        )

    def writer(self, requests_df: DataFrame, watches_df: DataFrame) -> DataStreamWriter:
        impressions_df = watch_through.explode_impressions(
            requests_df.where(watch_through.has_valid_timestamp())
        ).drop("position")
        watched = watches_df.where(watch_through.has_valid_timestamp())
        joined_df = impressions_df.join(
            self._announcements(watched.dropna(subset=PAIR_KEYS)), PAIR_KEYS
        )
        attributed_df = joined_df.where(
            self._rule.is_in_window("recommended_at", "first_watch_ts")
        )
        deltas_df = (
            impressions_df.selectExpr("recommended_at", "1L", "0L", "0L")
            .union(attributed_df.selectExpr("recommended_at", "0L", "credit", "0L"))
            .union(watched.selectExpr("ts", "0L", "0L", "bigint(minute IS NOT NULL)"))
        )
        return self._writer(
            deltas_df.toDF("ts", "impressions", "watched_through", "watch_minutes"),
            "append",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("impressions", "watched_through", "watch_minutes")
        ]
        daily_df = batch_df.groupBy(utc_date("ts").alias("event_date")).agg(*agg_exprs)
        # Collecting this small result forces even a replayed batch to execute, which the state store requires.
        deltas_df = create_local_df(
            self._spark, collect_records(daily_df), _DAILY_WATCH_THROUGH_SCHEMA
        )
        existing_df = self._days.read(
            before=batch_id, matching=deltas_df.select("event_date")
        )
        self._days.upsert(
            existing_df.union(deltas_df).groupBy("event_date").agg(*agg_exprs), batch_id
        )

    def activity(self) -> DataFrame:
        """Return watch-through and minutes per day with impressions or watches. No impressions gives a null rate."""
        rate = when(col("impressions") > 0, watch_through.rate_percent()).alias(
            "rate_percent"
        )
        return self._days.read().select(
            "event_date", "impressions", "watched_through", rate, "watch_minutes"
        )

    def read(self) -> DataFrame:
        with_impressions_df = (
            self.activity().where("impressions > 0").drop("watch_minutes")
        )
        return with_impressions_df.withColumnRenamed("event_date", "request_date")
