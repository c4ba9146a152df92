"""Data-parallel gradient descent with the model parameters stored as a distributed table.

Examples are partitioned by user into shards of bounded size. Each shard holds a *replica* of only the vectors that its
examples reference and trains them locally; a shuffle then merges each vector's replicas and sends the result back.
Vectors are never broadcast or collected, and a hot movie costs one replica per shard regardless of its rating count.
Examples and single-shard vectors, which include nearly all user vectors, stay in their partition throughout training.

Summing the shards' updates would overshoot for a vector that every shard has already fitted, while averaging them
would undertrain a vector whose few ratings are spread across shards. Gradient descent with *effort* e, the sum of
learning rate times curvature, covers the fraction p(e) = 1 - exp(-e) of the distance to the optimum. The summed updates
are therefore scaled by the *gain* p(total effort) / sum of p(shard effort), which moves every vector about as far as
sequential training would.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from matinee.kernels import shards
from matinee.kernels.blocks import unpack_tables
from matinee.kernels.shards import Learner
from matinee.operators.interactions import PAIR_KEYS, get_file_order_columns
from matinee.runtime.blocks import partition_into_blocks, join_messages_to_blocks
from matinee.runtime.concurrency import get_target_parallelism
from matinee.runtime.scratch import held_blocks, materialize

# Users with more than this fraction of a shard's rows are salted across multiple shards.
_HEAVY_USER_SHARE = 1 / 8


@dataclass(frozen=True)
class Sharding:
    """Shard sizing. The shard count depends only on the data, so the trained model is independent of cluster size."""

    rows_per_shard: int = 500_000
    min_shards: int = 8

    def count(self, n_rows: int) -> int:
        return self.min_shards * math.ceil(
            n_rows / self.rows_per_shard / self.min_shards
        )


@dataclass
class EpochMetrics:
    """Training MSE during an epoch, validation MSE after it, and the duration of its slowest shard."""

    fit_mse: float | None = None
    validation_mse: float | None = None
    seconds: float | None = None


def build_examples(
    ratings: DataFrame, inputs: Column, is_train: Column, *passthrough_columns: str
) -> DataFrame:
    """Convert ratings to training and validation examples.

    Rows where ``is_train`` is false are used for validation; their user and movie must also appear in training rows.
    """
    row_key = xxhash64(*PAIR_KEYS, "ts", *get_file_order_columns(ratings))
    derived_columns = (
        inputs.cast("array<float>").alias("inputs"),
        is_train.alias("fits"),
        row_key.alias("row_key"),
    )
    return ratings.select(*PAIR_KEYS, "rating", *derived_columns, *passthrough_columns)


def assign_shards(examples: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Assign examples to shards by hashing ``user_id``, salting heavy users to avoid skew."""
    heavy_user_threshold = _HEAVY_USER_SHARE * n_rows / n_shards
    salt_buckets = examples.groupBy("user_id").agg(
        ceil(F.count("*") / heavy_user_threshold).alias("spread")
    )
    # Safe to broadcast: fewer than n_shards / _HEAVY_USER_SHARE users can exceed the threshold.
    heavy_users = broadcast(salt_buckets.filter(col("spread") > 1))
    salt = coalesce(pmod("row_key", "spread"), lit(0))
    shard = pmod(F.hash("user_id") + salt, lit(n_shards)).cast("int")
    return (
        examples.join(heavy_users, "user_id", "left")
        .withColumn("shard", shard)
        .drop("spread")
    )


def _shard_slot_key() -> Column:
    return expr("shiftleft(bigint(shard), 32) + slot")


def _link_replicas(replicas: DataFrame) -> DataFrame:
    """Give all replicas of a vector the same ``key``: the shard and slot of its leader replica.

    ``leads`` flags the leader, and ``is_shared`` flags vectors with more than one replica.
    """
    # A vector has at most one replica per shard.
    vector_window = Window.partitionBy("entity_type", "entity_id")
    key = F.min(_shard_slot_key()).over(vector_window)
    return replicas.withColumns(
        {
            "key": key,
            "leads": key == _shard_slot_key(),
            "is_shared": F.count("*").over(vector_window) > 1,
        }
    )


class ShardedTrainer:
    """Trains a learner on the output of :func:`build_examples`.

    The input is read several times and should be materialized. Shards stay cached on the executors until the trainer
    is closed.
    """

    def __init__(
        self, examples: DataFrame, learner: Learner, sharding: Sharding, seed: int
    ):
        self.learner = learner
        self.history: dict[int, EpochMetrics] = {}
        self._seed = seed

        n_rows, self.n_fit = examples.agg(F.count("*"), count_if("fits")).first()
        self.n_validation = n_rows - self.n_fit
        if not self.n_fit:
            raise ValueError("There are no rated rows to train on")
        self._n_shards = sharding.count(n_rows)
        n_tasks = min(self._n_shards, get_target_parallelism(examples.sparkSession))
        by_shard = (
            assign_shards(examples, n_rows, self._n_shards)
            .repartitionById(n_tasks, "shard")
            .groupBy("shard")
        )
        packed = materialize(
            by_shard.applyInArrow(
                lambda table: shards.pack_shard(learner, table), shards.PACKED_SCHEMA
            )
        )
        self._replicas = materialize(
            _link_replicas(packed.filter(isnull("examples")).drop("examples"))
        )
        replica_blocks = partition_into_blocks(
            self._replicas, col("shard"), self._n_shards, shards.REPLICA_DTYPE
        )
        example_chunks = packed.filter(isnotnull("examples")).rdd.map(
            lambda row: (row.shard, (row.slot, row.examples))
        )
        assembled = join_messages_to_blocks(
            example_chunks, self._n_shards, [replica_blocks]
        ).mapValues(partial(shards.assemble_shard, learner))
        self._shards = assembled.persist(StorageLevel.MEMORY_AND_DISK)
        self._state = self._shards.mapValues(lambda shard: (shard, []))

    def close(self) -> None:
        self._shards.unpersist()

    def _merge(self, trained: RDD) -> RDD:
        """Join each shard with its trained vectors and the merged updates for its shared vectors."""
        local_updates = trained.values().flatMap(
            partial(shards.send_changes, self._n_shards)
        )
        merged_updates = (
            join_messages_to_blocks(local_updates, self._n_shards)
            .values()
            .flatMap(shards.merge_replicas)
        )
        return join_messages_to_blocks(
            merged_updates, self._n_shards, [self._shards, trained]
        )

    def _record_validation(self, epoch: int, sse: float) -> None:
        if epoch and self.n_validation:
            self.history[epoch].validation_mse = sse / self.n_validation

    def run(self, n_epochs: int) -> None:
        """Train for ``n_epochs`` more epochs.

        The last epoch is checkpointed, so losing an executor recomputes at most part of one call. An epoch's validation
        error is computed during the next epoch, or by :meth:`validate`.
        """
        epochs = range(len(self.history) + 1, len(self.history) + n_epochs + 1)
        with held_blocks() as persist:
            for epoch in epochs:
                trained = persist(
                    self._state.mapValues(
                        partial(shards.train_shard, self.learner, self._seed, epoch)
                    )
                )
                self._state = self._merge(trained)
            trained.checkpoint()
            reports = (
                trained.values().map(itemgetter("reports")).reduce(shards.add_reports)
            )
        for epoch in epochs:
            prev_validation_sse, train_sse, seconds = reports[epoch]
            self._record_validation(epoch - 1, prev_validation_sse)
            self.history[epoch] = EpochMetrics(
                fit_mse=train_sse / self.n_fit, seconds=seconds
            )

    def validate(self) -> None:
        """Compute and record the validation error of the last epoch."""
        if self.n_validation:
            shard_errors = self._state.values().map(
                partial(shards.validate_shard, self.learner, self._seed)
            )
            self._record_validation(len(self.history), shard_errors.sum())

    def vectors(self) -> DataFrame:
        """Return the trained ``vector`` for each ``entity_type`` ('user', 'movie' or 'shared') and ``entity_id``."""
        packed_rdd = self._state.values().flatMap(
            partial(shards.final_vectors, self.learner, self._seed)
        )
        packed_df = self._replicas.sparkSession.createDataFrame(
            packed_rdd, "piece binary"
        )
        keyed_vectors = packed_df.mapInArrow(
            unpack_tables, "key bigint, vector array<float>"
        )
        entity_vectors = keyed_vectors.join(self._replicas.filter("leads"), "key")
        return materialize(
            entity_vectors.select(
                col("vector").cast("array<double>"), "entity_type", "entity_id"
            )
        )
