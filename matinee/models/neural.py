"""Neural recommender that feeds user and movie embeddings and row metadata into a small dense network."""

from __future__ import annotations

from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, concat, isnotnull, lit, size

from matinee.functions.numbers import population_variance
from matinee.kernels.arrays import matrix
from matinee.kernels.network import NetworkLearner, score_batches
from matinee.models.sharded import ShardedTrainer, Sharding, build_examples
from matinee.operators.encoding import Encoders, fit_encoders
from matinee.operators.features import attach
from matinee.operators.joins import find_hot_keys
from matinee.runtime import storage
from matinee.runtime.scratch import materialize

HISTORY_SCHEMA = "epoch int, n_rows bigint, rating_variance double, loss double"

_EPOCHS_PER_JOB = 5


@dataclass(frozen=True)
class NeuralSettings:
    """Network architecture and Adam optimizer settings."""

    embedding_width: int = 64
    hidden_layers: tuple[int, ...] = (128, 64)
    n_epochs: int = 10
    batch_size: int = 32
    learning_rate: float = 0.001
    seed: int = 42
    sharding: Sharding = Sharding()


@dataclass(frozen=True)
class NeuralModel:
    """A trained neural recommender.

    ``embeddings`` has one ``vector`` per user and movie. ``weights`` holds the fixed-size dense layers.
    """

    encoders: Encoders
    embeddings: DataFrame
    network: NetworkLearner
    weights: np.ndarray

    def predict(self, interactions: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, whether both ids are ``known``, and if so the unclipped ``predicted`` rating."""
        with_embeddings = attach(
            interactions,
            self.embeddings,
            "vector",
            hot_users=find_hot_keys(interactions, "user_id"),
        )
        encoded = with_embeddings.select(
            *passthrough_cols,
            concat("user_vector", "movie_vector")
            .cast("array<float>")
            .alias("embeddings"),
            self.encoders.genre_indices(interactions).alias("genre_indices"),
            self.encoders.scaled_numbers().cast("array<float>").alias("scaled"),
        )
        schema = with_embeddings.select(
            *passthrough_cols, lit(None).cast("double").alias("predicted")
        ).schema
        scored = encoded.mapInArrow(
            partial(score_batches, self.network, self.weights), schema
        )
        return scored.select(
            *passthrough_cols, isnotnull("predicted").alias("known"), "predicted"
        )

    def save(self, path: str) -> None:
        self.encoders.save(path)
        self.embeddings.write.mode("overwrite").parquet(
            storage.join(path, "embeddings")
        )
        payload = {"network": asdict(self.network), "weights": self.weights.tolist()}
        storage.write_json(
            self.embeddings.sparkSession, storage.join(path, "network.json"), payload
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeuralModel:
        storage.require_path(spark, storage.join(path, "network.json"), "neural model")
        payload = storage.read_json(spark, storage.join(path, "network.json"))
        return cls(
            Encoders.load(spark, path),
            spark.read.parquet(storage.join(path, "embeddings")),
            NetworkLearner(**payload["network"]),
            np.array(payload["weights"], np.float32),
        )


class NeuralFit(NamedTuple):
    """Training result. ``history`` has one ``HISTORY_SCHEMA`` record per epoch."""

    model: NeuralModel
    history: list[dict[str, Any]]


def fit_neural(
    ratings: DataFrame, settings: NeuralSettings = NeuralSettings()
) -> NeuralFit:
    """Fit the encoders and network on rated rows. Each shard runs Adam locally, and shards merge after every epoch."""
    encoders = fit_encoders(ratings)
    inputs = concat(encoders.genre_indices(ratings), encoders.scaled_numbers())
    unpadded = materialize(build_examples(ratings, inputs, lit(True)))
    input_length = size("inputs")
    mean, variance, n_inputs = unpadded.agg(
        avg("rating"), population_variance(col("rating")), F.max(input_length)
    ).first()
    if mean is None:
        raise ValueError("There are no rated rows to train on")
    padding = array_repeat(lit(-1).cast("float"), n_inputs - input_length)
    examples = unpadded.withColumn("inputs", concat(padding, "inputs"))
    network = NetworkLearner(
        width=settings.embedding_width,
        n_inputs=n_inputs,
        hidden=settings.hidden_layers,
        learning_rate=settings.learning_rate,
        batch_size=settings.batch_size,
        initial_output=mean,
        n_genres=len(encoders.genres),
        n_genre_slots=n_inputs - len(encoders.means),
    )
    with closing(
        ShardedTrainer(examples, network, settings.sharding, settings.seed)
    ) as trainer:
        for start_epoch in range(0, settings.n_epochs, _EPOCHS_PER_JOB):
            trainer.run(min(_EPOCHS_PER_JOB, settings.n_epochs - start_epoch))
        vectors = trainer.vectors()

    is_shared = col("entity_type") == "shared"
    dense_weights = (
        vectors.filter(is_shared)
        .select(col("entity_id").cast("int"), "vector")
        .toArrow()
        .sort_by("entity_id")
    )
    model = NeuralModel(
        encoders,
        vectors.filter(~is_shared),
        network,
        matrix(dense_weights["vector"]).astype(np.float32),
    )
    history = [
        {
            "epoch": epoch,
            "n_rows": trainer.n_fit,
            "rating_variance": variance,
            "loss": metrics.fit_mse,
        }
        for epoch, metrics in trainer.history.items()
    ]
    return NeuralFit(model, history)
