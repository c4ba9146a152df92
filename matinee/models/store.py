"""Save, load and inspect models.

A model is a Parquet dataset with one ``part=<name>`` partition for its model card and one for each of its tables. A
model collection is also partitioned by ``model_version``, so one job can save or inspect any number of models.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields
from datetime import datetime
from functools import cached_property, partial
from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_xor, col, count_if, first, lit, struct

from matinee.functions.numbers import finite, zero_if_null
from matinee.models.recommenders import (
    CONTENT_WEIGHT,
    ContentFeatures,
    HybridModel,
    ModelCard,
    Recommender,
    SvdModel,
)
from matinee.models.registry import STAGES, Registry
from matinee.operators.features import popular_movies
from matinee.operators.interactions import filter_valid_ratings
from matinee.operators.joins import salted_lookup_join, union_by_name
from matinee.runtime import storage
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.frames import create_local_df, collect_records
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.interactions import read_interactions
from matinee.sources.tables import read_or_empty, table_path

log = logging.getLogger(__name__)

CARD_SCHEMA = (
    "model_version string, created_at timestamp, model_type string, global_mean double, training_commit string, "
    "manifest struct<window_start string, window_end string, snapshots array<struct<uri string, sha256 string>>>, "
    "hyperparams struct<n_factors int, regularization double, learning_rate double, content_weight double>, "
    "artifact_hash string"
)
PART_SCHEMAS = {
    "users": "user_id string, bias double, factors array<double>",
    "movies": "movie_id string, bias double, factors array<double>",
    "popular": "rank int, movie_id string, score double",
    "profiles": (
        "user_id string, quality_pref double, popularity_pref double, "
        "favourites array<struct<genre string, weight double>>"
    ),
    "features": "movie_id string, genres array<string>, popularity double, vote_average double, vote_count bigint",
    "seen": "user_id string, movie_id string, rating double",
}

MODEL_CARD_FILE = "_model_card.json"
BYTES_PER_MIB = 1 << 20

_EMPTY_PARTS_FILE = "_empty_parts.json"
_VERSION_PREFIX = "model_version="
# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")


def version_path(models_folder: str, version: str) -> str:
    """Return the partition path of a model version, escaping the value the same way Spark does."""
    return storage.join(
        models_folder,
        _VERSION_PREFIX
        + _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", version),
    )


def _card_from_row(row: Mapping[str, Any]) -> ModelCard:
    return ModelCard(
        **{
            field.name: row[field.name]
            for field in fields(ModelCard)
            if row[field.name] is not None
        }
    )


def _union_parts(
    cards: DataFrame, tables: Mapping[str, DataFrame], *keys: str
) -> DataFrame:
    parts = {"card": cards.select(*keys, struct("*").alias("card")), **tables}
    return union_by_name(
        [table.withColumn("part", lit(name)) for name, table in parts.items()]
    )


def _find_parts_without_folder(
    spark: SparkSession, path: str, parts: Iterable[str]
) -> list[str]:
    return [
        name
        for name in parts
        if not storage.exists(spark, storage.join(path, f"part={name}"))
    ]


def _find_missing_parts(
    spark: SparkSession, path: str, parts: Iterable[str]
) -> tuple[str, ...]:
    empty_parts_path = storage.join(path, _EMPTY_PARTS_FILE)
    empty_parts = (
        storage.read_json(spark, empty_parts_path)
        if storage.exists(spark, empty_parts_path)
        else []
    )
    return tuple(
        name
        for name in _find_parts_without_folder(spark, path, parts)
        if name not in empty_parts
    )


def save_model(model: Recommender, path: str) -> None:
    """Write a model's card and tables in one job, overwriting any existing model at ``path``."""
    spark = model.users.sparkSession
    tables = {
        name: table
        for name, table in model.tables().items()
        if name not in model.lacking
    }
    card_df = create_local_df(spark, [vars(model.card)], CARD_SCHEMA)
    _union_parts(card_df, tables).write.mode("overwrite").partitionBy("part").parquet(
        path
    )
    # Spark writes no partition directory for an empty table, so record empty tables to distinguish them from missing ones.
    storage.write_json(
        spark,
        storage.join(path, _EMPTY_PARTS_FILE),
        _find_parts_without_folder(spark, path, tables),
    )


def _read_part(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_or_empty(spark, storage.join(path, f"part={name}"), PART_SCHEMAS[name])


def load_model(spark: SparkSession, path: str) -> Recommender:
    """Load a saved model. Only the card is collected to the driver; the tables are read lazily.

    A model that was saved with only its parameters, or that is missing a table, can be loaded but cannot serve.
    """
    card_path = storage.join(path, "part=card")
    storage.require_path(spark, card_path, "saved model")
    (row,) = collect_records(
        spark.read.schema(f"card struct<{CARD_SCHEMA}>").parquet(card_path)
    )
    card = _card_from_row(row["card"])

    def read_parts(*names: str) -> dict[str, DataFrame]:
        return {name: _read_part(spark, path, name) for name in names}

    common_tables = read_parts("users", "movies", "popular")
    if card.model_type == "svd":
        return SvdModel(
            card=card,
            lacking=_find_missing_parts(spark, path, common_tables),
            **common_tables,
        )
    content_weight = card.hyperparams.get("content_weight")
    return HybridModel(
        card=card,
        lacking=_find_missing_parts(spark, path, PART_SCHEMAS),
        content=ContentFeatures(**read_parts("profiles", "features", "seen")),
        content_weight=CONTENT_WEIGHT if content_weight is None else content_weight,
        **common_tables,
    )


def verify_model(spark: SparkSession, path: str) -> bool:
    """Return whether the model loads, is fully readable, and has at least one user and one movie."""
    try:
        tables = {
            name: _read_part(spark, path, name)
            for name in load_model(spark, path).tables()
        }
        digests = [
            table.selectExpr(f"'{name}' AS part", "xxhash64(*) AS digest")
            for name, table in tables.items()
        ]
        non_empty_parts = {
            part
            for part, _ in union_by_name(digests)
            .groupBy("part")
            .agg(bit_xor("digest"))
            .collect()
        }
    except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError) as exc:
        log.warning("The model at %s cannot be read: %s", path, exc)
        return False
    return {"users", "movies"} <= non_empty_parts


def replace_model(model: Recommender, path: str) -> None:
    """Like :func:`save_model`, but overwrite an existing model only after a staged copy of the new one is verified."""
    spark = model.users.sparkSession
    if storage.exists(spark, storage.join(path, "part=card")):
        staging_path = create_scratch_dir(spark, "model")
        save_model(model, staging_path)
        if not verify_model(spark, staging_path):
            raise RuntimeError(
                f"The new model failed verification, so the one at {path} stays"
            )
        model = load_model(spark, staging_path)
    save_model(model, path)


def _verify_versions(spark: SparkSession, models_folder: str) -> DataFrame:
    def verify_version(name: str) -> dict[str, Any]:
        path = storage.join(models_folder, name)
        return {
            "model_version": unquote(name.removeprefix(_VERSION_PREFIX)),
            "is_valid": verify_model(spark, path),
            "size_mib": storage.size_bytes(spark, path) / BYTES_PER_MIB,
        }

    checks = (
        partial(verify_version, name)
        for name in storage.list_names_with_prefix(
            spark, models_folder, _VERSION_PREFIX
        )
    )
    return create_local_df(
        spark,
        run_concurrently(spark, *checks),
        "model_version string, is_valid boolean, size_mib double",
    )


def inspect_models(spark: SparkSession, models_folder: str) -> DataFrame:
    """Return one row per saved model with its main card fields, sizes, parameter checksums and validity.

    Models are loaded and verified independently. A corrupt model is marked invalid and summarized from whatever data
    is still readable.
    """
    storage.require_path(spark, models_folder, "collection of models")
    schema = f"model_version string, part string, card struct<{CARD_SCHEMA}>, bias double, factors array<double>"
    l1_norm = aggregate(
        "factors",
        lit(0.0),
        lambda acc, factor: acc + zero_if_null(F.abs(finite(factor))),
    )
    agg_exprs = {
        "n_users": count_if(col("part") == "users"),
        "n_movies": count_if(col("part") == "movies"),
        "bias_abs_sum": F.sum(F.abs(finite("bias"))),
        "factor_abs_sum": F.sum(l1_norm),
    }
    model_stats = (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", True)
        .parquet(models_folder, pathGlobFilter="*.parquet")
        .groupBy("model_version")
        .agg(
            first("card", ignorenulls=True).alias("card"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
    )
    return salted_lookup_join(
        _verify_versions(spark, models_folder), model_stats, "model_version"
    ).select(
        "model_version",
        "card.model_type",
        "card.hyperparams.n_factors",
        "card.hyperparams.regularization",
        *(zero_if_null(name).alias(name) for name in agg_exprs),
        "is_valid",
        "size_mib",
    )


@dataclass(frozen=True)
class ReleasedModelStore:
    """Model store backed by the ``model_cards``, ``model_users`` and ``model_movies`` tables in a data directory.

    These tables contain only parameters, so popular movies, profiles, features and seen movies are derived from the
    directory's ``interactions`` table. With ``store_content``, the content features are materialized once and reused
    across all models.
    """

    spark: SparkSession
    data_dir: str
    store_content: bool = False

    def cards(self) -> DataFrame:
        return self.spark.read.schema(CARD_SCHEMA).parquet(
            table_path(self.data_dir, "model_cards")
        )

    def _parameters(self) -> dict[str, DataFrame]:
        return {
            part: self.spark.read.schema(
                f"model_version string, {PART_SCHEMAS[part]}"
            ).parquet(table_path(self.data_dir, f"model_{part}"))
            for part in ("users", "movies")
        }

    @cached_property
    def _interactions(self) -> DataFrame:
        return read_interactions(self.spark, table_path(self.data_dir, "interactions"))

    @cached_property
    def _content(self) -> ContentFeatures:
        content = ContentFeatures.of(self._interactions)
        return content.stored() if self.store_content else content

    @cached_property
    def _popular(self) -> DataFrame:
        return popular_movies(filter_valid_ratings(self._interactions)).select(
            "rank", "movie_id", "score"
        )

    def load(self, version: str) -> Recommender:
        version_filter = col("model_version") == version
        card_rows = collect_records(self.cards().filter(version_filter))
        if not card_rows:
            raise FileNotFoundError(f"No model {version!r} in {self.data_dir}")
        tables = {
            part: table.filter(version_filter).drop("model_version")
            for part, table in self._parameters().items()
        }
        model_kwargs = {
            "card": _card_from_row(card_rows[0]),
            "popular": self._popular,
            **tables,
        }
        return (
            SvdModel(**model_kwargs)
            if card_rows[0]["model_type"] == "svd"
            else HybridModel(**model_kwargs, content=self._content)
        )

    def save_all(self, models_folder: str) -> None:
        """Write every model's card and parameters to a new model collection."""
        versions = self.cards().select("model_version")
        tables = self._parameters()
        matched_tables = {
            part: salted_lookup_join(table, versions, "model_version", "left_semi")
            for part, table in tables.items()
        }
        _union_parts(self.cards(), matched_tables, "model_version").write.partitionBy(
            "model_version", "part"
        ).parquet(models_folder)


@dataclass(frozen=True)
class VersionedModelStore:
    """Model store with one subdirectory per model version."""

    spark: SparkSession
    folder: str

    def cards(self) -> DataFrame:
        """Return the model cards of all released versions."""
        paths = (
            storage.join(self.folder, name, MODEL_CARD_FILE)
            for name in storage.children(self.spark, self.folder)
        )
        raw_cards = [
            storage.read_json(self.spark, path)
            for path in paths
            if storage.exists(self.spark, path)
        ]
        parsed_cards = [
            {**card, "created_at": datetime.fromisoformat(card["created_at"])}
            for card in raw_cards
        ]
        return create_local_df(self.spark, parsed_cards, CARD_SCHEMA)

    def load(self, version: str) -> Recommender:
        """Load a model by version, or by stage name such as 'default'."""
        assigned_version = (
            Registry(self.spark, self.folder).holder(version)
            if version in STAGES
            else None
        )
        return load_model(
            self.spark, version_path(self.folder, assigned_version or version)
        )


def open_model_store(
    spark: SparkSession, folder: str, store_content: bool = False
) -> ReleasedModelStore | VersionedModelStore:
    """Detect the storage layout of ``folder`` and return the matching model store."""
    if storage.exists(spark, table_path(folder, "model_cards")):
        return ReleasedModelStore(spark, folder, store_content)
    return VersionedModelStore(spark, folder)
