"""K-means clustering of embeddings (Lloyd's algorithm), using integer arithmetic so summation order does not matter.

The vectors are encoded and materialized once, and never shuffled. Each iteration sends the centroids to the executors
and computes one row of partial sums per block and cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    forall,
    lit,
    posexplode,
    sha2,
    size,
)

from matinee.kernels.arrays import matrix
from matinee.llm.kernels import lookup_tables
from matinee.runtime.frames import create_local_df, collect_records
from matinee.runtime.scratch import materialize

CENTROID_SCHEMA = (
    "cluster int, centroid array<long>, n_vectors long, cluster_inertia decimal(38, 0)"
)


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. A component ``x`` is quantized to ``floor(scale * x)``; ``seed`` picks the initial centroids."""

    n_clusters: int = 8
    n_rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3


class Clustering(NamedTuple):
    """``assignments`` has ``vec_id``, ``cluster`` and squared ``distance``; ``centroids`` has ``CENTROID_SCHEMA``."""

    assignments: DataFrame
    centroids: DataFrame


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    return vectors.filter((size("embedding") == dimensions) & is_finite)


def _init_centroids(vectors: DataFrame, settings: ClusterSettings) -> np.ndarray:
    sample_key = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    )
    sampled = (
        vectors.withColumn("lot", sample_key)
        .orderBy(asc_nulls_last("lot"), "embedding")
        .limit(settings.n_clusters)
    )
    initial_vectors = sampled.toArrow()["embedding"]
    return (
        lookup_tables.quantize(matrix(initial_vectors), settings.scale)
        if len(initial_vectors)
        else np.empty((0, 0), np.int64)
    )


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, dict[str, Any]]:
    """Return ``n_vectors``, ``cluster_inertia`` and the per-dimension ``sums`` for each non-empty cluster."""
    sum_fn = partial(lookup_tables.cluster_totals, centroids=centroids)
    partial_sums = blocks.drop("vec_ids").mapInArrow(sum_fn, lookup_tables.TOTAL_SCHEMA)
    grouped = partial_sums.select(
        "*", posexplode("sums").alias("dimension", "sum")
    ).groupBy("cluster", "dimension")
    aggregated = grouped.agg(
        *(
            F.sum(col(name).cast("decimal(38, 0)"))
            for name in ("n_vectors", "inertia", "sum")
        )
    )
    totals = {}
    for cluster, _, n_vectors, inertia, total in sorted(
        tuple(row.values()) for row in collect_records(aggregated)
    ):
        totals.setdefault(
            cluster,
            {"n_vectors": int(n_vectors), "cluster_inertia": inertia, "sums": []},
        )
        totals[cluster]["sums"].append(int(total))
    return totals


def cluster_embeddings(
    embeddings: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> Clustering:
    """Run k-means on the ``(vec_id, embedding)`` rows whose vector has exactly ``dimensions`` components, all finite.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that order. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final pass then assigns the
    vectors to the resulting centroids.

    Null, empty and otherwise invalid vectors are dropped. The number of centroids is capped at the number of vectors,
    and empty input returns no rows. Duplicate rows are all counted. During initialization, null ids sort last and rows
    with the same id are ordered by embedding. Extra columns are ignored. If a squared distance could overflow 64 bits,
    the job fails with an error that suggests lowering the scale.
    """
    if settings.n_clusters < 1 or settings.dimensions < 1:
        raise ValueError("There must be at least one cluster and one dimension")
    vectors = _filter_valid_embeddings(embeddings, settings.dimensions)
    encode_fn = partial(lookup_tables.encode_blocks, scale=settings.scale)
    blocks = materialize(vectors.mapInArrow(encode_fn, lookup_tables.BLOCK_SCHEMA))
    centroids = _init_centroids(vectors, settings)
    totals = _totals(blocks, centroids)
    for _ in range(settings.n_rounds):
        new_centroids = centroids.copy()
        for cluster, stats in totals.items():
            new_centroids[cluster] = [
                component // stats["n_vectors"] for component in stats["sums"]
            ]
        if np.array_equal(new_centroids, centroids):
            break
        centroids, totals = new_centroids, _totals(blocks, new_centroids)

    centroid_records = [
        {"cluster": cluster, "centroid": centroid, "n_vectors": 0, "cluster_inertia": 0}
        | totals.get(cluster, {})
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    assign_fn = partial(lookup_tables.assign_vectors, centroids=centroids)
    return Clustering(
        blocks.mapInArrow(assign_fn, lookup_tables.ASSIGNMENT_SCHEMA),
        create_local_df(embeddings.sparkSession, centroid_records, CENTROID_SCHEMA),
    )
