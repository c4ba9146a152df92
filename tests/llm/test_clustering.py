from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from matinee.llm import queries
from matinee.llm.clustering import ClusterSettings, cluster_embeddings
from tests.builders import make_df, rows_of
from tests.comparison import run_sql
from tests.llm.corpora import sort_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(rows, settings):
    """Return k-means assignments and centroids, computed with Python integers and no early stopping."""
    valid_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
        if vector
        and len(vector) == settings.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    init_candidates = sorted(
        (vec_id is None, sha256(f"{settings.seed}:{vec_id}"), vector)
        for vec_id, vector in valid_rows
    )
    centroids = [vector for *_, vector in init_candidates[: settings.n_clusters]]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(settings.n_rounds):
        vectors_by_cluster = {}
        for _, vector in valid_rows:
            vectors_by_cluster.setdefault(find_nearest_centroid(vector)[1], []).append(
                vector
            )
        for cluster, vectors in vectors_by_cluster.items():
            centroids[cluster] = [
                sum(components) // len(vectors) for components in zip(*vectors)
            ]
    return (
        sort_rows(
            [
                (vec_id, *find_nearest_centroid(vector)[::-1])
                for vec_id, vector in valid_rows
            ]
        ),
        centroids,
    )


def assert_matches_reference(spark, rows, settings):
    actual = cluster_embeddings(
        with_conflicting_columns(make_df(spark, SCHEMA, rows).repartition(3)), settings
    )
    assignments, centroids = reference_clustering(rows, settings)
    assert rows_of(actual.assignments) == assignments
    distances_by_cluster = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(len(centroids))
    ]
    expected = [
        (i, centroids[i], len(distances), sum(distances))
        for i, distances in enumerate(distances_by_cluster)
    ]
    assert rows_of(actual.centroids) == expected


@pytest.mark.parametrize(("n_clusters", "n_rounds"), [(5, 0), (5, 4), (300, 1)])
def test_coarse_quantization_with_ties_and_skew_matches_reference(
    spark, n_clusters, n_rounds
):
    vectors = np.random.default_rng(1).normal(size=(600, 3)).tolist()
    rows = list(enumerate([*vectors, *[vectors[0]] * 300]))
    assert_matches_reference(
        spark, rows, ClusterSettings(n_clusters, n_rounds, dimensions=3, scale=2)
    )


def test_edge_case_rows_match_reference(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 10_000,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [0.5, -0.0]),
        (20, [0.5, -0.0]),
        (20, [-1e-9, 3.0]),
        (None, [9.0, 9.0]),
    ]
    assert_matches_reference(spark, rows, ClusterSettings(dimensions=2))


def test_inertia_can_exceed_64_bits(spark):
    rows = [(vec_id, [(-1) ** vec_id * 1e6]) for vec_id in range(40)]
    assert_matches_reference(spark, rows, ClusterSettings(n_clusters=1, dimensions=1))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_valid_vectors_returns_no_clusters(spark, rows):
    assert_matches_reference(spark, rows, ClusterSettings())


@pytest.mark.parametrize("component", [1e7, 1e30])
def test_raises_when_distances_would_overflow(spark, component):
    with pytest.raises(Exception, match="smaller scale"):
        cluster_embeddings(
            make_df(spark, SCHEMA, [(1, [0.0]), (2, [component])]),
            ClusterSettings(dimensions=1),
        )


def test_query_matches_reference(spark, data_dir):
    rows = zip(
        *run_sql("SELECT vec_id, embedding FROM embeddings", data_dir)
        .to_pydict()
        .values()
    )
    assignments, centroids = reference_clustering(rows, ClusterSettings())
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(len(centroids))
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert rows_of(queries.embedding_clusters(spark, data_dir)) == expected
