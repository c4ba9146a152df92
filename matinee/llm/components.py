"""Distributed connected components."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from matinee.operators.joins import salted_lookup_join
from matinee.runtime.scratch import materialize

_EDGES_PER_TASK = 100_000
_MIN_TASKS = 4


def _select_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to a ``root``: the node with the smallest hash among itself and its neighbors."""
    min_hash_node = when(
        xxhash64("a", lit(seed)) < xxhash64("b", lit(seed)), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("root")
    )
    return candidates.groupBy("node").agg(
        min_by("root", xxhash64("root", lit(seed))).alias("root")
    )


def _relabel_nodes(
    df: DataFrame, column: str, roots: DataFrame, n_tasks: int
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving nodes without a root unchanged."""
    joined = salted_lookup_join(df, roots.toDF(column, "_renamed"), column)
    return (
        joined.withColumn(column, coalesce("_renamed", column))
        .drop("_renamed")
        .coalesce(n_tasks)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node in the edge list ``(a, b)``. Connected nodes share a root.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into a
    representative from its neighborhood, shrinking the graph by a constant fraction regardless of topology, until no
    edges remain. Even a long chain takes a logarithmic number of iterations, and a node's neighbors are never
    collected into a single task.
    """
    edges = materialize(edges.select("a", "b"))
    n_edges = edges.count()
    iterations: list[tuple[DataFrame, int]] = []
    while n_edges or not iterations:
        # The graph shrinks quickly, so scale down the task count to avoid overhead in later iterations.
        n_tasks = max(_MIN_TASKS, math.ceil(n_edges / _EDGES_PER_TASK))
        edges = edges.coalesce(n_tasks)
        parents = materialize(
            _select_roots(edges, seed=len(iterations)).coalesce(n_tasks)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", parents, n_tasks), "b", parents, n_tasks
        ).filter("a <> b")
        distinct_edges = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        edges = materialize(distinct_edges.coalesce(n_tasks))
        n_edges = edges.count()
        iterations.append((parents, n_tasks))
    roots, _ = iterations.pop()
    for parents, n_tasks in reversed(iterations):
        roots = _relabel_nodes(parents, "root", roots, n_tasks)
    return roots
