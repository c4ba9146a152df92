"""A sparse matrix A and basis vectors over its columns, stored as DataFrames so neither has to fit on one machine.

Multiplication sends each vector block to the matrix's row strips and sums the partial results per block. Both
directions use the same multi-level shuffle tree, which keeps task size bounded as the matrix grows. Below the root,
a branch carries only the columns in which its strips have entries, so shuffle volume scales with the number of stored
entries rather than rows times columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from matinee.kernels import products
from matinee.kernels.products import (
    FACTOR_SCHEMA,
    CHUNK_SCHEMA,
    STATE_SCHEMA,
    TileLayout,
)
from matinee.operators.joins import union_by_name
from matinee.runtime.concurrency import get_target_parallelism
from matinee.runtime.scratch import RollingCheckpoint, materialize

BRANCHES = 16

_UNITS_PER_TASK = 4


def _compute_task_count(rows: DataFrame, n_units: int) -> int:
    """Return the task count for ``n_units`` blocks or strips, scaling with the data to keep task size bounded."""
    return max(
        min(n_units, get_target_parallelism(rows.sparkSession)),
        n_units // _UNITS_PER_TASK,
    )


def _to_parent_level(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", expr(f"int(part DIV {BRANCHES})"))


def _sum_partial_blocks(chunks: DataFrame, n_tasks: int) -> DataFrame:
    """Run one level of tree aggregation, summing each block's chunks over groups of ``BRANCHES`` adjacent parts."""
    grouped = (
        _to_parent_level(chunks)
        .repartition(n_tasks, "part", "block")
        .groupBy("part", "block")
    )
    return grouped.applyInArrow(products.add_up, CHUNK_SCHEMA)


class TreeLevel(NamedTuple):
    """A shuffle tree level. ``routes`` lists the ``columns`` of a ``block`` used by each ``branch`` of a ``part``."""

    routes: DataFrame
    n_parts: int
    n_tasks: int


def _iter_tree_levels(tiles: DataFrame, layout: TileLayout) -> Iterator[TreeLevel]:
    """Yield the levels between the strips and the root, bottom-up; none if there are at most ``BRANCHES`` strips."""
    used_columns = tiles.select(col("strip").alias("part"), "block", "columns")
    n_parts = layout.n_strips
    while n_parts > BRANCHES:
        routes = materialize(
            _to_parent_level(used_columns.withColumn("branch", col("part")))
        )
        (n_routed_columns,) = routes.agg(F.sum(F.size("columns"))).first()
        n_parts = math.ceil(n_parts / BRANCHES)
        n_units = max(layout.n_blocks, n_routed_columns // (BRANCHES * layout.height))
        yield TreeLevel(routes, n_parts, _compute_task_count(routes, n_units))
        distinct_columns = sort_array(array_distinct(flatten(collect_list("columns"))))
        used_columns = routes.groupBy("part", "block").agg(
            distinct_columns.alias("columns")
        )


def plan_layout(
    shape: tuple[int, int],
    n_entries: int,
    n_stored: int,
    n_multiplied: int,
    block_bytes: int,
) -> TileLayout:
    """Return the layout with the fewest blocks and strips of about ``block_bytes`` each.

    ``n_stored`` and ``n_multiplied`` are the numbers of vectors stored and multiplied at a time.
    """
    n_rows, n_columns = shape
    n_blocks = math.ceil(8 * n_stored * n_columns / block_bytes)
    n_strips = math.ceil(
        max(8 * n_multiplied * n_rows, products.CELL_DTYPE.itemsize * n_entries)
        / block_bytes
    )
    return TileLayout(
        n_rows, n_columns, min(n_strips, n_rows), math.ceil(n_columns / n_blocks)
    )


@dataclass(frozen=True)
class TiledMatrix:
    """A sparse matrix partitioned into tiles by row strip and column block.

    A row has at most one entry per column and a dense column is spread over all strips, which avoids skewed tiles.
    """

    tiles: DataFrame
    layout: TileLayout
    levels: tuple[TreeLevel, ...]

    @classmethod
    def of(cls, entries: DataFrame, layout: TileLayout) -> TiledMatrix:
        """Materialize a matrix from distinct ``(row, column, value)`` entries with contiguous, zero-based indices."""
        tile_entries = entries.selectExpr(
            f"int(`row` % {layout.n_strips}) AS strip",
            f"int(`column` DIV {layout.height}) AS block",
            f"int(`row` DIV {layout.n_strips}) AS `row`",
            f"int(`column` % {layout.height}) AS `column`",
            "value",
        )
        by_tile = tile_entries.repartition(
            _compute_task_count(entries, layout.n_strips), "strip", "block"
        ).groupBy("strip", "block")
        tiles = materialize(
            by_tile.applyInArrow(products.pack_tile, products.TILE_SCHEMA)
        )
        return cls(tiles, layout, tuple(_iter_tree_levels(tiles, layout)))

    def energy(self) -> float:
        """Return the sum of squared entries (the squared Frobenius norm)."""
        return self.tiles.agg(F.sum("energy")).first()[0]

    def strips_with(self, chunks: DataFrame) -> DataFrame:
        """Co-partition the tiles and the vector ``chunks`` (one per block) by strip, identified by ``part``.

        Within a strip, each tile is followed by the portion of its block's chunk that it needs.
        """
        n_branches = self.levels[-1].n_parts if self.levels else self.layout.n_strips
        chunks = chunks.withColumn(
            "part", expr(f"explode(sequence(0, {n_branches - 1}))")
        )
        for routes, _, n_tasks in reversed(self.levels):
            chunks_and_routes = union_by_name([chunks, routes]).repartition(
                n_tasks, "part", "block"
            )
            chunks = chunks_and_routes.sortWithinPartitions(
                "part", "block", "branch"
            ).mapInArrow(products.forward, CHUNK_SCHEMA)
        tiles = self.tiles.select(col("strip").alias("part"), "block", "cells")
        tiles_and_chunks = union_by_name([tiles, chunks]).repartitionById(
            _compute_task_count(tiles, self.layout.n_strips), "part"
        )
        return tiles_and_chunks.sortWithinPartitions("part", "block", isnull("cells"))

    def gram_shares(self, chunks: DataFrame, n_vectors: int) -> DataFrame:
        """Multiply the Gram matrix A'A by the vectors, returning at most ``BRANCHES`` partial sums per block."""
        multiply_fn = partial(products.gram_shares, self.layout, n_vectors)
        partial_sums = self.strips_with(chunks).mapInArrow(multiply_fn, CHUNK_SCHEMA)
        for level in self.levels:
            partial_sums = _sum_partial_blocks(partial_sums, level.n_tasks)
        return partial_sums


@dataclass(frozen=True)
class BlockVectors:
    """Distributed implementation of the eigensolver's ``Vectors`` for the operator A'A.

    Each new state is checkpointed and invalidates the previous one. The task that builds a block also computes the
    inner products of its vectors with the new vectors (those after the first ``n_kept``). These are stored in separate
    columns, so they can be read without scanning the vectors.
    """

    matrix: TiledMatrix
    state: DataFrame
    count: int
    n_kept: int
    saved: RollingCheckpoint

    @classmethod
    def random(cls, matrix: TiledMatrix, n_vectors: int) -> BlockVectors:
        spark = matrix.tiles.sparkSession
        n_blocks = matrix.layout.n_blocks
        block_ids = spark.range(
            n_blocks, numPartitions=_compute_task_count(matrix.tiles, n_blocks)
        )
        state = block_ids.mapInArrow(
            partial(products.random_blocks, matrix.layout, n_vectors), STATE_SCHEMA
        )
        return cls(matrix, state, n_vectors, 0, RollingCheckpoint(spark, "basis"))

    @property
    def blocks(self) -> DataFrame:
        return self.state.filter(isnull("part")).select("block", "vectors")

    @property
    def size(self) -> int:
        return self.matrix.layout.n_columns

    @contextmanager
    def _sent(self, coeffs: np.ndarray) -> Iterator[Broadcast]:
        """Broadcast ``coeffs`` for the context. It has one row per vector, so its size does not grow with A."""
        coeffs_bc = self.state.sparkSession.sparkContext.broadcast(coeffs)
        yield coeffs_bc
        coeffs_bc.destroy()

    def _mixed(self, coeffs_bc: Broadcast, first: int = 0) -> DataFrame:
        return self.blocks.mapInArrow(
            partial(products.mix_blocks, self.matrix.layout, coeffs_bc, first),
            CHUNK_SCHEMA,
        )

    def inner_products(self, first: int) -> np.ndarray:
        partial_sums, n_parts = (
            self.state.filter(isnotnull("part")).drop("vectors"),
            self.matrix.layout.n_blocks,
        )
        while n_parts > BRANCHES:
            n_parts = math.ceil(n_parts / BRANCHES)
            partial_sums = _sum_partial_blocks(
                partial_sums, _compute_task_count(partial_sums, n_parts)
            )
        total = sum(
            np.frombuffer(values.as_buffer())
            for values in partial_sums.select("values").toArrow()["values"]
        )
        return total.reshape(self.count, self.count - self.n_kept)[
            :, first - self.n_kept :
        ]

    def rebuilt(self, n_kept: int, coeffs: np.ndarray, n_images: int) -> BlockVectors:
        layout = self.matrix.layout
        rows = self.blocks.withColumn("part", lit(-1))
        with self._sent(coeffs) as coeffs_bc:
            if n_images:
                rows = union_by_name(
                    [
                        rows,
                        self.matrix.gram_shares(
                            self._mixed(coeffs_bc, coeffs.shape[1] - n_images), n_images
                        ),
                    ]
                )
            partitioned = rows.repartitionById(
                _compute_task_count(rows, layout.n_blocks), "block"
            ).sortWithinPartitions("block", "part")
            rebuild_fn = partial(
                products.rebuild_blocks, layout, n_kept, coeffs_bc, n_images
            )
            state = self.saved.save(partitioned.mapInArrow(rebuild_fn, STATE_SCHEMA))
        return replace(
            self, state=state, count=n_kept + coeffs.shape[1] + n_images, n_kept=n_kept
        )

    def column_factors(self, coeffs: np.ndarray) -> DataFrame:
        """Return each matrix column's ``index`` and ``factors``: its row of ``V @ coeffs``, where V is the basis."""
        with self._sent(coeffs) as coeffs_bc:
            unpack_fn = partial(products.column_factors, self.matrix.layout)
            return materialize(
                self._mixed(coeffs_bc).mapInArrow(unpack_fn, FACTOR_SCHEMA)
            )

    def row_factors(self, coeffs: np.ndarray) -> DataFrame:
        """Return each matrix row's ``index`` and ``factors``: its row of ``A @ V @ coeffs``, where V is the basis."""
        with self._sent(coeffs) as coeffs_bc:
            multiply_fn = partial(
                products.row_factors, self.matrix.layout, coeffs.shape[1]
            )
            return materialize(
                self.matrix.strips_with(self._mixed(coeffs_bc)).mapInArrow(
                    multiply_fn, FACTOR_SCHEMA
                )
            )
