"""Tests for the correctness and shuffle volume of products of a tiled sparse matrix and block vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull

from matinee.kernels.products import CHUNK_SCHEMA, TileLayout
from matinee.models import tiled
from matinee.models.tiled import BlockVectors, TiledMatrix
from tests.builders import make_df, rows_of

LAYOUT = TileLayout(n_rows=120, n_columns=95, n_strips=20, height=10)


@pytest.fixture(scope="module")
def dense():
    """Return a NumPy matrix with one fully populated column and at most two other nonzero entries per row."""
    rng = np.random.default_rng(0)
    rows = np.arange(LAYOUT.n_rows)
    values = np.zeros((LAYOUT.n_rows, LAYOUT.n_columns))
    for columns in (
        rows % LAYOUT.n_columns,
        rng.integers(LAYOUT.n_columns, size=len(rows)),
        17,
    ):
        values[rows, columns] = rng.standard_normal(len(rows))
    return values


@pytest.fixture(scope="module")
def matrix(spark, dense):
    entries = [
        (row, column, float(dense[row, column]))
        for row, column in np.argwhere(dense).tolist()
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiled, "BRANCHES", 3)
        yield TiledMatrix.of(
            make_df(spark, "`row` bigint, `column` bigint, value double", entries),
            LAYOUT,
        )


def collect_factors(factors_df):
    return np.array([values for _, values in rows_of(factors_df)])


def test_products_with_multilevel_tree_match_dense_products(matrix, dense):
    assert len(matrix.levels) == 2
    coefficients = np.random.default_rng(1).standard_normal((3, 2))
    vectors = BlockVectors.random(matrix, 3).rebuilt(3, coefficients, 2)
    columns = collect_factors(vectors.column_factors(np.eye(7)))
    initial, combined, gram_products = np.split(columns, [3, 5], axis=1)
    np.testing.assert_allclose(combined, initial @ coefficients, atol=1e-10)
    np.testing.assert_allclose(gram_products, dense.T @ dense @ combined, atol=1e-10)
    np.testing.assert_allclose(
        vectors.inner_products(4), columns.T @ columns[:, 4:], atol=1e-8
    )
    np.testing.assert_allclose(
        collect_factors(vectors.row_factors(np.eye(7))), dense @ columns, atol=1e-10
    )


def test_strip_receives_only_its_nonzero_columns(spark, matrix, dense):
    block_columns = [LAYOUT.columns_of(block) for block in range(LAYOUT.n_blocks)]
    full_chunks = [
        (0, block, list(range(len(columns))), columns.astype(float).tobytes())
        for block, columns in enumerate(block_columns)
    ]
    received_df = matrix.strips_with(make_df(spark, CHUNK_SCHEMA, full_chunks)).filter(
        isnotnull("values")
    )
    received_pairs = [
        (strip, column)
        for strip, values in rows_of(received_df, "part", "values")
        for column in np.frombuffer(values)
    ]
    assert sorted(received_pairs) == sorted(
        {(row % LAYOUT.n_strips, column) for row, column in np.argwhere(dense)}
    )
    assert len(received_pairs) < LAYOUT.n_strips * LAYOUT.n_columns / 5
