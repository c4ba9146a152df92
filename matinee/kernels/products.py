"""Distributed products of a tiled sparse matrix and a set of long, block-partitioned vectors.

The vectors are split into *blocks* of ``height`` components, stored vector by vector. The matrix columns are split the
same way, and its rows are assigned round-robin to *strips*. A *tile* holds the entries of one strip and block. Data is
shuffled between blocks and strips as *chunks*: the vectors' components for a sorted subset of a block's ``columns``,
stored column by column. No function here holds more than one strip and one block in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext

from matinee.kernels.arrays import as_numpy, matrix_to_list_array

TILE_SCHEMA = "strip int, block int, cells binary, columns array<int>, energy double"
CHUNK_SCHEMA = "part int, block int, columns array<int>, values binary"
# A row holds either a block's ``vectors`` or a chunk with the partial inner products of one partition (``part``).
STATE_SCHEMA = f"{CHUNK_SCHEMA}, vectors binary"
FACTOR_SCHEMA = "index bigint, factors array<double>"
CELL_DTYPE = np.dtype([("row", "<i4"), ("column", "<i4"), ("value", "<f8")])

_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "block": pa.int32(),
        "columns": pa.list_(pa.int32()),
        "values": pa.binary(),
    }
)
_VALUES_PER_STEP = 1 << 17

Batches = Iterator[pa.RecordBatch]


class TileLayout(NamedTuple):
    """Maps row ``r`` to strip ``r % n_strips`` and column ``c`` to block ``c // height``. The last block is padded."""

    n_rows: int
    n_columns: int
    n_strips: int
    height: int

    @property
    def n_blocks(self) -> int:
        return -(-self.n_columns // self.height)

    def rows_of(self, strip: int) -> np.ndarray:
        return np.arange(strip, self.n_rows, self.n_strips)

    def columns_of(self, block: int) -> np.ndarray:
        return np.arange(
            block * self.height, min((block + 1) * self.height, self.n_columns)
        )


def _iter_records(batches: Batches) -> Iterator[pa.StructScalar]:
    return (record for batch in batches for record in batch.to_struct_array())


def _group_records(
    batches: Batches, key: str
) -> Iterator[tuple[int, Iterator[pa.StructScalar]]]:
    return groupby(_iter_records(batches), lambda record: record[key].as_py())


def _read_vectors(record: pa.StructScalar, layout: TileLayout) -> np.ndarray:
    return np.frombuffer(record["vectors"].as_buffer()).reshape(-1, layout.height)


def _read_column_indices(record: pa.StructScalar) -> np.ndarray:
    return as_numpy(record["columns"].values)


def _unpack_chunk(chunk: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    columns = _read_column_indices(chunk)
    return columns, np.frombuffer(chunk["values"].as_buffer()).reshape(len(columns), -1)


def _to_binary_array(values: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.array([0, values.nbytes], np.int32)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), 1, buffers)


def _columns_to_list_array(columns: np.ndarray) -> pa.ListArray:
    return matrix_to_list_array(columns.astype(np.int32)[None])


def _piece(
    part: int, block: int, columns: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[part], [block], _columns_to_list_array(columns), _to_binary_array(values)],
        schema=_CHUNK_ARROW_SCHEMA,
    )


def _state(blocks: Iterable[tuple[int, np.ndarray]], first: int) -> Batches:
    """Yield the blocks, then this partition's partial inner products of all vectors with ``vectors[first:]``."""
    inner_products = 0
    for block, vectors in blocks:
        inner_products += vectors @ vectors[first:].T
        yield pa.RecordBatch.from_pylist(
            [{"block": block}], _CHUNK_ARROW_SCHEMA
        ).append_column("vectors", _to_binary_array(vectors))
    if np.ndim(inner_products):
        chunk = _piece(
            TaskContext.get().partitionId(),
            0,
            np.arange(len(inner_products)),
            inner_products,
        )
        yield chunk.append_column("vectors", pa.nulls(1, pa.binary()))


def pack_tile(rows: pa.Table) -> pa.Table:
    """Pack a tile's ``(strip, block, row, column, value)`` rows into one row, with the sum of squared values."""
    cells = np.empty(len(rows), CELL_DTYPE)
    sorted_rows = rows.sort_by([("row", "ascending"), ("column", "ascending")])
    for name in CELL_DTYPE.names:
        cells[name] = as_numpy(sorted_rows[name])
    tile = (
        rows.select(["strip", "block"])
        .slice(0, 1)
        .append_column("cells", [[cells.tobytes()]])
    )
    tile = tile.append_column(
        "columns", _columns_to_list_array(np.unique(cells["column"]))
    )
    return tile.append_column("energy", [[np.square(cells["value"]).sum()]])


def random_blocks(layout: TileLayout, n_vectors: int, batches: Batches) -> Batches:
    """Build a state of random vectors for each block ``id``, seeded by block so that task retries are deterministic."""

    def generate_vectors(block: int) -> np.ndarray:
        vectors = np.random.default_rng(block).standard_normal(
            (n_vectors, layout.height)
        )
        vectors[:, len(layout.columns_of(block)) :] = 0
        return vectors

    return _state(
        (
            (block, generate_vectors(block))
            for batch in batches
            for block in batch["id"].to_pylist()
        ),
        0,
    )


def mix_blocks(
    layout: TileLayout, mix: Broadcast, first: int, batches: Batches
) -> Batches:
    """Yield one full chunk per block: linear combinations of its vectors with coefficients ``mix.value[:, first:]``."""
    for record in _iter_records(batches):
        block = record["block"].as_py()
        n_columns = len(layout.columns_of(block))
        yield _piece(
            0,
            block,
            np.arange(n_columns),
            _read_vectors(record, layout).T[:n_columns] @ mix.value[:, first:],
        )


def forward(batches: Batches) -> Batches:
    """Route each chunk to the ``branch`` named by each row that follows it, keeping only that row's ``columns``."""
    for record in _iter_records(batches):
        if record["values"].is_valid:
            columns, values = _unpack_chunk(record)
        else:
            needed = _read_column_indices(record)
            yield _piece(
                record["branch"].as_py(),
                record["block"].as_py(),
                needed,
                values[columns.searchsorted(needed)],
            )


def add_up(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally sum the chunks of one ``(part, block)`` group over the union of their columns."""
    acc_columns, acc_values = np.empty(0, np.int32), 0
    for record in _iter_records(pieces):
        columns, values = _unpack_chunk(record)
        merged_columns = np.union1d(acc_columns, columns)
        sums = np.zeros((len(merged_columns), values.shape[1]))
        sums[merged_columns.searchsorted(acc_columns)] = acc_values
        sums[merged_columns.searchsorted(columns)] += values
        acc_columns, acc_values = merged_columns, sums
    yield _piece(
        record["part"].as_py(), record["block"].as_py(), acc_columns, acc_values
    )


def _add_sparse_product(
    out: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Compute ``out += sparse @ dense``, batching rows by entry count because NumPy needs rectangular arrays."""
    order = np.argsort(rows, kind="stable")
    lengths = np.bincount(rows)
    row_offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        matching_rows = np.flatnonzero(lengths == length)
        batch_size = max(1, _VALUES_PER_STEP // (length * dense.shape[1]))
        for start in range(0, len(matching_rows), batch_size):
            batch_rows = matching_rows[start : start + batch_size]
            cell_indices = order[row_offsets[batch_rows, None] + np.arange(length)]
            out[batch_rows] += (
                values[cell_indices][:, None, :] @ dense[columns[cell_indices]]
            )[:, 0]


def _multiply_strip(
    layout: TileLayout, strip: int, n_vectors: int, records: Iterable[pa.StructScalar]
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a strip's product with the vectors, and its tiles by block. Each tile must precede its vector chunk."""
    product = np.zeros((len(layout.rows_of(strip)), n_vectors))
    tiles = {}
    for record in records:
        block = record["block"].as_py()
        if record["cells"].is_valid:
            tiles[block] = np.frombuffer(record["cells"].as_py(), CELL_DTYPE)
        elif (cells := tiles.get(block)) is not None:
            columns, values = _unpack_chunk(record)
            _add_sparse_product(
                product,
                cells["row"],
                columns.searchsorted(cells["column"]),
                cells["value"],
                values,
            )
    return product, tiles


def gram_shares(layout: TileLayout, n_vectors: int, batches: Batches) -> Batches:
    """Yield each strip's partial sum of A'(A X) as chunks, restricted to the columns in which it has entries."""
    for strip, records in _group_records(batches, "part"):
        product, tiles = _multiply_strip(layout, strip, n_vectors, records)
        for block, cells in tiles.items():
            columns, positions = np.unique(cells["column"], return_inverse=True)
            partial_sum = np.zeros((len(columns), n_vectors))
            _add_sparse_product(
                partial_sum, positions, cells["row"], cells["value"], product
            )
            yield _piece(strip, block, columns, partial_sum)


def rebuild_blocks(
    layout: TileLayout, n_kept: int, mix: Broadcast, n_images: int, batches: Batches
) -> Batches:
    """Build the next state: per block, its first ``n_kept`` vectors, the ``mix`` combinations and its summed chunks."""
    n_basis = n_kept + mix.value.shape[1]

    def rebuild_block(records: Iterable[pa.StructScalar]) -> np.ndarray:
        vectors = np.zeros((n_basis + n_images, layout.height))
        for record in records:
            if record["vectors"].is_valid:
                previous = _read_vectors(record, layout)
                vectors[:n_kept], vectors[n_kept:n_basis] = (
                    previous[:n_kept],
                    mix.value.T @ previous,
                )
            else:
                columns, values = _unpack_chunk(record)
                vectors[n_basis:, columns] += values.T
        return vectors

    return _state(
        (
            (block, rebuild_block(records))
            for block, records in _group_records(batches, "block")
        ),
        n_kept,
    )


def row_factors(layout: TileLayout, n_vectors: int, batches: Batches) -> Batches:
    """Yield the factors of each matrix row: its dot products with the vectors."""
    for strip, records in _group_records(batches, "part"):
        product, _ = _multiply_strip(layout, strip, n_vectors, records)
        yield pa.record_batch(
            {"index": layout.rows_of(strip), "factors": matrix_to_list_array(product)}
        )


def column_factors(layout: TileLayout, batches: Batches) -> Batches:
    """Yield the factors of each matrix column: the vectors' components at that column's index."""
    for record in _iter_records(batches):
        columns, values = _unpack_chunk(record)
        index = layout.columns_of(record["block"].as_py())[columns]
        yield pa.record_batch({"index": index, "factors": matrix_to_list_array(values)})
