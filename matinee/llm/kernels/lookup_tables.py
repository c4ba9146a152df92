"""Squared distances between integer vectors and centroids, computed with lookup tables.

Each block of vectors is dictionary-encoded per dimension: a component is stored as an index into that dimension's
distinct values. Each squared difference is then computed once per value and centroid, however many vectors share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import matrix, as_numpy

BLOCK_SCHEMA = "vec_ids array<long>, values array<array<long>>, codes binary"
TOTAL_SCHEMA = "cluster int, n_vectors long, inertia decimal(38, 0), sums array<long>"
ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"

_VECTORS_PER_BLOCK = 1 << 14
_CENTROIDS_PER_TABLE = 256
_MAX_COMPONENT = 2**48


def quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` for every component, computed in double precision."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if np.abs(scaled).max() > _MAX_COMPONENT:
        raise OverflowError(
            "A component is too large for exact 64-bit arithmetic; choose a smaller scale"
        )
    return scaled.astype(np.int64)


def encode_blocks(
    batches: Iterator[pa.RecordBatch], scale: int
) -> Iterator[pa.RecordBatch]:
    """Quantize ``(vec_id, embedding)`` rows and dictionary-encode them into blocks."""
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BLOCK):
            rows = batch.slice(start, _VECTORS_PER_BLOCK)
            dimensions = quantize(matrix(rows["embedding"]), scale).T
            values, codes = zip(
                *(
                    np.unique(components, return_inverse=True)
                    for components in dimensions
                )
            )
            yield pa.record_batch(
                {
                    "vec_ids": pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"]),
                    "values": [list(values)],
                    "codes": [np.array(codes, np.uint16).tobytes()],
                }
            )


class EncodedBlock:
    """Dictionary-encoded vectors: ``codes[dimension, vector]`` indexes into the sorted ``values[dimension]``."""

    def __init__(self, row: pa.StructScalar):
        self.values = [
            as_numpy(dictionary.values) for dictionary in row["values"].values
        ]
        self.codes = np.frombuffer(row["codes"].as_buffer(), np.uint16).reshape(
            len(self.values), -1
        )

    def _distances(self, centroids: np.ndarray) -> np.ndarray:
        value_ranges = np.array([values[[0, -1]] for values in self.values], np.float64)
        if (
            np.square(value_ranges - centroids[:, :, None])
            .max(axis=2)
            .sum(axis=1)
            .max()
            >= 2.0**63
        ):
            raise OverflowError(
                "A squared distance may not fit 64 bits; choose a smaller scale"
            )
        distances = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for values, codes, components in zip(self.values, self.codes, centroids.T):
            table = np.square(values[:, None] - components)
            distances += table.take(codes, axis=0)
        return distances

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid and its squared distance, breaking ties by lowest centroid index."""
        clusters = np.zeros(self.codes.shape[1], np.int32)
        min_dist = np.full(len(clusters), np.iinfo(np.int64).max)
        for start in range(0, len(centroids), _CENTROIDS_PER_TABLE):
            distances = self._distances(centroids[start : start + _CENTROIDS_PER_TABLE])
            chunk_min = distances.min(axis=1)
            is_nearer = chunk_min < min_dist
            clusters[is_nearer], min_dist[is_nearer] = (
                start + distances.argmin(axis=1)[is_nearer],
                chunk_min[is_nearer],
            )
        return clusters, min_dist


def _sum_by_cluster(
    clusters: np.ndarray, values: np.ndarray, n_clusters: int
) -> np.ndarray:
    sums = np.zeros(n_clusters, np.int64)
    np.add.at(sums, clusters, values)
    return sums


def cluster_totals(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates for each block's non-empty clusters: vector count, inertia and component sums."""
    for block in (
        EncodedBlock(row) for batch in batches for row in batch.to_struct_array()
    ):
        assignments, distances = block.nearest(centroids)
        clusters, inverse, counts = np.unique(
            assignments, return_inverse=True, return_counts=True
        )
        sums = [
            _sum_by_cluster(inverse, values[codes], len(clusters))
            for values, codes in zip(block.values, block.codes)
        ]
        # Sum the high and low 32 bits of the distances separately, since the total may overflow 64 bits.
        high, low = (
            _sum_by_cluster(inverse, half, len(clusters)).astype(object)
            for half in np.divmod(distances, 2**32)
        )
        inertia = pa.array((high * 2**32 + low).tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {
                "cluster": clusters,
                "n_vectors": counts,
                "inertia": inertia,
                "sums": list(np.column_stack(sums)),
            }
        )


def assign_vectors(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to its nearest centroid, yielding ``(vec_id, cluster, distance)`` rows."""
    for row in (row for batch in batches for row in batch.to_struct_array()):
        clusters, distances = EncodedBlock(row).nearest(centroids)
        yield pa.record_batch(
            {
                "vec_id": row["vec_ids"].values,
                "cluster": clusters,
                "distance": distances,
            }
        )
