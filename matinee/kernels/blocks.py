"""Pack rows into blocks of NumPy records, group messages by block id, and convert results back to rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import as_numpy

ROWS_PER_CHUNK = 1 << 13

# Both use built-in types so executors can deserialize them without the library installed.
Block = dict[str, Any]
Message = tuple


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer paired with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, starts[1:]))


def iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def cut_rows(
    layout: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's rows by ``block`` and serialize each group as one binary ``piece``."""
    for batch in filter(len, batches):
        rows = np.empty(len(batch), layout)
        for name in layout.names:
            rows[name] = as_numpy(batch[name])
        payloads = {
            block_id: rows[indices].tobytes()
            for block_id, indices in group_indices_by_value(as_numpy(batch["block"]))
        }
        yield pa.record_batch(
            {"block": list(payloads), "piece": list(payloads.values())}
        )


def join_pieces(layout: np.dtype, delivered: tuple[Block, list[bytes]]) -> Block:
    return {"rows": np.frombuffer(b"".join(delivered[1]), layout)}


def gather(
    items: Iterable[tuple[int, Block | Message]],
) -> Iterator[tuple[int, tuple[Block, list[Message]]]]:
    """Group a partition's items by block id, merging partial blocks and collecting their messages."""
    groups = defaultdict(lambda: ({}, []))
    for block_id, item in items:
        block, messages = groups[block_id]
        if isinstance(item, dict):
            block.update(item)
        else:
            messages.append(item)
    while groups:
        yield groups.popitem()


def serialize_table(table: pa.Table) -> Iterator[bytes]:
    """Serialize a table as Arrow IPC chunks, which transfer from Python to Spark much faster than rows."""
    for batch in table.to_batches(ROWS_PER_CHUNK):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield sink.getvalue().to_pybytes()


def unpack_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each ``piece`` produced by :func:`serialize_table` into record batches."""
    for batch in batches:
        for payload in batch["piece"]:
            yield from pa.ipc.open_stream(payload.as_py())
