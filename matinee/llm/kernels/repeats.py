"""Substring deduplication kernels that operate on compressed text blocks and shards of candidate passages.

A *chunk* is all or part of a document: the ``text`` at byte offset ``start`` of document ``row``. Sorting by
``id_order``, ``text_order`` and ``row`` determines which of two documents comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from matinee.kernels.arrays import as_numpy, to_list_array
from matinee.llm.kernels.anchors import (
    MEMBER_BITS,
    KEY_RESPONSE_DTYPE,
    WindowRuns,
    build_key_requests,
)
from matinee.llm.kernels.bwt import (
    MAX_ROWS,
    TransformRows,
    BurrowsWheelerTransform,
    merge_transforms,
    transform,
)
from matinee.llm.kernels.texts import (
    to_binary_column,
    dictionary_encode,
    find_sorted,
    flatten_bytes,
    lengths_to_offsets,
    segment_positions,
    run_bounds,
    segment_sums,
    slice_batches,
    take_or_default,
)

BLOCK_SCHEMA = "block long, n_bytes long, packed binary"
CHUNK_SCHEMA = "id_order long, text_order long, row long, start long, text binary"
PASSAGE_SCHEMA = f"{CHUNK_SCHEMA}, family long"
SHARD_SCHEMA = "group int, preceding binary, uses binary"
REPEAT_SPAN_SCHEMA = f"{CHUNK_SCHEMA}, end long"
REMAINDER_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)

_SORT_KEYS = ["id_order", "text_order", "row"]
_BLOCKS_PER_PARTITION = 1 << 17

RunFinder = Callable[[np.ndarray, np.ndarray], WindowRuns]


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack chunks into numbered, compressed blocks. Documents without a ``row`` get one that encodes their block ID."""
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
    for block_id, chunks in enumerate(
        slice_batches(batches, size=block_bytes), first_block_id
    ):
        if block_id == first_block_id + _BLOCKS_PER_PARTITION:
            raise ValueError(
                f"A partition holds over {_BLOCKS_PER_PARTITION} blocks; repartition the documents"
            )
        if "row" not in chunks.schema.names:
            chunks = chunks.append_column(
                "row", pa.array((block_id << MEMBER_BITS) + np.arange(len(chunks)))
            )
        n_bytes = len(flatten_bytes(chunks["text"])[0])
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_bytes": [n_bytes],
                "packed": [_serialize_batch(chunks)],
            }
        )


def cast_ballots(
    batches: Iterator[pa.RecordBatch], find_runs: RunFinder, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each block's window keys, partitioned into buckets for counting."""
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["packed"]):
            yield build_key_requests(
                block_id,
                find_runs(*flatten_bytes(_deserialize_batch(packed)["text"])),
                n_buckets,
            )


def _locate_in_documents(
    chunks: pa.Table, offsets: np.ndarray, starts: np.ndarray
) -> pa.Table:
    """Map positions in the concatenated chunks, delimited by ``offsets``, to document keys and document offsets."""
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_offsets = (
        as_numpy(chunks["start"])[chunk_indices] + starts - offsets[chunk_indices]
    )
    return (
        chunks.select(_SORT_KEYS)
        .take(chunk_indices)
        .append_column("start", pa.array(doc_offsets))
    )


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return pa.array(
        (
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ),
        pa.binary(),
    )


def extract_passages(
    blocks: pa.Table, responses: pa.Table, find_runs: RunFinder, length: int
) -> pa.Table:
    """Extract one block's candidate passages: maximal runs of same-family windows within each contiguous segment."""
    if not len(responses):
        return pa.table({})
    chunks = pa.table(_deserialize_batch(blocks["packed"][0]))
    data, offsets = flatten_bytes(chunks["text"].chunk(0))
    runs = find_runs(data, offsets)
    entries = flatten_bytes(responses["entries"].combine_chunks())[0].view(
        KEY_RESPONSE_DTYPE
    )
    entries = entries[np.argsort(entries["key"])]
    families = take_or_default(
        entries["family"], find_sorted(entries["key"].copy(), runs.keys), missing=-1
    )
    bounds = np.union1d(run_bounds(families), run_bounds(runs.stretches))
    is_candidate = families[bounds[:-1]] >= 0
    first_runs = bounds[:-1][is_candidate]
    last_runs = bounds[1:][is_candidate] - 1
    passages = _locate_in_documents(chunks, offsets, runs.starts[first_runs])
    texts = _slice_byte_ranges(
        data, runs.starts[first_runs], runs.ends[last_runs] + length - 1
    )
    return passages.append_column("text", texts).append_column(
        "family", pa.array(families[first_runs])
    )


def transform_shard(passages: pa.Table) -> pa.Table:
    """Encode a shard's passages as a Burrows-Wheeler transform, which replaces their text.

    Identical passages are deduplicated into one string. ``uses`` lists every occurrence and flags the earliest with
    ``is_first``.
    """
    shards = []
    sorted_passages = passages.sort_by(
        [(name, "ascending") for name in (*_SORT_KEYS, "start")]
    )
    for batch in slice_batches(
        sorted_passages.combine_chunks().to_batches(), size=MAX_ROWS // 2
    ):
        string_ids, distinct_texts = dictionary_encode(batch["text"])
        data, offsets = flatten_bytes(distinct_texts)
        last_column, primary_indices = transform(data, offsets)
        occurrences = {
            name: batch[name] for name in (*_SORT_KEYS, "start", "is_split")
        } | {
            "length": np.diff(offsets)[string_ids],
            "whole_row": primary_indices[string_ids],
            "is_first": np.diff(np.maximum.accumulate(string_ids), prepend=-1) > 0,
        }
        shards.append(
            {
                "preceding": last_column.tobytes(),
                "uses": _serialize_batch(pa.record_batch(occurrences)),
            }
        )
    return pa.Table.from_pylist(shards).add_column(
        0, "group", pa.repeat(passages["group"][0], len(shards))
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _build_spans(locations: pa.Table, lengths: np.ndarray) -> pa.Table:
    spans = locations.select([*_SORT_KEYS, "start"]).append_column(
        "text", pa.nulls(len(locations), pa.binary())
    )
    return spans.append_column("end", pa.array(as_numpy(locations["start"]) + lengths))


def merge_shards(shards: pa.Table, length: int) -> pa.Table:
    """Merge a group's transforms and find its duplicate spans.

    In each interval of rows sharing a ``length``-byte prefix, all but the earliest occurrence are duplicates, reported
    as ``start`` and ``end`` offsets. If a family was split across groups, its remaining windows may still duplicate
    one in another group, so they are returned as chunks with their ``text``.
    """
    occurrences = list(map(_deserialize_batch, shards["uses"]))
    first_occurrences = [batch.filter(batch["is_first"]) for batch in occurrences]
    last_columns = (
        np.frombuffer(column.as_buffer(), np.uint8) for column in shards["preceding"]
    )
    rows = TransformRows(
        [
            BurrowsWheelerTransform(column, as_numpy(batch["whole_row"]))
            for column, batch in zip(last_columns, first_occurrences)
        ]
    )
    interleave = merge_transforms(rows, length)
    strings = pa.Table.from_batches(first_occurrences)

    lengths = as_numpy(strings["length"])
    offsets = lengths_to_offsets(lengths + 1)
    local_positions = segment_positions(lengths + 1)
    positions = rows.positions(lengths)
    _, doc_ranks = np.unique(
        np.column_stack([as_numpy(strings[name]) for name in _SORT_KEYS]),
        axis=0,
        return_inverse=True,
    )
    suffix_array = positions[interleave.order]
    intervals = interleave.intervals(length)
    order_keys = (
        np.repeat((doc_ranks << 32) + as_numpy(strings["start"]), lengths + 1)
        + local_positions
    )[suffix_array]
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[suffix_array] = order_keys > np.repeat(
        np.minimum.reduceat(order_keys, intervals[:-1]), np.diff(intervals)
    )

    starts, ends = _find_true_runs(is_duplicate)
    duplicate_spans = _build_spans(
        _locate_in_documents(strings, offsets, starts), ends - starts + length - 1
    )
    # Later occurrences of a string share the first occurrence's rows, so they are always duplicates in full.
    later_occurrences = pa.Table.from_batches(
        [batch.filter(~as_numpy(batch["is_first"])) for batch in occurrences]
    )

    n_unresolved = np.where(as_numpy(strings["is_split"]), lengths - length + 1, 0)
    starts, ends = _find_true_runs(
        (local_positions < np.repeat(n_unresolved, lengths + 1)) & ~is_duplicate
    )
    data = np.empty(len(positions), np.uint8)
    data[positions] = rows.heads - rows.n_strings
    unresolved = _locate_in_documents(strings, offsets, starts).append_column(
        "text", _slice_byte_ranges(data, starts, ends + length - 1)
    )
    unresolved = unresolved.append_column("end", pa.nulls(len(starts), pa.int64()))
    return pa.concat_tables(
        [
            duplicate_spans,
            _build_spans(later_occurrences, as_numpy(later_occurrences["length"])),
            unresolved,
        ]
    )


def remove_spans(blocks: pa.Table, repeated: pa.Table) -> pa.Table:
    """Remove duplicate spans from one block, returning each document's merged spans and remaining bytes."""
    documents = _deserialize_batch(blocks["packed"][0])
    data, offsets = flatten_bytes(documents["text"])
    doc_indices = as_numpy(repeated["row"]) & (2**MEMBER_BITS - 1)
    starts, ends = (
        np.sort((doc_indices << 32) + as_numpy(repeated[name]))
        for name in ("start", "end")
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    (doc_indices, starts), ends = (
        np.divmod(starts[is_gap[:-1]], 2**32),
        ends[is_gap[1:]] % 2**32,
    )

    edges = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + offsets[doc_indices, None]).ravel(),
            [len(data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_spans = np.bincount(doc_indices, minlength=len(documents))
    remaining_lengths = np.diff(offsets) - segment_sums(
        ends - starts, lengths_to_offsets(n_spans)
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": to_list_array(
                n_spans, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            ),
            "kept": to_binary_column(
                data[keep_mask], lengths_to_offsets(remaining_lengths)
            ),
        }
    )
