"""Pack documents into blocks, count each block's words and byte n-grams, and score documents from their weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import as_numpy
from matinee.llm.kernels.ppm import gram_mask
from matinee.llm.kernels.texts import (
    Words,
    dictionary_encode,
    flatten_bytes,
    segment_sums,
    slice_batches,
    take_or_default,
)

# Start and end sentinels. They cannot collide with real data: these bytes never occur in UTF-8, and no word is empty.
START, END, END_WORD = b"\xfe", b"\xff", b""

_SLICE_BYTES = 4 << 20
_GRAMS_AT_ONCE = 1 << 21
_PADDING = START * 7

CountBatches = Iterator[tuple[pa.Array, np.ndarray]]


def _serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return pa.record_batch(
        {"documents": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
    )


def _deserialize_block(block: pa.BinaryScalar) -> Iterator[pa.RecordBatch]:
    return iter(
        pa.ipc.open_stream(
            block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
    )


def pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Normalize ``(doc_id, held_out, text)`` rows and compress about ``block_bytes`` of them into each output row."""
    buffered, n_bytes = [], 0
    for batch in slice_batches(batches, size=min(block_bytes, _SLICE_BYTES)):
        buffered.append(
            batch.drop_columns("text").append_column(
                "text", Words(pc.ascii_lower(batch["text"])).texts()
            )
        )
        n_bytes += buffered[-1].nbytes
        if n_bytes >= block_bytes:
            yield _serialize_block(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield _serialize_block(buffered)


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams, one per byte and end sentinel, along with each text's offsets within the chunk."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(_PADDING, texts, END, b"")
    )
    for start in range(len(_PADDING), len(data), _GRAMS_AT_ONCE):
        length = min(_GRAMS_AT_ONCE, len(data) - start)
        ngrams = np.ndarray(
            length, ">i8", data, start - len(_PADDING), (1,)
        ) & gram_mask(order)
        padding_indices = np.flatnonzero(data[start : start + length] == ord(START))
        bounds = np.clip(offsets - start, 0, length)
        yield np.delete(ngrams, padding_indices), bounds - np.searchsorted(
            padding_indices, bounds
        )


def tally_words(texts: pa.Array) -> CountBatches:
    word_counts = pc.value_counts(Words(texts).column())
    yield word_counts.field("values"), as_numpy(word_counts.field("counts"))
    yield pa.array([END_WORD]), np.array([len(texts)])


def tally_grams(texts: pa.Array, order: int) -> CountBatches:
    for ngrams, _ in _grams(texts, order):
        distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
        yield pa.array(distinct_ngrams), counts


def census(
    blocks: Iterator[pa.RecordBatch],
    key: str,
    tally: Callable[[pa.Array], CountBatches],
) -> Iterator[pa.RecordBatch]:
    """Yield each ``block``'s distinct keys and their ``count`` in training texts, which is zero for held-out-only keys."""
    for batch in blocks:
        for block, documents in zip(batch["block"], batch["documents"]):
            keys, counts = [], []
            for doc_batch in _deserialize_block(documents):
                for is_train in (True, False):
                    for batch_keys, batch_counts in tally(
                        doc_batch["text"].filter(
                            pc.not_equal(doc_batch["held_out"], is_train)
                        )
                    ):
                        keys.append(batch_keys)
                        counts.append(batch_counts * is_train)
            codes, distinct_keys = dictionary_encode(pa.concat_arrays(keys))
            totals = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block, len(distinct_keys)),
                    key: distinct_keys,
                    "count": totals,
                }
            )


def _make_weight_lookup(
    weights: pa.Table, key: str
) -> Callable[[pa.Array | np.ndarray], np.ndarray]:
    key_weights = weights.filter(weights[key].is_valid())
    keys = key_weights[key].combine_chunks()
    values = as_numpy(key_weights["weight"])
    return lambda query_keys: take_or_default(
        values, as_numpy(pc.index_in(query_keys, keys).fill_null(-1))
    )


def score_block(
    block: pa.Table, weights: pa.Table, order: int, smoothing: float
) -> pa.Table:
    """Sum each document's n-gram log10 probabilities and the log10 of its smoothed word counts."""
    lookup_count = _make_weight_lookup(weights, "word")
    lookup_log_prob = _make_weight_lookup(weights, "gram")
    (end_count,) = lookup_count(pa.array([END_WORD]))
    scored_batches = []
    for doc_batch in _deserialize_block(block["documents"][0]):
        words = Words(doc_batch["text"])
        counts = lookup_count(words.column())
        columns = {
            "doc_id": doc_batch["doc_id"],
            "held_out": doc_batch["held_out"],
            "n_tokens": words.counts + 1,
            "n_known": segment_sums(counts > 0, words.offsets) + int(end_count > 0),
            "log_counts": segment_sums(np.log10(counts + smoothing), words.offsets)
            + np.log10(end_count + smoothing),
            "n_bytes": np.diff(words.bounds[words.offsets]) + 1,
            "score": sum(
                segment_sums(lookup_log_prob(ngrams), offsets)
                for ngrams, offsets in _grams(doc_batch["text"], order)
            ),
        }
        scored_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(scored_batches)
