"""Word trigram counting and interpolated modified Kneser-Ney scoring against sharded counts.

A trigram is three 21-bit word ids packed into one integer, with the predicted word in the lowest bits. Counts are
sharded by the middle word, which a trigram shares with its context, its bigram and that bigram's context. Each shard
therefore holds everything needed to score its trigrams, except the per-language unigrams and discounts, which are
broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from matinee.kernels.arrays import as_numpy
from matinee.llm.kernels.texts import (
    Words,
    dictionary_encode,
    find_sorted,
    lengths_to_offsets,
    run_bounds,
    segment_sums,
    slice_batches,
    take_or_default,
)

ID_BITS = 21
START, END, UNKNOWN, FIRST_WORD = range(4)
N_UNKNOWN_WORDS = 10**7
"""Assumed number of out-of-vocabulary words, among which the unknown token's probability is divided."""
LOG_UNITS = 10**6
"""Fixed-point scale for log probabilities. Summing them as integers makes the result independent of order."""
MAX_DISCOUNT_COUNT = 4
"""Largest n-gram count included in the counts of counts from which discounts are estimated."""

_ID_MASK = 2**ID_BITS - 1
_REQUEST_BYTES = 4 << 20


class Lexicon(NamedTuple):
    """A language's vocabulary in descending order of frequency, and its shard ids."""

    words: pa.Array
    shards: range


class BackoffStats(NamedTuple):
    """A language's continuation counts (distinct preceding words per word id) and discounts per n-gram order."""

    continuations: np.ndarray
    discounts: list[list[float]]


def ngram_mask(order: int) -> int:
    return 2 ** (ID_BITS * order) - 1


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers as entropy-coded byte planes: just over a byte per word id, far less than a shuffled row."""
    planes = (
        values.astype(values.dtype.newbyteorder("<"))
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T
    )
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    chunks = [
        compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([len(planes)]), *chunks, compressor.flush()])


def _decompress_ints(blob: pa.BinaryScalar) -> np.ndarray:
    width = blob.as_buffer()[0]
    compressed = blob.as_buffer()[1:]
    planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(np.int64)


def _encode_lowercase(words: Words) -> tuple[np.ndarray, pa.Array]:
    codes, distinct = dictionary_encode(words.column())
    return codes, pc.utf8_lower(distinct.cast(pa.string()))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts ``(lang, word, count)`` from ``(lang, text)`` rows."""
    for lang, batch in _split_by_language(batches):
        codes, distinct = _encode_lowercase(Words(batch["text"]))
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(distinct)),
                "word": distinct,
                "count": np.bincount(codes),
            }
        )


def _build_token_stream(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, padding each text with two ``START``s and an ``END``."""
    words = Words(texts)
    codes, distinct = _encode_lowercase(words)
    ids = (
        as_numpy(pc.index_in(distinct, vocabulary).fill_null(UNKNOWN - FIRST_WORD))
        + FIRST_WORD
    )
    pad_positions = np.column_stack(
        [words.offsets[:-1], words.offsets[:-1], words.offsets[1:]]
    ).ravel()
    stream = np.insert(
        ids.astype(np.uint32)[codes],
        pad_positions,
        np.tile([START, START, END], len(texts)),
    )
    stream[2:][(stream[2:] == stream[1:-1]) & (stream[2:] == stream[:-2])] = UNKNOWN
    return stream, lengths_to_offsets(words.counts + 3)


def _trigram_middle_mask(
    stream: np.ndarray, shard_index: int = 0, n_shards: int = 1
) -> np.ndarray:
    """Return a mask of the tokens that are the middle word of a trigram in the given shard of a language."""
    return (
        (stream % np.uint32(n_shards) == shard_index)
        & (stream != END)
        & (np.append(stream[1:], START) != START)
    )


def _encode_trigrams(stream: np.ndarray, is_middle: np.ndarray) -> np.ndarray:
    first, middle, last = (
        stream[np.flatnonzero(is_middle) + shift].astype(np.int64)
        for shift in (-1, 0, 1)
    )
    return first << 2 * ID_BITS | middle << ID_BITS | last


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], size=_REQUEST_BYTES
            ):
                yield lang, chunk


def count_trigrams(
    batches: Iterator[pa.RecordBatch], vocabularies: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield partial trigram counts ``(lang, gram, count)`` from ``(lang, text)`` rows."""
    for lang, batch in _split_by_language(batches):
        stream, _ = _build_token_stream(batch["text"], vocabularies.value[lang])
        grams, counts = np.unique(
            _encode_trigrams(stream, _trigram_middle_mask(stream)), return_counts=True
        )
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(grams)), "gram": grams, "count": counts}
        )


def pack_counts(counts: pa.Table) -> pa.Table:
    """Pack a group's ``(..., gram, count)`` rows into one row, storing those two columns as compressed arrays."""
    sorted_counts = counts.sort_by("gram")
    packed = counts.drop_columns(["gram", "count"]).slice(0, 1)
    for name in ("gram", "count"):
        packed = packed.append_column(
            name, pa.array([_compress_ints(as_numpy(sorted_counts[name]))])
        )
    return packed


def tally_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``(lang, order, key, count)`` from packed shards.

    Order 1 holds the continuation count of word ``key``; higher orders hold the number of n-grams with count ``key``.
    """
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        bigrams, continuations = np.unique(
            _decompress_ints(shard["gram"]) & ngram_mask(2), return_counts=True
        )
        counts = _decompress_ints(shard["count"])
        order_keys = (
            bigrams & _ID_MASK,
            continuations[continuations <= MAX_DISCOUNT_COUNT],
            counts[counts <= MAX_DISCOUNT_COUNT],
        )
        for order, (keys, key_counts) in enumerate(
            (np.unique(keys, return_counts=True) for keys in order_keys), 1
        ):
            group_columns = {
                "lang": pa.repeat(shard["lang"], len(keys)),
                "order": np.full(len(keys), order),
            }
            yield pa.record_batch(group_columns | {"key": keys, "count": key_counts})


def _include_adjacent_indices(indices: np.ndarray) -> np.ndarray:
    """Return the sorted ``indices`` together with their immediate neighbours, deduplicated."""
    expanded = (indices[:, None] + np.arange(-1, 2)).ravel()
    return expanded[np.diff(np.maximum.accumulate(expanded), prepend=-1) > 0]


def request_trigrams(
    batches: Iterator[pa.RecordBatch], lexicons: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Route the trigrams of ``(doc_id, digest, lang, text)`` rows to shards, one request per shard and document chunk.

    A request carries an excerpt of the token stream: the shard's middle words and their neighbours, with overlapping
    trigrams sharing tokens.
    """
    known_langs = pa.array(lexicons.value.keys(), pa.string())
    for lang, batch in _split_by_language(
        batch.filter(pc.is_in(batch["lang"], known_langs)) for batch in batches
    ):
        vocabulary, shards = lexicons.value[lang]
        stream, offsets = _build_token_stream(batch["text"], vocabulary)
        middle_positions = np.flatnonzero(_trigram_middle_mask(stream))
        shard_indices = (stream[middle_positions] % len(shards)).astype(
            np.min_scalar_type(len(shards))
        )
        order = np.argsort(shard_indices, kind="stable")
        for positions in np.split(
            middle_positions[order], run_bounds(shard_indices[order])[1:-1]
        ):
            shard_index = int(stream[positions[0]]) % len(shards)
            n_tokens = np.diff(np.searchsorted(positions, offsets))
            doc_token_counts = batch.select(["doc_id", "digest"]).append_column(
                "n_tokens", pa.array(n_tokens)
            )
            documents = doc_token_counts.filter(n_tokens > 0).to_struct_array()
            yield pa.record_batch(
                {
                    "shard": [shards[shard_index]],
                    "share": [[shard_index, len(shards)]],
                    "documents": pa.ListArray.from_arrays(
                        [0, len(documents)], documents
                    ),
                    "excerpt": [
                        _compress_ints(stream[_include_adjacent_indices(positions)])
                    ],
                }
            )


class NgramLevel:
    """One order of the model: the discounted probability of each n-gram and the backoff weight of each context."""

    def __init__(
        self, order: int, grams: np.ndarray, counts: np.ndarray, discounts: list[float]
    ):
        bounds = run_bounds(grams >> ID_BITS)
        gram_discounts = np.array(discounts)[np.minimum(counts, 3) - 1]
        context_totals = segment_sums(counts, bounds)
        self._mask = ngram_mask(order)
        self._grams = grams
        self._contexts = grams[bounds[:-1]] >> ID_BITS
        self._kept = (counts - gram_discounts) / np.repeat(
            context_totals, np.diff(bounds)
        )
        self._passed_down = segment_sums(gram_discounts, bounds) / context_totals

    def interpolate(
        self, trigrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        grams = trigrams & self._mask
        backoff_weights = take_or_default(
            self._passed_down, find_sorted(self._contexts, grams >> ID_BITS), missing=1
        )
        return (
            take_or_default(self._kept, find_sorted(self._grams, grams))
            + backoff_weights * lower_order_probs
        )


def _build_ngram_levels(
    shard: pa.StructScalar, backoff: BackoffStats
) -> list[NgramLevel]:
    """Build a shard's unigram, bigram and trigram levels. The lower orders use continuation counts."""
    trigrams = _decompress_ints(shard["gram"])
    unigrams = np.flatnonzero(backoff.continuations)
    return [
        NgramLevel(1, unigrams, backoff.continuations[unigrams], backoff.discounts[0]),
        NgramLevel(
            2,
            *np.unique(trigrams & ngram_mask(2), return_counts=True),
            backoff.discounts[1],
        ),
        NgramLevel(3, trigrams, _decompress_ints(shard["count"]), backoff.discounts[2]),
    ]


def _to_fixed_point_log10(
    probabilities: np.ndarray, trigrams: np.ndarray
) -> np.ndarray:
    n_words = np.where(trigrams & _ID_MASK == UNKNOWN, N_UNKNOWN_WORDS, 1)
    return np.rint(LOG_UNITS * np.log10(probabilities / n_words)).astype(np.int64)


def score_requests(
    batches: Iterator[pa.RecordBatch], backoffs: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's partial token count, ``END`` count and log10 probability for every request.

    Each shard row must be followed by its requests. Probabilities are computed with both the full model and the
    unigram level alone.
    """
    for row in (row for batch in batches for row in batch.to_struct_array()):
        if row["gram"].is_valid:
            lang = row["lang"].as_py()
            backoff = BackoffStats(*backoffs.value[lang])
            unigram_level, bigram_level, trigram_level = _build_ngram_levels(
                row, backoff
            )
            continue
        excerpt = _decompress_ints(row["excerpt"])
        documents = pa.RecordBatch.from_struct_array(row["documents"].values)
        trigrams = _encode_trigrams(
            excerpt, _trigram_middle_mask(excerpt, *row["share"].as_py())
        )
        # Look up trigrams in sorted order for cache locality.
        distinct, inverse = np.unique(trigrams, return_inverse=True)
        unigram_probs = unigram_level.interpolate(
            distinct, 1 / (len(backoff.continuations) - 1)
        )
        trigram_probs = trigram_level.interpolate(
            distinct, bigram_level.interpolate(distinct, unigram_probs)
        )
        offsets = lengths_to_offsets(as_numpy(documents["n_tokens"]))
        partial_scores = {
            "lang": pa.repeat(lang, len(documents)),
            "n_ends": segment_sums(trigrams & _ID_MASK == END, offsets),
            "log_units": segment_sums(
                _to_fixed_point_log10(trigram_probs, distinct)[inverse], offsets
            ),
            "unigram_units": segment_sums(
                _to_fixed_point_log10(unigram_probs, distinct)[inverse], offsets
            ),
        }
        yield pa.record_batch(
            dict(zip(documents.schema.names, documents.columns)) | partial_scores
        )
