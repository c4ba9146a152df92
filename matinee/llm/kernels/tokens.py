"""Encode text to token ids, decode ids to text, and split ids at fixed-size window boundaries.

Ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that training code memory-maps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast

from matinee.kernels.arrays import as_numpy, to_list_array
from matinee.llm.kernels.texts import (
    Words,
    to_binary_column,
    dictionary_encode,
    flatten_bytes,
    lengths_to_offsets,
    run_bounds,
    slice_batches,
)
from matinee.llm.kernels.token_automaton import TokenAutomaton

ID_TYPE = np.dtype("<u4")

# Latin, Cyrillic, common punctuation, kana, Han and Hangul: characters that are unchanged by NFC in any context, and
# whose character class and lowercase mapping are the same in every Unicode version.
STABLE_RANGES = (
    (0x21, 0x7E),
    (0xA1, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
    (0x3041, 0x3094),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)

_STABLE = "".join(rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in STABLE_RANGES)
_STABLE_WORD = f"^[{_STABLE}]+ $"
_STABLE_TEXT = rf"^[{_STABLE}\x20\x09-\x0D]*$"
_WORD_SEPARATOR = " "
_REMEMBERED_BYTES = 16 << 20
_ENCODED_SLICE_BYTES = 4 << 20


class _PieceEncoder:
    """Base encoder that runs the automaton once per distinct pre-tokenized piece.

    Special tokens map directly to their ids and ``silent`` pieces produce no ids; both bypass the automaton.
    """

    def __init__(self, tokenizer: Mapping[str, Any], silent: Sequence[str] = ()):
        self._automaton = TokenAutomaton(tokenizer["tables"])
        self._fixed_ids = {
            text: [token] for text, token in tokenizer["special_ids"].items()
        }
        self._fixed_ids |= {piece: [] for piece in silent}
        self._specials = sorted(tokenizer["special_ids"], key=len, reverse=True)
        self._around_specials = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(tokenizer["piece_pattern"]), "removed", True
        )

    def _unusual_pieces(
        self, text: str, normalize: Callable[[str], str] = str
    ) -> Iterator[str]:
        """Pre-tokenize arbitrary text with ``tokenizers``, whose Unicode tables the tokenizer file was written for."""
        for index, part in enumerate(self._around_specials.split(text)):
            if index % 2:
                yield part
            else:
                yield from (
                    piece
                    for piece, _ in self._splitter.pre_tokenize_str(normalize(part))
                )

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        fixed_pieces = pa.array(self._fixed_ids.keys(), pa.string())
        codes, distinct_pieces = dictionary_encode(
            pa.concat_arrays([fixed_pieces, pieces])
        )
        ids, counts = self._automaton.encode(
            *flatten_bytes(distinct_pieces[len(fixed_pieces) :])
        )
        fixed_ids = pa.array(self._fixed_ids.values(), pa.list_(pa.uint32()))
        return pa.concat_arrays(
            [fixed_ids, to_list_array(counts, ids.astype(np.uint32))]
        ).take(codes[len(fixed_pieces) :])


class _LosslessEncoder(_PieceEncoder):
    """Encoder for vocabularies that preserve case and whitespace, so the pieces concatenate to the original text."""

    def __init__(self, tokenizer: Mapping[str, Any]):
        super().__init__(tokenizer)
        self._piece = regex.compile(tokenizer["piece_pattern"])

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces, piece_offsets = [], [0]
        for text, is_stable in zip(
            texts.to_pylist(), pc.match_substring_regex(texts, _STABLE_TEXT).to_pylist()
        ):
            use_fast_path = is_stable and not any(
                special in text for special in self._specials
            )
            pieces += (
                self._piece.findall(text)
                if use_fast_path
                else self._unusual_pieces(text)
            )
            piece_offsets.append(len(pieces))
        ids = self._ids_of_pieces(pa.array(pieces, pa.string()))
        return to_binary_column(
            as_numpy(ids.values).astype(ID_TYPE),
            as_numpy(ids.offsets)[piece_offsets].astype(np.int64),
        )


class _WordEncoder(_PieceEncoder):
    """Encoder for vocabularies that lowercase text, drop whitespace and use end-of-word markers.

    No piece spans whitespace, so ids can be cached per word. The cache keeps the first words seen, which tend to be the
    most frequent.
    """

    def __init__(self, tokenizer: Mapping[str, Any]):
        super().__init__(tokenizer, silent=[_WORD_SEPARATOR])
        self._piece_or_gap = regex.compile(
            f"{tokenizer['piece_pattern']}|{_WORD_SEPARATOR}"
        )
        self._normalizer = tokenizers.normalizers.Sequence(
            [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        )
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        use_fast_path = as_numpy(pc.match_substring_regex(words, _STABLE_WORD))
        for special in self._specials:
            use_fast_path &= ~as_numpy(pc.match_substring(words, special))
        piece_list = self._piece_or_gap.findall(
            flatten_bytes(words.filter(use_fast_path))[0].tobytes().decode().lower()
        )
        for word in words.filter(~use_fast_path).to_pylist():
            piece_list += [
                *self._unusual_pieces(word, self._normalizer.normalize_str),
                _WORD_SEPARATOR,
            ]
        pieces = pa.array(piece_list, pa.string())
        ids = self._ids_of_pieces(pieces)
        word_ends = np.flatnonzero(as_numpy(pc.equal(pieces, _WORD_SEPARATOR)))
        ids_fast_path_first = to_list_array(
            np.diff(as_numpy(ids.offsets)[word_ends], prepend=0), ids.values
        )
        return ids_fast_path_first.take(
            np.argsort(np.argsort(~use_fast_path, kind="stable"), kind="stable")
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        n_cached = len(self._known_words)
        codes, distinct_words = dictionary_encode(
            pa.concat_arrays([self._known_words, words.column()])
        )
        distinct_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._ids_of_words(distinct_words[n_cached:].cast(pa.string())),
            ]
        )
        if distinct_words.nbytes + distinct_ids.nbytes <= _REMEMBERED_BYTES:
            self._known_words, self._known_ids = distinct_words, distinct_ids
        ids = distinct_ids.take(codes[n_cached:])
        return to_binary_column(
            as_numpy(ids.values).astype(ID_TYPE),
            as_numpy(ids.offsets)[words.offsets].astype(np.int64),
        )


def encode_texts(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, ids)`` rows."""
    encoder = (_LosslessEncoder if tokenizer.value["is_lossless"] else _WordEncoder)(
        tokenizer.value
    )
    for batch in slice_batches(batches, size=_ENCODED_SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
        )


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(column)
    if np.any(offsets % ID_TYPE.itemsize):
        raise ValueError("Token ids must be whole 32-bit integers")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def decode_ids(
    batches: Iterator[pa.RecordBatch], labels: Broadcast, gap: bytes
) -> Iterator[pa.RecordBatch]:
    """Append a ``decoded`` column with the labels of each row's ``ids``, joined by ``gap``. Unknown ids are skipped."""
    token_labels = labels.value
    has_label = np.append(as_numpy(token_labels.is_valid()), False)
    for batch in slice_batches(batches, "ids"):
        ids, offsets = _flatten_ids(batch["ids"])
        is_known = has_label[np.minimum(ids, len(token_labels))]
        row_labels = to_list_array(
            np.diff(lengths_to_offsets(is_known)[offsets]),
            token_labels.take(ids[is_known]),
        )
        texts = [
            joined.decode(errors="replace")
            for joined in pc.binary_join(row_labels, gap).to_pylist()
        ]
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def _split_into_windows(
    documents: pa.RecordBatch, position: int, window: int
) -> tuple[pa.RecordBatch, int]:
    """Split consecutive documents, starting at the global token offset ``position``, at window boundaries.

    Return the pieces and the offset after the last document.
    """
    ids, offsets = _flatten_ids(documents["ids"])
    boundaries = np.union1d(offsets, np.arange(-position % window, len(ids), window))
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    sequence_ids, sequence_offsets = np.divmod(position + boundaries[:-1], window)
    pieces = {
        "doc_id": documents["doc_id"].take(doc_indices),
        "start": boundaries[:-1] - offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "sequence_id": sequence_ids,
        "offset": sequence_offsets,
        "ids": to_binary_column(ids, boundaries),
    }
    return pa.record_batch(pieces), position + len(ids)


def cut_pieces(
    batches: Iterator[pa.RecordBatch], starts: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    """Split ``(part, doc_id, ids)`` rows at window boundaries. ``starts`` holds each part's global token offset."""
    positions: dict[int, int] = {}
    for batch in slice_batches(batches, "ids"):
        parts = as_numpy(batch["part"])
        bounds = run_bounds(parts)
        for part, start, end in zip(parts[bounds[:-1]].tolist(), bounds, bounds[1:]):
            pieces, positions[part] = _split_into_windows(
                batch[start:end], positions.get(part, starts.value[part]), window
            )
            yield pieces
