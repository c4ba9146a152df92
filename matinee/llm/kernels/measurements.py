"""Compute the word and line metrics used by the quality rules, in a single pass over each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import as_numpy, list_parent_indices
from matinee.llm.kernels.texts import (
    Words,
    dictionary_encode,
    segment_ids,
    segment_sums,
    slice_batches,
)

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words with capitals and no small letters",
    "n_top_word": "uses of the text's most frequent word",
    "n_repeat_words": "words in a window of three that the text holds twice or more, its first use included",
    "n_lines": "lines that hold a word",
    "line_chars": "code points in those lines",
    "n_dup_lines": "lines that hold a word and equal an earlier line",
    "dup_line_chars": "code points in those lines",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``(left, right)`` pairs as dense integer codes. Both values must fit in 32 bits."""
    return dictionary_encode(left << 32 | right)[0]


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    codes, vocabulary = dictionary_encode(words.column())
    vocabulary = vocabulary.cast(pa.string())

    def sum_per_text(vocabulary_values: pa.Array) -> np.ndarray:
        return segment_sums(as_numpy(vocabulary_values)[codes], words.offsets)

    # Encode words per text, so trigrams that span two texts or recur in another text do not count as duplicates.
    text_ids = segment_ids(words.offsets)
    per_text_codes = _encode_pairs(text_ids, codes)
    trigrams = _encode_pairs(
        _encode_pairs(per_text_codes[:-2], per_text_codes[1:-1]), per_text_codes[2:]
    )
    in_duplicate_trigram = np.zeros(len(codes), bool)
    in_duplicate_trigram[
        np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)[:, None] + np.arange(3)
    ] = True
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_ids, np.bincount(per_text_codes)[per_text_codes])
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)) - words.counts,
        "n_symbols": sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_top_word": n_top_word,
        "n_repeat_words": segment_sums(in_duplicate_trigram, words.offsets),
    }


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(line_lists.flatten(), r"[^\x20\x09-\x0D]")
    lines = line_lists.flatten().filter(has_word)
    text_ids = list_parent_indices(line_lists)[as_numpy(has_word)]
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            _encode_pairs(text_ids, dictionary_encode(lines)[0]), return_index=True
        )[1]
    ] = False
    lengths = as_numpy(pc.utf8_length(lines))
    suffixes = pc.binary_slice(pc.ascii_rtrim_whitespace(lines).cast(pa.binary()), -3)
    return {
        "n_lines": np.diff(offsets),
        "line_chars": segment_sums(lengths, offsets),
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "dup_line_chars": segment_sums(lengths * is_duplicate, offsets),
        "n_bullet_lines": segment_sums(
            as_numpy(pc.match_substring_regex(lines, r"^\s*[-*•‣◦▪]\s")), offsets
        ),
        "n_ellipsis_lines": segment_sums(
            as_numpy(pc.is_in(suffixes, pa.array([b"...", "…".encode()]))), offsets
        ),
    }


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``(doc_id, text)`` rows to ``doc_id`` and one column per metric in ``MEASUREMENTS``."""
    for batch in slice_batches(batches):
        metrics = _compute_word_metrics(batch["text"]) | _compute_line_metrics(
            batch["text"]
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"]} | {name: metrics[name] for name in MEASUREMENTS}
        )
