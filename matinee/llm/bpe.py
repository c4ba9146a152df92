"""Byte-pair encoding (BPE) and decoding using a tokenization automaton."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from matinee.llm.columns import document_id, sanitize_text
from matinee.llm.kernels.token_automaton import WORD_END, compile_merges
from matinee.llm.kernels.tokens import ID_TYPE, decode_ids, encode_texts

# Byte-level vocabularies map printable bytes to the same code point, and all others to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
_CHAR_TO_BYTE |= {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The two preprocessing pipelines the encoder supports, as they appear in tokenizer config files.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
_LOSSLESS_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_REGEX_BYTE_LEVEL_PRE_TOKENIZER = _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True, eq=False)
class CompiledTokenizer:
    """Automaton tables, special token ids and token labels indexed by id. Size depends only on the vocabulary."""

    tables: dict[str, np.ndarray]
    special_ids: dict[str, int]
    labels: pa.Array
    is_lossless: bool


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_lossless(config: dict[str, Any]) -> bool:
    return (
        not config["model"].get("end_of_word_suffix")
        and config["normalizer"] is None
        and config["pre_tokenizer"] == _REGEX_BYTE_LEVEL_PRE_TOKENIZER
        and (config["decoder"] or {}).get("type") == "ByteLevel"
    )


def _is_end_of_word_bpe(config: dict[str, Any]) -> bool:
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == [_SPLIT_PRE_TOKENIZER, _BYTE_LEVEL_PRE_TOKENIZER]
        and config["decoder"] is None
    )


def _is_supported(config: dict[str, Any]) -> bool:
    return (
        config["model"].get("type") == "BPE"
        and not any(map(config["model"].get, _UNSUPPORTED_MODEL_OPTIONS))
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS
        )
        and (_is_lossless(config) or _is_end_of_word_bpe(config))
    )


@lru_cache(maxsize=2)
def _compile(content: str) -> CompiledTokenizer:
    config = json.loads(content)
    if not _is_supported(config):
        raise ValueError(
            "Only byte-level BPE is supported, either lossless or lower-casing with word ends"
        )
    vocabulary = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    def to_symbols(label: str) -> tuple[int, ...]:
        *prefix, last = (
            _CHAR_TO_BYTE[character] for character in label.removesuffix(suffix)
        )
        return (*prefix, last + WORD_END if suffix and label.endswith(suffix) else last)

    symbols_by_id = {
        token_id: to_symbols(label)
        for label, token_id in vocabulary.items()
        if label not in special_ids
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    labels = {
        token_id: label.encode()
        for label, token_id in (vocabulary | special_ids).items()
    }
    if is_lossless := _is_lossless(config):
        labels |= {
            token_id: bytes(symbols) for token_id, symbols in symbols_by_id.items()
        }
    label_array = pa.array(map(labels.get, range(max(labels) + 1)), pa.binary())
    return CompiledTokenizer(
        compile_merges(symbols_by_id, merges), special_ids, label_array, is_lossless
    )


def compile_tokenizer(path: str) -> CompiledTokenizer:
    """Compile a local JSON file in the ``tokenizers`` library format. Executors do not need access to the file.

    Only byte-level BPE is supported, either lossless or lowercasing with an end-of-word suffix. Any other config
    raises ``ValueError`` rather than being approximated. Truncation, padding and post-processing are never applied.
    """
    return _compile(Path(path).read_text(encoding="utf-8"))


def token_count(ids_col: str = "ids") -> Column:
    return (length(ids_col) / ID_TYPE.itemsize).cast("long")


def encode(documents: DataFrame, tokenizer: CompiledTokenizer) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``, a binary value of little-endian uint32 token ids.

    The ids match those of the ``tokenizers`` library without added special tokens; special tokens that appear
    literally in the text are recognized. Null or empty text yields no ids. Rows are encoded independently with no
    shuffle, in time linear in their length, even if a text is a single very long word.

    Empty input returns no rows, and extra columns are ignored.
    """
    tokenizer_state = {
        "tables": tokenizer.tables,
        "special_ids": tokenizer.special_ids,
        "is_lossless": tokenizer.is_lossless,
        "piece_pattern": (
            _LOSSLESS_PATTERN if tokenizer.is_lossless else _PRE_TOKENIZER_PATTERN
        ),
    }
    encode_fn = partial(
        encode_texts,
        tokenizer=documents.sparkSession.sparkContext.broadcast(tokenizer_state),
    )
    return documents.select(document_id(), sanitize_text().alias("text")).mapInArrow(
        encode_fn, "doc_id long, ids binary"
    )


def decode(encoded: DataFrame, tokenizer: CompiledTokenizer) -> DataFrame:
    """Decode the output of :func:`encode`, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    A lossless vocabulary restores the original text, with replacement characters where the ids split a multi-byte
    character. An end-of-word vocabulary keeps its suffixes and joins tokens with spaces. Special tokens are kept.
    Null or empty ids decode to an empty string, and unknown ids are skipped.
    """
    labels = encoded.sparkSession.sparkContext.broadcast(tokenizer.labels)
    decode_fn = partial(
        decode_ids, labels=labels, gap=b"" if tokenizer.is_lossless else b" "
    )
    return encoded.select(document_id(), "ids").mapInArrow(
        decode_fn, "doc_id long, ids binary, decoded string"
    )
