"""Detect secrets in text using regex patterns and likelihood scoring against inferred credential formats."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.kernels.formats import END_SYMBOL, FormatAutomaton, infer_format
from matinee.llm.kernels.texts import SPACE, flatten_bytes, slice_batches

SECRET_KINDS = ("assign", "access", "hex", "learned")
MIN_ASSIGNED_CHARS = 6

# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

_KEY_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
_KEY_RUN_PATTERN = re.compile(f"{_KEY_CHARACTER_PATTERN}+")
_KEY_CHARACTERS = frozenset(filter(_KEY_RUN_PATTERN.match, map(chr, range(128))))
_RUN_CACHE_SIZE = 1 << 16
_KEY_BYTE_LOOKUP = np.array(
    [
        byte if re.match(_KEY_CHARACTER_PATTERN, chr(byte)) else SPACE
        for byte in range(256)
    ],
    np.uint16,
)
N_PAIRS = 128 * 128

Span = tuple[str, int, int]
SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _find_pattern_spans(text: str, include_names: bool) -> list[Span]:
    assignments = (
        match
        for match in re.finditer(_ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(match[1]) >= MIN_ASSIGNED_CHARS
    )
    spans = [
        ("assign", *match.span(0 if include_names else 1)) for match in assignments
    ]
    spans += [
        ("access", *match.span()) for match in re.finditer(_ACCESS_KEY_PATTERN, text)
    ]
    return _sort_spans(
        spans + [("hex", *match.span()) for match in re.finditer(_HEX_PATTERN, text)]
    )


def _iter_pattern_spans(
    texts: pa.Array, include_names: bool = False
) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its pattern matches, using Arrow's much faster regex engine to prefilter most texts."""
    may_match = pc.match_substring_regex(
        texts, "|".join([_ASSIGNMENT_PATTERN, _ACCESS_KEY_PATTERN, _HEX_PATTERN])
    )
    for text, is_candidate in zip(texts.to_pylist(), may_match.to_pylist()):
        yield text, _find_pattern_spans(text, include_names) if is_candidate else []


def replace_spans(text: str, spans: list[Span], replacement: str) -> str:
    """Replace each span with ``replacement``, merging overlapping spans. The spans must be sorted by start."""
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], replacement]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def gather_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield training data: ``(kind, value)`` rows for pattern matches and ``(pair, count)`` rows for character
    bigrams in the remaining text. Characters outside the key alphabet are counted as spaces.
    """
    schema = pa.schema(
        [
            ("kind", pa.string()),
            ("value", pa.string()),
            ("pair", pa.int64()),
            ("count", pa.int64()),
        ]
    )
    counts = np.zeros(N_PAIRS, np.int64)
    for batch in slice_batches(batches):
        examples, background_texts = set(), []
        for text, spans in _iter_pattern_spans(batch["text"]):
            examples |= {(kind, text[start:end]) for kind, start, end in spans}
            background_texts.append(f" {replace_spans(text, spans, ' ')} ")
        characters = _KEY_BYTE_LOOKUP[flatten_bytes(pa.array(background_texts))[0]]
        counts += np.bincount(characters[:-1] << 7 | characters[1:], minlength=N_PAIRS)
        yield pa.RecordBatch.from_pylist(
            [{"kind": kind, "value": value} for kind, value in examples], schema
        )
    counts[SPACE << 7 | SPACE] = 0
    yield pa.RecordBatch.from_pylist(
        [{"pair": pair, "count": counts[pair]} for pair in np.flatnonzero(counts)],
        schema,
    )


def compute_bigram_costs(counts: np.ndarray) -> list[float]:
    """Return the cost in bits of each bigram's second character given its first, with add-one smoothing."""
    smoothed = counts.reshape(128, 128) + 1
    return np.log2(smoothed.sum(axis=1, keepdims=True) / smoothed).ravel().tolist()


def _regex_char_class(characters: Iterable[str]) -> str:
    escaped = re.escape("".join(sorted(characters)))
    return f"[{escaped}]" if escaped else r"[^\s\S]"


class _ScoredSegment(NamedTuple):
    """A segment of a chain, with its cost in ``bits`` under a format and its log2 ``odds`` against background text."""

    start: int
    end: int
    bits: float = 0.0
    odds: float = 0.0


@dataclass(frozen=True)
class SecretFormat:
    """A format automaton and the patterns that select candidates for it to score.

    A credential is a chain of parts: runs of letters, digits and ``+/_-``. The prefixes, separators and suffixes
    around the parts, such as the dots in a signed token or Base64 padding, are inferred from examples.
    """

    automaton: FormatAutomaton
    alphabet: frozenset[str]
    part: re.Pattern
    chain: re.Pattern
    leads: frozenset[str]
    tails: frozenset[str]

    @classmethod
    def infer(cls, examples: list[str]) -> SecretFormat:
        alphabet = _KEY_CHARACTERS.union(*examples)
        part_pattern = re.compile(
            f"{_regex_char_class(_KEY_CHARACTERS.union(filter(str.isalnum, alphabet)))}+"
        )
        delimiter_lists = [part_pattern.split(example) for example in examples]
        separator_chars = {
            character
            for delimiters in delimiter_lists
            for separator in delimiters[1:-1]
            for character in separator
        }
        chain_pattern = re.compile(
            f"{part_pattern.pattern}(?:{_regex_char_class(separator_chars)}+{part_pattern.pattern})*"
        )
        prefixes, suffixes = (
            frozenset(["", *(delimiters[index] for delimiters in delimiter_lists)])
            for index in (0, -1)
        )
        return cls(
            infer_format(examples),
            alphabet,
            part_pattern,
            chain_pattern,
            prefixes,
            suffixes,
        )

    def _starts(self, run: str, start: int) -> list[int]:
        return sorted(
            start - len(prefix)
            for prefix in self.leads
            if run.endswith(prefix, 0, start)
        )

    def _ends(self, run: str, end: int) -> list[int]:
        return [
            end + len(suffix) for suffix in self.tails if run.startswith(suffix, end)
        ]

    def _best_sections(
        self, run: str, parts: list[re.Match], background_cost: Callable[[str], float]
    ) -> Iterator[_ScoredSegment]:
        """Yield the highest-odds segment ending at each part and automaton state, if it fits the format.

        Segments in the same state gain the same score from any continuation, so only the best is retained, as in the
        Viterbi algorithm. The chain is therefore traversed once, regardless of its number of parts.
        """
        best_by_state: dict[int, _ScoredSegment] = {}
        for part in parts:
            new_segments = [
                (0, _ScoredSegment(start, start))
                for start in self._starts(run, part.start())
            ]
            active_segments = [*best_by_state.items(), *new_segments]
            best_by_state = {}
            background_bits = background_cost(part[0])
            part_end = part.end()
            for state, (start, end, bits, odds) in active_segments:
                cost, state = self.automaton.walk(run[end:part_end], state)
                if (
                    state not in best_by_state
                    or odds + background_bits - cost > best_by_state[state].odds
                ):
                    best_by_state[state] = _ScoredSegment(
                        start, part_end, bits + cost, odds + background_bits - cost
                    )
            for (state, (start, _, bits, odds)), end in product(
                best_by_state.items(), self._ends(run, part_end)
            ):
                cost, _ = self.automaton.walk([*run[part_end:end], END_SYMBOL], state)
                if bits + cost <= self.automaton.most_bits(end - start):
                    yield _ScoredSegment(start, end, bits + cost, odds - cost)

    def candidates(
        self, run: str, background_cost: Callable[[str], float]
    ) -> Iterator[_ScoredSegment]:
        """Yield the chains and best sub-segments that fit the format, since separators can also join ordinary words."""
        for chain in self.chain.finditer(run):
            for start, end in product(
                self._starts(run, chain.start()), self._ends(run, chain.end())
            ):
                if (bits := self.automaton.bits(run[start:end])) < math.inf:
                    yield _ScoredSegment(
                        start, end, bits, background_cost(chain[0]) - bits
                    )
            if len(parts := list(self.part.finditer(run, *chain.span()))) > 1:
                yield from self._best_sections(run, parts, background_cost)


def _merge_uncovered_spans(
    ranges: list[tuple[int, int]], spans: list[Span]
) -> list[Span]:
    """Drop ranges contained in an existing span and merge overlaps among the rest. Both inputs must be sorted."""
    starts = [start for _, start, _ in spans]
    max_ends = list(accumulate((end for _, _, end in spans), max, initial=0))
    learned_spans = []
    for start, end in ranges:
        if max_ends[bisect_left(starts, start + 1)] >= end:
            continue
        if learned_spans and start < learned_spans[-1][2]:
            _, start, previous_end = learned_spans.pop()
            end = max(end, previous_end)
        learned_spans.append(("learned", start, end))
    return learned_spans


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets by scoring candidates under each credential format against a bigram model of background text.

    A candidate matches a format's structure and is at least as long as its shortest example. It is a secret if its
    cost under the format is at least ``min_odds_bits`` lower than the cost of its parts under the background model.
    """

    formats: dict[str, SecretFormat]
    ordinary_costs: list[float]
    min_odds_bits: float

    def ordinary_bits(self, text: str) -> float:
        normalized = " ".join(["", *_KEY_RUN_PATTERN.findall(text), ""])
        return sum(
            self.ordinary_costs[a << 7 | b] for a, b in pairwise(normalized.encode())
        )

    def _secrets_in(self, run: str) -> list[tuple[int, int]]:
        return sorted(
            (candidate.start, candidate.end)
            for secret_format in self.formats.values()
            if len(run) >= secret_format.automaton.min_length
            for candidate in secret_format.candidates(run, self.ordinary_bits)
            if candidate.odds >= self.min_odds_bits
        )

    def _scan(
        self, texts: pa.Array, include_names: bool = False
    ) -> Iterator[tuple[str, list[Span]]]:
        char_class = _regex_char_class(
            set().union(
                *(secret_format.alphabet for secret_format in self.formats.values())
            )
        )
        min_length = min(
            (
                secret_format.automaton.min_length
                for secret_format in self.formats.values()
            ),
            default=1,
        )
        run_pattern = re.compile(f"(?<!{char_class}){char_class}{{{min_length},}}")
        # Cache results per run: a short format makes most words candidates, and words repeat often.
        find_secrets = lru_cache(_RUN_CACHE_SIZE)(self._secrets_in)
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            for text, spans in _iter_pattern_spans(batch["text"], include_names):
                ranges = [
                    (run.start() + start, run.start() + end)
                    for run in run_pattern.finditer(text)
                    for start, end in find_secrets(run[0])
                ]
                yield text, _sort_spans(spans + _merge_uncovered_spans(ranges, spans))

    def spans(self, texts: pa.Array, include_names: bool = False) -> pa.Array:
        return pa.array(
            [spans for _, spans in self._scan(texts, include_names)],
            pa.list_(SPAN_TYPE),
        )

    def redacted(self, texts: pa.Array, replacement: str) -> pa.Array:
        """Redact secrets in each text. Texts without secrets become null, to avoid sending them back to the JVM."""
        redacted_texts = (
            replace_spans(text, spans, replacement) if spans else None
            for text, spans in self._scan(texts)
        )
        return pa.array(redacted_texts, pa.string())
