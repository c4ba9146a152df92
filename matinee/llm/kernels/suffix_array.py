"""Find text shared across the pages of a host, using a suffix array over their concatenated words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sized
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from matinee.kernels.arrays import as_numpy, list_parent_indices
from matinee.llm.kernels.texts import (
    Words,
    dictionary_encode,
    find_sorted,
    lengths_to_offsets,
    run_bounds,
    segment_ids,
    segment_sums,
    slice_batches,
)

MAX_SUFFIX_ARRAY_BYTES = 8 << 20
"""Approximate upper limit on the text indexed by a single suffix array."""
CANDIDATE_THRESHOLD_RATIO = 1 / 2
"""Fraction of ``BoilerplateRules.least_share`` an n-gram must reach within one suffix array to become a candidate."""
CANDIDATES_SCHEMA = "host string, n_groups long, keys array<long>, n_pages long"
REPEATS_SCHEMA = "host string, n_groups long, key long, n_pages long"
TEXTS_SCHEMA = "page_id long, url string, text string, n_blocks_removed long"

_REPEATS_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "n_groups": pa.int64(),
        "key": pa.int64(),
        "n_pages": pa.int64(),
    }
)
_CANDIDATES_ARROW_SCHEMA = _REPEATS_ARROW_SCHEMA.set(
    2, pa.field("keys", pa.list_(pa.int64()))
)
_TEXTS_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_blocks_removed": pa.int64(),
    }
)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for classifying repeated text as boilerplate.

    A repeat is a shared n-gram of ``repeat_tokens`` words, or an entire shorter block. A block is removed if most of it
    is covered by repeats that occur on at least ``template_share`` of the host's pages and at least ``template_pages``
    pages. If the markup does not identify the article, the thresholds drop to ``repeat_share`` and two pages, provided
    that the page's longest block occurs on fewer pages than the block in question.
    """

    repeat_tokens: int = 8
    template_share: float = 0.6
    template_pages: int = 4
    repeat_share: float = 0.01

    def __post_init__(self) -> None:
        if self.repeat_tokens < 2:
            raise ValueError("A repeat has two tokens at least")

    @property
    def least_share(self) -> float:
        """The minimum fraction of pages a repeat must occur on to affect the result."""
        return min(self.template_share, self.repeat_share)


def find_repeated_suffixes(
    tokens: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted on the first ``depth`` tokens, and the bounds of its equal-prefix intervals.

    Prefix doubling discards a suffix as soon as it is unique, so only suffixes that start a repeat are returned. Within
    an interval, suffixes are ordered by position.
    """
    ranks = np.append(
        np.where(np.bincount(tokens)[tokens] > 1, tokens, -1), np.full(depth, -1)
    )
    suffixes = np.flatnonzero(ranks >= 0)
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        suffixes = suffixes[ranks[suffixes + step] >= 0]
        keys = ranks[suffixes] << 32 | ranks[suffixes + step]
        order = np.argsort(keys)
        bounds = run_bounds(keys[order])
        interval_ids = segment_ids(bounds)
        is_repeated = np.diff(bounds)[interval_ids] > 1
        suffixes = suffixes[order][is_repeated]
        ranks = np.full(len(ranks), -1)
        ranks[suffixes] = interval_ids[is_repeated]
        sorted_depth += step
    suffixes = np.sort(ranks[suffixes] << 32 | suffixes) & 0xFFFFFFFF
    return suffixes, run_bounds(ranks[suffixes])


class TokenStream:
    """The concatenated tokens of distinct pages. Each page is a unique sentinel followed by its zero-padded blocks."""

    def __init__(self, texts: pa.Array, depth: int):
        pages = pc.split_pattern(texts, "\n")
        self.first_blocks = as_numpy(pages.offsets)
        self.words = Words(pages.flatten())
        self._depth = depth
        word_block_ids = segment_ids(self.words.offsets)
        padding = depth // 2
        page_ids = np.arange(len(pages) + 1)
        word_shifts = padding * word_block_ids + (padding + 1) * (
            list_parent_indices(pages)[word_block_ids] + 1
        )
        self._places = np.arange(len(word_block_ids)) + word_shifts
        self._page_starts = (
            self.words.offsets[self.first_blocks]
            + padding * self.first_blocks
            + (padding + 1) * page_ids
        )
        codes, self._vocabulary = dictionary_encode(self.words.column())
        self._tokens = np.zeros(self._page_starts[-1], np.int64)
        self._tokens[self._page_starts[:-1]] = page_ids[1:]
        self._tokens[self._places] = codes + len(page_ids)

    def page_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._page_starts, starts, "right")

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and page counts of the n-grams that occur on more than one page."""
        suffixes, bounds = find_repeated_suffixes(self._tokens, self._depth)
        is_new_page = np.diff(self.page_at(suffixes), prepend=-1) != 0
        is_new_page[bounds[:-1]] = True
        n_pages = np.repeat(segment_sums(is_new_page, bounds), np.diff(bounds))
        is_shared = self._is_telling(suffixes) & (n_pages > 1)
        return suffixes[is_shared], n_pages[is_shared]

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`repeats`, but include n-grams found on a single page, since they may recur in other streams."""
        n_pages = np.ones(len(self._tokens) - self._depth + 1, np.int64)
        repeat_starts, repeat_page_counts = self.repeats()
        n_pages[repeat_starts] = repeat_page_counts
        starts = np.arange(len(n_pages))
        is_within_page = self.page_at(starts - 1) == self.page_at(
            starts + self._depth - 1
        )
        starts = starts[is_within_page & self._is_telling(starts)]
        return starts, n_pages[starts]

    def _is_telling(self, starts: np.ndarray) -> np.ndarray:
        # Padding may stand in for words only around whole blocks; a few words next to a block boundary match by chance.
        is_padding = self._tokens == 0
        ends = starts + self._depth
        padding_cumsum = lengths_to_offsets(is_padding)
        return (is_padding[starts] & is_padding[ends - 1]) | (
            padding_cumsum[ends] - padding_cumsum[starts] <= 1
        )

    def keys(self) -> np.ndarray:
        """Return a 64-bit hash key for each n-gram that is consistent across streams."""
        word_hashes = np.fromiter(
            map(xxh64_intdigest, as_numpy(self._vocabulary)),
            np.uint64,
            len(self._vocabulary),
        )
        token_hashes = np.concatenate(
            [np.arange(len(self._page_starts), dtype=np.uint64), word_hashes]
        )[self._tokens]
        keys = np.zeros(len(token_hashes) - self._depth + 1, np.uint64)
        for shift in range(self._depth):
            keys *= _HASH_BASE
            keys += token_hashes[shift : shift + len(keys)]
        return keys.view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of the n-grams that match the sorted ``keys``, and the index of each matched key."""
        # Most n-grams are unique, so a prefilter on the leading bits rejects them without a binary search.
        ngram_keys = self.keys()
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[keys >> (64 - _PREFILTER_BITS)] = True
        starts = np.flatnonzero(prefilter[ngram_keys >> (64 - _PREFILTER_BITS)])
        key_indices = find_sorted(keys, ngram_keys[starts])
        return starts[key_indices >= 0], key_indices[key_indices >= 0]

    def block_spreads(self, starts: np.ndarray, n_pages: np.ndarray) -> np.ndarray:
        """Return each block's page count: the median, over its words, of the highest count of any covering repeat."""
        token_page_counts = np.ones(len(self._tokens), np.int64)
        for shift in range(self._depth):
            token_page_counts[starts + shift] = np.maximum(
                token_page_counts[starts + shift], n_pages
            )
        sorted_counts = (
            np.sort(
                segment_ids(self.words.offsets) << 32 | token_page_counts[self._places]
            )
            & 0xFFFFFFFF
        )
        return np.append(sorted_counts, 1)[
            self.words.offsets[:-1] + (self.words.counts - 1) // 2
        ]


def _select_article_blocks(
    is_unique: np.ndarray, sizes: np.ndarray, nesting_levels: np.ndarray
) -> np.ndarray:
    """Select the unique blocks in the innermost element that contains the headline and most of the unique text."""
    for level in np.unique(nesting_levels)[::-1]:
        is_inside = is_unique & (nesting_levels >= level)
        if is_inside.sum() > 1 and 2 * sizes[is_inside].sum() > sizes[is_unique].sum():
            return is_inside
    return is_unique


def _main_content_mask(
    sizes: np.ndarray,
    page_counts: np.ndarray,
    nesting_levels: list[int] | None,
    n_pages: int,
    rules: BoilerplateRules,
) -> np.ndarray:
    is_content = page_counts < max(rules.template_pages, rules.template_share * n_pages)
    if not nesting_levels:
        # A marked-up article that is mostly shared is a duplicate. Keep it, since deduplication is out of scope here.
        return is_content | (2 * sizes[is_content].sum() < sizes.sum())
    if (
        not (sizes[is_content] >= rules.repeat_tokens).any()
        and 2 * sizes[is_content].sum() < sizes.sum()
    ):
        # An unmarked page is also a duplicate if only short fragments, such as a date or a counter, would remain.
        is_content[:] = True
    n_copies = page_counts[np.argmax(sizes * is_content)]
    is_content &= (page_counts <= n_copies) | (
        page_counts < rules.repeat_share * n_pages
    )
    return _select_article_blocks(is_content, sizes, np.array(nesting_levels))


def _build_main_text_table(
    pages: pa.Table,
    codes: np.ndarray,
    stream: TokenStream,
    page_counts: np.ndarray,
    n_pages: int,
    rules: BoilerplateRules,
) -> pa.Table:
    """Build the main text table. ``codes`` maps rows to pages in the stream; ``n_pages`` is the host's page count."""
    block_slices = [slice(*pair) for pair in pairwise(stream.first_blocks.tolist())]
    sizes = stream.words.counts
    texts, n_removed = [], []
    for code, blocks, nesting_levels in zip(
        codes.tolist(), pages["blocks"].to_pylist(), pages["rings"].to_pylist()
    ):
        is_main = _main_content_mask(
            sizes[block_slices[code]],
            page_counts[block_slices[code]],
            nesting_levels,
            n_pages,
            rules,
        )
        texts.append("\n\n".join(compress(blocks.split("\n"), is_main)))
        n_removed.append(np.count_nonzero(~is_main))
    return pa.table(
        [pages["page_id"], pages["url"], texts, n_removed], _TEXTS_ARROW_SCHEMA
    )


def extract_host_main_texts(pages: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Extract the main text of every page of a host that fits in a single suffix array."""
    codes, distinct_texts = dictionary_encode(pages["blocks"].combine_chunks())
    stream = TokenStream(distinct_texts, rules.repeat_tokens)
    return _build_main_text_table(
        pages,
        codes,
        stream,
        stream.block_spreads(*stream.repeats()),
        len(distinct_texts),
        rules,
    )


def _iter_distinct_text_chunks(pages: pa.Table) -> Iterator[pa.Array]:
    """Yield the distinct page texts in evenly sized chunks that fit a suffix array, independent of input row order."""
    texts = (
        pages["blocks"]
        .take(np.unique(as_numpy(pages["digest"]), return_index=True)[1])
        .combine_chunks()
    )
    if len(texts):
        offsets = lengths_to_offsets(as_numpy(pc.binary_length(texts)) + 1)
        chunk_ids = (
            offsets[:-1]
            * math.ceil(offsets[-1] / MAX_SUFFIX_ARRAY_BYTES)
            // offsets[-1]
        )
        yield from (
            texts[start:end] for start, end in pairwise(run_bounds(chunk_ids).tolist())
        )


def _build_repeats_batch(
    pages: pa.Table,
    keys: Sized,
    n_pages: np.ndarray | list[int],
    schema: pa.Schema = _REPEATS_ARROW_SCHEMA,
) -> pa.RecordBatch:
    host_columns = [
        pa.repeat(pages[name][0], len(keys)) for name in ("host", "n_groups")
    ]
    return pa.record_batch([*host_columns, keys, n_pages], schema)


def find_repeat_candidates(
    pages: pa.Table, selection: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Return the keys of n-grams frequent enough to be counted exactly, grouped by ``n_pages``.

    Only texts whose digest is in ``selection`` are considered. In a chunk with few pages, a single page meets the
    threshold, so all of the chunk's n-grams are reported whether or not they repeat within it.
    """
    batches = []
    for texts in _iter_distinct_text_chunks(
        pages.filter(pc.is_in(pages["digest"], selection["digest"]))
    ):
        stream = TokenStream(texts, rules.repeat_tokens)
        min_pages = CANDIDATE_THRESHOLD_RATIO * rules.least_share * len(texts)
        starts, n_pages = stream.repeats() if min_pages >= 1 else stream.stretches()
        is_frequent = n_pages >= min_pages
        keys, first_indices = np.unique(
            stream.keys()[starts[is_frequent]], return_index=True
        )
        n_pages = n_pages[is_frequent][first_indices]
        page_counts, n_keys = np.unique(n_pages, return_counts=True)
        key_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(n_keys), keys[np.argsort(n_pages)]
        )
        batches.append(
            _build_repeats_batch(
                pages, key_lists, page_counts, _CANDIDATES_ARROW_SCHEMA
            )
        )
    return pa.Table.from_batches(batches, _CANDIDATES_ARROW_SCHEMA)


def count_repeats(pages: pa.Table, selection: pa.Table, depth: int) -> pa.Table:
    """Count the texts that contain each of the ``keys`` in ``selection``.

    Only texts whose digest is in ``selection`` are considered. Rows with a null key count all of those texts.
    """
    keys = as_numpy(pc.list_flatten(selection["keys"]))
    batches = []
    for texts in _iter_distinct_text_chunks(
        pages.filter(pc.is_in(pages["digest"], selection["digest"]))
    ):
        stream = TokenStream(texts, depth)
        starts, key_indices = stream.find(keys)
        matched, n_pages = np.unique(
            np.unique(key_indices << 32 | stream.page_at(starts)) >> 32,
            return_counts=True,
        )
        batches += [
            _build_repeats_batch(pages, keys[matched], n_pages),
            _build_repeats_batch(pages, [None], [len(texts)]),
        ]
    return pa.Table.from_batches(batches, _REPEATS_ARROW_SCHEMA)


def extract_group_main_texts(
    pages: pa.Table, host_stats: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Extract the main texts of one group, given its host's repeats (``keys``, ``n_pages``) and ``host_pages``."""
    keys, n_pages = (
        as_numpy(pc.list_flatten(host_stats[name])) for name in ("keys", "n_pages")
    )
    tables = [_TEXTS_ARROW_SCHEMA.empty_table()]
    for batch in slice_batches(pages.to_batches(), "blocks"):
        codes, distinct_texts = dictionary_encode(batch["blocks"])
        stream = TokenStream(distinct_texts, rules.repeat_tokens)
        starts, key_indices = stream.find(keys)
        page_counts = stream.block_spreads(starts, n_pages[key_indices])
        tables.append(
            _build_main_text_table(
                pa.table(batch),
                codes,
                stream,
                page_counts,
                host_stats["host_pages"][0].as_py(),
                rules,
            )
        )
    return pa.concat_tables(tables)
