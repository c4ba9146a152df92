"""Per-language interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998), stored as sharded counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnull, octet_length, shiftright, xxhash64

from matinee.kernels.arrays import as_numpy
from matinee.llm.columns import document_id, sanitize_text
from matinee.llm.kernels import kneser_ney
from matinee.llm.kernels.kneser_ney import (
    FIRST_WORD,
    ID_BITS,
    LOG_UNITS,
    MAX_DISCOUNT_COUNT,
    BackoffStats,
    Lexicon,
    ngram_mask,
)
from matinee.operators.joins import broadcast_if_small, union_by_name
from matinee.runtime.concurrency import get_target_parallelism
from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import materialize

MAX_VOCABULARY_BYTES = 64 << 20
TRIGRAMS_PER_SHARD = 250_000

_WORD_OVERHEAD_BYTES = 12
_REQUESTS_SCHEMA = "shard long, share array<long>, documents array<struct<doc_id long, digest long, n_tokens long>>, excerpt binary"
_PARTIAL_SCORES_SCHEMA = "doc_id long, digest long, n_tokens long, lang string, n_ends long, log_units long, unigram_units long"


class VocabularyTooLarge(ValueError):
    """Raised when the training vocabulary is too large to broadcast. The vocabulary is never truncated to fit."""


@dataclass(frozen=True)
class TrigramModel:
    """Per-language lexicons and backoff statistics, each shard's fraction of the tokens, and the sharded counts."""

    lexicons: dict[str, Lexicon]
    backoffs: dict[str, BackoffStats]
    traffic: dict[int, float]
    shards: DataFrame


def language_key() -> Column:
    """Return the ``lang`` grouping key. Null and empty values together form a separate language."""
    return sanitize_text("lang").alias("lang")


def content_digest() -> Column:
    return xxhash64(sanitize_text("lang"), sanitize_text()).alias("digest")


def _build_vocabularies(texts: DataFrame, max_bytes: int) -> dict[str, pa.Array]:
    """Collect each language's words that occur at least twice, most frequent first, after checking the size limits."""
    partial_counts = texts.mapInArrow(
        kneser_ney.count_words, "lang string, word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    sizes = (
        counts.groupBy("lang")
        .agg(F.count("*"), F.sum(octet_length("word") + _WORD_OVERHEAD_BYTES))
        .collect()
    )
    if sum(n_bytes for *_, n_bytes in sizes) > max_bytes or any(
        FIRST_WORD + n > 2**ID_BITS for _, n, _ in sizes
    ):
        raise VocabularyTooLarge(
            f"The words take over {max_bytes} bytes, or a language has over {2**ID_BITS} ids"
        )
    ranked = counts.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    languages = (lang for (lang,) in texts.select("lang").distinct().collect())
    return {
        lang: ranked["word"].filter(pc.equal(ranked["lang"], lang)).combine_chunks()
        for lang in languages
    }


def _estimate_discounts(seen: Sequence[int]) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the count-of-counts ``seen``; use half the count if too sparse."""

    def estimate_discount(count: int) -> float:
        if not seen[count] or not seen[1] + seen[2]:
            return count / 2
        estimate = (
            count
            - (count + 1)
            * seen[1]
            / (seen[1] + 2 * seen[2])
            * seen[count + 1]
            / seen[count]
        )
        return estimate if 0 < estimate < count else count / 2

    return [estimate_discount(count) for count in range(1, MAX_DISCOUNT_COUNT)]


def _compute_backoffs(
    shards: DataFrame, vocabularies: dict[str, pa.Array]
) -> dict[str, BackoffStats]:
    """Aggregate per-shard counts into backoff statistics. Only about one row per word is collected to the driver."""
    partial_stats = shards.mapInArrow(
        kneser_ney.tally_shards, "lang string, order long, key long, count long"
    )
    stats = (
        partial_stats.groupBy("lang", "order", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    def build_backoff_stats(lang: str) -> BackoffStats:
        lang_stats = stats.filter(pc.equal(stats["lang"], lang))
        n_ids = FIRST_WORD + len(vocabularies[lang])
        counts = np.zeros((3, n_ids + MAX_DISCOUNT_COUNT), np.int64)
        counts[as_numpy(lang_stats["order"]) - 1, as_numpy(lang_stats["key"])] = (
            as_numpy(lang_stats["count"])
        )
        count_of_counts = [
            np.bincount(counts[0], minlength=MAX_DISCOUNT_COUNT + 1),
            *counts[1:],
        ]
        return BackoffStats(
            counts[0, :n_ids].copy(), list(map(_estimate_discounts, count_of_counts))
        )

    return {lang: build_backoff_stats(lang) for lang in vocabularies}


def fit_trigram_model(
    documents: DataFrame,
    max_vocabulary_bytes: int = MAX_VOCABULARY_BYTES,
    shard_trigrams: int = TRIGRAMS_PER_SHARD,
) -> TrigramModel:
    """Count word trigrams in ``(lang, text)`` rows and partition the counts into shards of about ``shard_trigrams``.

    Text is split on ASCII whitespace and lowercased. Words that occur at least twice in a language get an id, and
    singletons map to the unknown token. A word equal to both preceding words also maps to the unknown token, since a
    long run of one common word would otherwise look fluent. If the vocabularies exceed ``max_vocabulary_bytes``,
    :class:`VocabularyTooLarge` is raised before they are collected.
    """
    spark = documents.sparkSession
    texts = materialize(documents.select(language_key(), sanitize_text().alias("text")))
    vocabularies = _build_vocabularies(texts, max_vocabulary_bytes)
    count_fn = partial(
        kneser_ney.count_trigrams,
        vocabularies=spark.sparkContext.broadcast(vocabularies),
    )
    partial_counts = texts.mapInArrow(count_fn, "lang string, gram long, count long")
    trigrams = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )

    shard_counts = dict(
        sorted(
            trigrams.groupBy("lang").agg(ceil(F.count("*") / shard_trigrams)).collect()
        )
    )
    shard_ranges = {
        lang: range(*bounds)
        for lang, bounds in zip(
            shard_counts, pairwise(accumulate(shard_counts.values(), initial=0))
        )
    }
    layout = [
        {"lang": lang, "first": shards.start, "n_shards": len(shards)}
        for lang, shards in shard_ranges.items()
    ]
    layout_df = broadcast_if_small(
        create_local_df(spark, layout, "lang string, first long, n_shards long"),
        len(layout),
    )
    shard = col("first") + shiftright("gram", ID_BITS).bitwiseAND(ngram_mask(1)) % col(
        "n_shards"
    )
    sharded_trigrams = trigrams.join(layout_df, "lang").select(
        shard.alias("shard"), "lang", "gram", "count"
    )
    tokens_by_shard = dict(sharded_trigrams.groupBy("shard").sum("count").collect())

    shard_schema = "shard long, lang string, gram binary, count binary"
    shards = materialize(
        sharded_trigrams.groupBy("shard").applyInArrow(
            kneser_ney.pack_counts, shard_schema
        )
    )
    n_tokens = sum(tokens_by_shard.values())
    traffic = {
        shard_id: count / n_tokens for shard_id, count in tokens_by_shard.items()
    }
    lexicons = {
        lang: Lexicon(words, shard_ranges[lang]) for lang, words in vocabularies.items()
    }
    return TrigramModel(
        lexicons, _compute_backoffs(shards, vocabularies), traffic, shards
    )


def _colocate_requests_with_shards(
    requests: DataFrame, model: TrigramModel
) -> DataFrame:
    """Repartition so that each partition holds one shard replica followed by a subset of that shard's requests."""
    spark = requests.sparkSession
    n_tasks = get_target_parallelism(requests.sparkSession)
    n_replicas = {
        shard: math.ceil(fraction * n_tasks)
        for shard, fraction in model.traffic.items()
    }
    offsets = accumulate(n_replicas.values(), initial=0)
    layout = [
        {"shard": shard, "first": offset, "n_lanes": n_replicas[shard]}
        for shard, offset in zip(n_replicas, offsets)
    ]
    layout_df = broadcast_if_small(
        create_local_df(spark, layout, "shard long, first int, n_lanes int"),
        len(layout),
    )
    replicas = model.shards.join(layout_df, "shard").selectExpr(
        "*", "explode(sequence(first, first + n_lanes - 1)) AS lane"
    )
    salted_requests = requests.join(layout_df, "shard").selectExpr(
        "*", "first + pmod(hash(excerpt), n_lanes) AS lane"
    )
    colocated = union_by_name([replicas, salted_requests]).repartitionById(
        max(1, sum(n_replicas.values())), "lane"
    )
    return colocated.sortWithinPartitions("lane", isnull("gram"))


def _sent(sc: SparkContext, by_language: Mapping[str, tuple]) -> Broadcast:
    """Broadcast values as plain tuples, since classes are pickled by name and executors may not have this library."""
    return sc.broadcast({lang: tuple(fields) for lang, fields in by_language.items()})


def compute_perplexities(documents: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute the perplexity of each distinct document whose language is in the model.

    Returns ``doc_id``, ``digest``, ``lang``, ``n_words``, ``perplexity`` and ``unigram_perplexity``. Perplexity is per
    token, including the end token. ``unigram_perplexity`` uses only the model's lowest order and ignores word order.

    Each task routes its documents' trigrams to their shards, where they are joined with the counts, and the partial
    scores are summed per document. Shards are replicated in proportion to their share of the tokens, so neither a
    large language nor a frequent word skews the join.
    """
    sc = documents.sparkSession.sparkContext
    rows = documents.select(
        document_id(), content_digest(), language_key(), sanitize_text().alias("text")
    )
    request_fn = partial(
        kneser_ney.request_trigrams, lexicons=_sent(sc, model.lexicons)
    )
    score_fn = partial(kneser_ney.score_requests, backoffs=_sent(sc, model.backoffs))
    partial_scores = _colocate_requests_with_shards(
        rows.mapInArrow(request_fn, _REQUESTS_SCHEMA), model
    ).mapInArrow(score_fn, _PARTIAL_SCORES_SCHEMA)
    # Duplicate rows scale the numerators and denominators equally, so the ratios are unaffected.
    return partial_scores.groupBy("doc_id", "digest", "lang").agg(
        (F.sum("n_tokens") / F.sum("n_ends") - 1).cast("long").alias("n_words"),
        F.pow(10, -F.sum("log_units") / F.sum("n_tokens") / LOG_UNITS).alias(
            "perplexity"
        ),
        F.pow(10, -F.sum("unigram_units") / F.sum("n_tokens") / LOG_UNITS).alias(
            "unigram_perplexity"
        ),
    )
