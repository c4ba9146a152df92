"""Filter out documents whose perplexity is far above that of trusted text, under a model trained on trusted text."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log10,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from matinee.llm.columns import document_id, row_join_key, sanitize_text, row_struct
from matinee.llm.ngram_model import (
    TRIGRAMS_PER_SHARD,
    MAX_VOCABULARY_BYTES,
    TrigramModel,
    VocabularyTooLarge,
    content_digest,
    fit_trigram_model,
    language_key,
    compute_perplexities,
)
from matinee.operators.joins import broadcast_if_small, salted_lookup_join
from matinee.runtime.scratch import materialize

log = logging.getLogger(__name__)

_BINS_PER_DECADE = 1000
_EXTRA_SAMPLES = 50
_SAMPLES_PER_BAND = 200
_DOCUMENT_COLUMNS = ["doc_id", "lang"]


@dataclass(frozen=True)
class ClassifierSettings:
    """Settings for model training and rejection thresholds.

    ``max_training_documents`` is allocated across languages in proportion to their trusted document counts. Each quota
    is raised to at least ``min_language_documents``, or ``max_training_documents`` if that is lower, and capped at half
    of the language's trusted documents, rounded up. Documents are sampled by hash. The model overfits that sample, so
    each language's threshold comes from its held-out trusted documents: ``tolerance`` times the ``quantile`` of their
    perplexities.

    Rare words affect perplexity far more than word order does, so shuffled text passes that threshold. A second
    threshold uses the ratio of perplexity to unigram perplexity, in which rare words cancel out. Its limit is the same
    ``quantile`` of the trusted ratios, with a minimum of 1. Because short texts have higher variance, a whole text may
    be ``order_odds`` times less probable than the limit allows. The limit is disabled for languages whose trusted text
    scores no better with word order than without.

    The vocabulary contains every word that occurs more than once in the sample, and is broadcast to every task. If it
    exceeds ``vocabulary_bytes``, the maximum sample size is halved until it fits.
    """

    max_training_documents: int = 10_000
    quantile: float = 0.99
    tolerance: float = 2.0
    vocabulary_bytes: int = MAX_VOCABULARY_BYTES
    shard_trigrams: int = TRIGRAMS_PER_SHARD
    min_language_documents: int = 1_000
    order_odds: float = 1_000.0


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled good and never bad or toxic. Null labels are ignored."""
    doc_labels = labels.groupBy(document_id()).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter(
        "doc_id IS NOT NULL AND quality = 1 AND toxic IS DISTINCT FROM 1"
    ).select("doc_id")


def compute_language_quantiles(
    scores: DataFrame, metric: Column | str = "perplexity", **quantiles: float
) -> DataFrame:
    """Compute the named quantiles of a positive ``metric`` per ``lang``, rounded up by at most 0.23%.

    Quantiles come from a log-scale histogram, so a window partition holds a few thousand rows at any language size.
    """
    bin_index = ceil(log10(metric) * _BINS_PER_DECADE).alias("step")
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("step")) / F.sum("count").over(
        lang_window
    )
    histogram = scores.groupBy("lang", bin_index).count().withColumn("reached", cdf)
    upper_edge = F.pow(10, col("step") / _BINS_PER_DECADE)
    return histogram.groupBy("lang").agg(
        *(
            F.min(when(col("reached") >= quantile, upper_edge)).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def _sample_training_documents(
    documents: DataFrame, trusted_ids: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Return ``doc_id`` and ``lang`` of a stratified sample that covers every language with non-blank trusted text."""
    non_blank_docs = documents.filter(_has_words()).select(
        document_id(), language_key()
    )
    trusted_docs = materialize(
        non_blank_docs.join(trusted_ids, "doc_id", "left_semi").distinct()
    )
    max_documents = settings.max_training_documents
    n_trusted = col("count")
    proportional_quota = floor(n_trusted * max_documents / max(trusted_docs.count(), 1))
    quota = least(
        ceil(n_trusted / 2),
        greatest(
            proportional_quota, lit(min(settings.min_language_documents, max_documents))
        ),
    )
    with_lang_counts = salted_lookup_join(
        trusted_docs, broadcast_if_small(trusted_docs.groupBy("lang").count()), "lang"
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    # Prefilter to about twice each language's quota, then rank within small hash bands to avoid a single-task sort.
    candidates = with_lang_counts.filter(
        uniform_hash * n_trusted < 2 * quota + _EXTRA_SAMPLES
    )
    banded = candidates.withColumn(
        "band", floor(uniform_hash * n_trusted / _SAMPLES_PER_BAND)
    )
    band_keys = ["lang", "band"]
    band_offset = F.sum("count").over(Window.partitionBy("lang").orderBy("band")) - col(
        "count"
    )
    offsets = (
        banded.groupBy(band_keys)
        .count()
        .select(*band_keys, band_offset.alias("n_earlier"))
    )
    rank = col("n_earlier") + row_number().over(
        Window.partitionBy(band_keys).orderBy(uniform_hash, "doc_id")
    )
    return (
        banded.join(offsets, band_keys)
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
        .select(_DOCUMENT_COLUMNS)
    )


def _sample_and_fit(
    documents: DataFrame, trusted_ids: DataFrame, settings: ClassifierSettings
) -> tuple[DataFrame, TrigramModel]:
    """Return the training sample and the fitted model, halving the sample limit until the vocabulary fits."""
    training_ids = broadcast_if_small(
        materialize(_sample_training_documents(documents, trusted_ids, settings))
    )
    texts = documents.select(document_id(), language_key(), "text").join(
        training_ids, _DOCUMENT_COLUMNS, "left_semi"
    )
    try:
        return training_ids, fit_trigram_model(
            texts, settings.vocabulary_bytes, settings.shard_trigrams
        )
    except VocabularyTooLarge:
        if not (
            max_documents := min(settings.max_training_documents, training_ids.count())
            // 2
        ):
            raise
    log.warning(
        "The training sample has too many different words, so its bound is lowered to %d documents",
        max_documents,
    )
    return _sample_and_fit(
        documents, trusted_ids, replace(settings, max_training_documents=max_documents)
    )


def _score_and_bucket(
    documents: DataFrame, trusted_ids: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Return ``n_words``, ``perplexity``, both thresholds and ``bucket`` for each scored document, by ``row_key``."""
    trusted_ids = trusted_ids.select(document_id()).dropna().distinct()
    training_ids, model = _sample_and_fit(documents, trusted_ids, settings)
    scores = materialize(compute_perplexities(documents, model))
    holdout_scores = (
        scores.filter("n_words > 0")
        .join(training_ids, _DOCUMENT_COLUMNS, "left_anti")
        .join(trusted_ids, "doc_id", "left_semi")
    )
    holdout_scores = materialize(holdout_scores)
    perplexity = col("perplexity")
    unigram_perplexity = col("unigram_perplexity")
    ratio_quantiles = compute_language_quantiles(
        holdout_scores,
        perplexity / unigram_perplexity,
        median_ratio=0.5,
        usual_ratio=settings.quantile,
    )
    cutoffs = (
        compute_language_quantiles(scores, head=1 / 3, middle=2 / 3)
        .join(
            compute_language_quantiles(holdout_scores, usual=settings.quantile),
            "lang",
            "left",
        )
        .join(ratio_quantiles.filter("median_ratio < 1"), "lang", "left")
    )
    ratio_limit = when(col("usual_ratio") < 1, 1).otherwise(col("usual_ratio"))
    return salted_lookup_join(
        scores, broadcast_if_small(materialize(cutoffs), len(model.lexicons)), "lang"
    ).select(
        row_join_key(col("doc_id"), col("digest")),
        "n_words",
        "perplexity",
        (settings.tolerance * col("usual")).alias("threshold"),
        (
            unigram_perplexity
            * ratio_limit
            * F.pow(settings.order_odds, 1 / (col("n_words") + 1))
        ).alias("order_threshold"),
        when(perplexity <= col("head"), "head")
        .when(perplexity <= col("middle"), "middle")
        .otherwise("tail")
        .alias("bucket"),
    )


def _has_words() -> Column:
    return sanitize_text().rlike(r"[^\x20\x09-\x0D]")


def _exceeds_perplexity_threshold() -> Column:
    return coalesce(
        col("perplexity") > least("threshold", "order_threshold"), lit(False)
    )


def classify(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``n_words``, ``perplexity``, thresholds, ``bucket`` and ``kept``.

    ``trusted_ids`` holds the ``doc_id`` of the known-good documents. ``bucket`` is the document's perplexity tercile
    within its language: head, middle or tail. A document is rejected if its text is null or blank, or if its
    perplexity is strictly above the per-language ``threshold`` or the per-document ``order_threshold``. Documents that
    cannot be evaluated are kept: a language with no training text has null scores, and one with no held-out trusted
    text has null thresholds. Null and empty ``lang`` are treated as one language and reported as empty. Duplicate rows
    get the same result and count once in the quantiles.

    Text is never truncated, empty input returns no rows, and extra columns are ignored.
    """
    rows = documents.select(
        document_id(),
        language_key(),
        _has_words().alias("has_words"),
        row_join_key(document_id(), content_digest()),
    )
    scored = salted_lookup_join(
        rows, _score_and_bucket(documents, trusted_ids, settings), "row_key"
    )
    return scored.withColumn(
        "kept", col("has_words") & ~_exceeds_perplexity_threshold()
    ).drop("has_words", "row_key")


def drop_low_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return the rows that :func:`classify` keeps, with all columns. Text is shuffled only if many are rejected."""
    rejected_keys = materialize(
        _score_and_bucket(documents, trusted_ids, settings)
        .filter(_exceeds_perplexity_threshold())
        .select("row_key")
    )
    rows = documents.filter(_has_words()).select(
        row_struct(), row_join_key(document_id(), content_digest())
    )
    return salted_lookup_join(
        rows, broadcast_if_small(rejected_keys), "row_key", "left_anti"
    ).select("row.*")
