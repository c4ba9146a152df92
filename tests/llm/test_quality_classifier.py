from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, crc32, shiftrightunsigned, xxhash64

from matinee.llm import queries
from matinee.llm.ngram_model import fit_trigram_model, compute_perplexities
from matinee.llm.quality_classifier import (
    ClassifierSettings,
    classify,
    drop_low_quality,
    compute_language_quantiles,
    select_trusted_ids,
)
from tests.builders import make_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    numbered,
    prose,
    with_conflicting_columns,
    split_words,
)


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, vocabulary):
        self.vocabulary = vocabulary
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.sums = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[order] = [
                0,
                *(self.discount(Counter(counts.values()), k) for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts, k):
        if not count_of_counts[k] or not count_of_counts[1] + count_of_counts[2]:
            return k / 2
        estimate = (
            k
            - (k + 1)
            * count_of_counts[1]
            / (count_of_counts[1] + 2 * count_of_counts[2])
            * count_of_counts[k + 1]
            / count_of_counts[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def trigrams(self, text):
        words = [
            word if word in self.vocabulary else "<unk>"
            for word in split_words(text.lower())
        ]
        words = [
            "<unk>" if i > 1 and words[i - 2 : i] == [word, word] else word
            for i, word in enumerate(words)
        ]
        tokens = ["<s>", "<s>", *words, "</s>"]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 2)
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        if ngram[:-1] not in self.sums:
            self.sums[ngram[:-1]] = sum(
                discounts[min(count, 3)] for count in counts.values()
            ), sum(counts.values())
        ngram_count, (backoff_mass, total) = (
            counts.get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def perplexity(self, text, order=3):
        log_probs = [
            math.log10(self.probability(ngram[-order:])) - 7 * (ngram[-1] == "<unk>")
            for ngram in self.trigrams(text)
        ]
        return 10 ** (-sum(log_probs) / len(log_probs))


def vocabulary(texts):
    word_counts = Counter(word for text in texts for word in split_words(text.lower()))
    return {word for word in word_counts if word_counts[word] > 1}


def test_sharded_model_perplexities_match_reference(spark):
    training_texts = {
        "en": [prose(n) for n in range(60)],
        "de": [prose(-n, 50).replace("a", "Ä") for n in range(15)],
    }
    trusted_df = make_documents(
        spark,
        [
            (0, text, lang, "site")
            for lang in training_texts
            for text in training_texts[lang]
        ],
    )
    model = fit_trigram_model(trusted_df, shard_trigrams=500)
    assert len(model.lexicons["en"].shards) > 5

    references = {
        lang: ReferenceKneserNey(texts, vocabulary(texts))
        for lang, texts in training_texts.items()
    }
    next_words = [*references["en"].vocabulary, "<unk>", "</s>"]
    assert sum(
        references["en"].probability(("baba", "bane", word)) for word in next_words
    ) == pytest.approx(1)

    texts = [
        prose(0),
        prose("unseen"),
        prose("unseen").upper(),
        "baba " * 9,
        "",
        "wholly foreign words",
    ]
    rows = [
        (doc_id, text, lang, "site")
        for doc_id, text in enumerate(texts)
        for lang in ("de", "en")
    ]
    scored_df = compute_perplexities(
        make_documents(spark, [*rows, rows[0], (9, "baba", "fr", "site")]), model
    )
    assert rows_of(
        scored_df, "doc_id", "lang", "n_words", "perplexity", "unigram_perplexity"
    ) == [
        (
            doc_id,
            lang,
            len(split_words(text)),
            *(
                pytest.approx(references[lang].perplexity(text, n), rel=1e-5)
                for n in (3, 1)
            ),
        )
        for doc_id, text, lang, _ in rows
    ]


def test_large_vocabulary_includes_every_repeated_word(spark):
    words = [f"w{i}" for i in range(71_000)]
    texts = [
        " ".join(words[start : start + 500][::step])
        for start in range(0, len(words), 500)
        for step in (1, -1)
    ]
    model = fit_trigram_model(numbered(spark, texts), shard_trigrams=40_000)
    reference = ReferenceKneserNey(texts, set(words))
    assert len(model.lexicons["en"].words) == len(words)
    eval_texts = ["w70990 w70991 w70992 w9999 w9998", "w5 w70000 unheard w9"]
    actual = rows_of(
        compute_perplexities(numbered(spark, eval_texts), model), "doc_id", "perplexity"
    )
    assert [value for _, value in actual] == pytest.approx(
        list(map(reference.perplexity, eval_texts)), rel=1e-5
    )


def test_oversized_vocabulary_reduces_training_sample_and_still_scores_all_rows(
    spark, caplog
):
    corpus_df = numbered(
        spark,
        [" ".join(f"w{i}x{word}" for word in [*range(50)] * 2) for i in range(16)],
    )
    classified_df = classify(
        corpus_df,
        spark.range(16).toDF("doc_id"),
        ClassifierSettings(vocabulary_bytes=5000),
    )
    assert classified_df.filter("perplexity > 0").count() == 16
    assert "lowered to 4 documents" in caplog.text


def test_query_scores_thresholds_and_predictions_match_reference(spark, data_dir):
    corpus_df = queries.read_documents(spark, data_dir)
    trusted_ids_df = queries.read_trusted_ids(spark, data_dir)
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11).alias("draw")
    trusted_rows = rows_of(
        corpus_df.join(trusted_ids_df, "doc_id").select(
            sample_key, "doc_id", "lang", "text"
        )
    )
    classified_df = queries.perplexity_verdicts(spark, data_dir)
    actual = rows_of(
        classified_df,
        "doc_id",
        "lang",
        "perplexity",
        "threshold",
        "order_threshold",
        "kept",
    )
    scores = {doc_id: perplexity for doc_id, _, perplexity, *_ in actual}
    assert len(actual) == corpus_df.count()
    for lang in {row[2] for row in trusted_rows}:
        lang_docs = [
            (doc_id, text)
            for _, doc_id, doc_lang, text in trusted_rows
            if doc_lang == lang and split_words(text)
        ]
        training_texts, calibration_docs = [
            text for _, text in lang_docs[: math.ceil(len(lang_docs) / 2)]
        ], lang_docs[math.ceil(len(lang_docs) / 2) :]
        reference, p99_index = (
            ReferenceKneserNey(training_texts, vocabulary(training_texts)),
            math.ceil(0.99 * len(calibration_docs)) - 1,
        )
        assert all(
            scores[doc_id] == pytest.approx(reference.perplexity(text), rel=1e-5)
            for doc_id, text in calibration_docs
        )
        p99_perplexity = sorted(scores[doc_id] for doc_id, _ in calibration_docs)[
            p99_index
        ]
        ratio = max(
            1,
            sorted(
                scores[doc_id] / reference.perplexity(text, 1)
                for doc_id, text in calibration_docs
            )[p99_index],
        )
        for doc_id, _, perplexity, threshold, order_threshold, kept in (
            row for row in actual if row[1] == lang
        ):
            assert threshold == pytest.approx(2 * p99_perplexity, rel=0.0024)
            assert kept == (perplexity <= min(threshold, order_threshold))
            if text := dict(calibration_docs).get(doc_id):
                expected_order_threshold = (
                    reference.perplexity(text, 1)
                    * ratio
                    * 1000 ** (1 / (len(split_words(text)) + 1))
                )
                assert order_threshold == pytest.approx(
                    expected_order_threshold, rel=0.0024
                )


def test_rejects_texts_with_shuffled_word_order(spark):
    phrases = [prose(i, 4) for i in range(300)]
    rng = random.Random(0)
    fluent = [
        " ".join(rng.choices(phrases, k=rng.randrange(10, 60))) for _ in range(300)
    ]
    # Synthetic texts with deliberately shuffled words.
    shuffled = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in fluent[200:]
    ]
    # As in real corpora, a few trusted texts full of rare names push the per-language threshold too high to trigger.
    fluent[:20] = [
        " ".join([text[:60], *(f"name{n}x{m}" for m in range(40))])
        for n, text in enumerate(fluent[:20])
    ]
    classified_df = classify(
        numbered(spark, fluent + shuffled), spark.range(200).toDF("doc_id")
    )
    actual = rows_of(classified_df, "doc_id", "kept", "perplexity", "threshold")
    assert all(perplexity < threshold for *_, perplexity, threshold in actual[300:])
    assert [kept for _, kept, *_ in actual] == [True] * 300 + [False] * 100


def test_high_resource_language_does_not_affect_low_resource_scores(spark):
    low_resource_rows = [
        (n, prose(n, 50).replace("a", "ä"), "de", "site") for n in range(5)
    ] + [(5, "said once", "fr", "site")]
    high_resource_rows = [(n, prose(n), "en", "site") for n in range(10, 110)]

    def fit_and_score(training_rows):
        model = fit_trigram_model(make_documents(spark, training_rows))
        return rows_of(
            compute_perplexities(make_documents(spark, low_resource_rows), model),
            "doc_id",
            "perplexity",
        )

    baseline = fit_and_score(low_resource_rows)
    assert (
        len(baseline) == len(low_resource_rows)
        and fit_and_score(low_resource_rows + high_resource_rows) == baseline
    )


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 0
    classified_df = classify(
        queries.read_documents(spark, data_dir),
        select_trusted_ids(labels_df.filter(~is_held_out)),
    )
    eval_df = classified_df.join(labels_df.filter(is_held_out), "doc_id").filter(
        "n_words >= 50"
    )
    keep_rates = dict(
        rows_of(eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_drops_low_quality_texts_and_classifies_edge_case_rows(spark):
    # Synthetic, deliberately corrupted texts.
    corrupted_texts = [
        prose("symbols").replace(" ", "### "),
        "baba " * 100,
        prose("bars").replace(" ", " | "),
    ]
    rows = [
        (100 + n, text, "en", "site")
        for n, text in enumerate([*corrupted_texts, *map(prose, range(80))])
    ] + EDGE_CASE_ROWS
    corpus_df = with_conflicting_columns(make_documents(spark, rows))
    trusted_ids_df = spark.range(103, 183).toDF("doc_id")
    settings = ClassifierSettings(max_training_documents=30)
    predictions = rows_of(
        classify(corpus_df, trusted_ids_df, settings),
        "doc_id",
        "lang",
        "kept",
        "perplexity",
    )
    assert len(predictions) == len(rows)
    assert [doc_id for doc_id, _, kept, _ in predictions if not kept] == [
        None,
        *range(9),
        100,
        101,
        102,
    ]
    assert {lang for _, lang, _, perplexity in predictions if perplexity is None} == {
        "",
        "de",
    }

    filtered_df = drop_low_quality(corpus_df, trusted_ids_df, settings)
    assert filtered_df.dtypes == corpus_df.dtypes
    assert rows_of(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, kept, _ in predictions if kept
    ]


def test_fits_model_for_every_language_with_trusted_text_even_if_rare(spark):
    langs = ["en"] * 3000 + ["de"] * 12 + ["fr"] * 2 + [None]
    rows = [(n, prose(n % 2, 30) * 2, lang, "site") for n, lang in enumerate(langs)]
    # Add one synthetic, deliberately corrupted text.
    corpus_df = make_documents(
        spark, [*rows, (-1, prose("symbols").replace(" ", "### "), "de", "site")]
    )
    classified_df = classify(
        corpus_df,
        spark.range(len(rows)).toDF("doc_id"),
        ClassifierSettings(max_training_documents=10),
    )
    actual = rows_of(classified_df, "doc_id", "lang", "perplexity", "threshold", "kept")
    assert {lang for _, lang, perplexity, _, _ in actual if perplexity is None} == set()
    assert {lang for _, lang, _, threshold, _ in actual if threshold is None} == {""}
    assert [doc_id for doc_id, *_, kept in actual if not kept] == [-1]


def test_quantiles_are_computed_per_language_and_count_ties(spark):
    scores = (
        [("en", 10.0)] * 6
        + [("en", 1000.0)] * 4
        + [("de", 10.0**power) for power in range(1, 5)]
    )
    quantiles_df = compute_language_quantiles(
        make_df(spark, "lang string, perplexity double", scores), median=0.5, high=0.61
    )
    assert rows_of(quantiles_df) == [("de", 100.0, 1000.0), ("en", 10.0, 1000.0)]


def test_trusted_ids_exclude_documents_with_any_bad_label(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, 1, 0),
        (5, 0, 0),
    ]
    labels += [(6, None, 0), (None, 1, 0)]
    assert rows_of(
        select_trusted_ids(
            make_df(spark, "doc_id long, quality int, toxic int", labels)
        )
    ) == [(1,), (2,)]


def test_empty_input_returns_no_predictions(spark):
    assert classify(numbered(spark, []), spark.range(0).toDF("doc_id")).count() == 0
