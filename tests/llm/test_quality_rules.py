from __future__ import annotations

from collections import Counter

import pytest

from matinee.llm import queries, queries_sql
from matinee.llm.quality_rules import (
    BASE,
    POLICIES,
    RULES,
    STRICT,
    Policy,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
)
from matinee.runtime.frames import collect_records
from tests.builders import rows_of
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    sort_rows,
    numbered,
    make_edge_case_documents,
    prose,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic texts, each deliberately corrupted to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": prose(1, 49),
    "repeated_phrases": f"{prose(2, 40)} {prose(2, 40)}",
    "odd_word_length": " ".join(4 * word for word in prose(3).split()),
    "many_symbols": prose(4).replace(" ", "# "),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(prose(5).split())),
    "shouting": prose(6).upper(),
    "one_word_dominates": " ".join(
        f"buy {word}{i}" for i, word in enumerate(prose(7).split())
    ),
    "mostly_bullets": "\n".join(f"- {prose(line, 10)}" for line in range(10)),
    "many_teasers": "\n".join(f"{prose(line, 10)}… " for line in range(10)),
    "repeated_lines": "\nok\n".join(prose(line, 20) for line in range(6)),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [*LOW_QUALITY_TEXTS.values(), prose(8, 50), "BUY#", None]
    return build_ledger(
        numbered(spark, texts), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_query_matches_sql(spark, data_dir):
    actual_df = queries.quality_verdicts(spark, data_dir).select(
        *BASE_COLUMNS, "base_failed"
    )
    assert_same_rows(
        actual_df, run_sql(queries_sql.BASE_QUALITY_MEASUREMENTS, data_dir)
    )


def test_filter_results_agree_with_labels(spark, data_dir):
    labeled_df = queries.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    base_passed_df = labeled_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    keep_rates = dict(rows_of(base_passed_df.groupBy("quality").avg("kept")))
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
    assert labeled_df.filter("base_failed AND kept").isEmpty()


def test_edge_case_metrics_match_reference(spark):
    actual = rows_of(
        build_ledger(make_edge_case_documents(spark).coalesce(1)), *BASE_COLUMNS
    )
    assert actual == sort_rows(
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ]
    )


def test_each_rule_flags_its_matching_low_quality_text(ledger):
    failed_rules = [
        rules
        for _, rules in rows_of(apply_policy(ledger, STRICT), "doc_id", "failed_rules")
    ]
    assert failed_rules == [
        *LOW_QUALITY_TEXTS,
        "",
        "too_few_words,many_symbols,shouting,one_word_dominates",
        "too_few_words",
    ]


def test_policies_filter_differently_without_rescanning_texts(ledger):
    assert [
        apply_policy(ledger, policy).filter("kept").count() for policy in POLICIES
    ] == [9, 3, 1]


def test_ablations_match_applying_modified_policy(ledger):
    failure_masks = [value for (value,) in rows_of(ledger, "failure_bits")]
    ablations = {
        (row["policy"], row["rule"]): row
        for row in collect_records(compute_rule_ablations(ledger))
    }
    for policy in POLICIES:
        for rule in RULES:
            row, rule_mask = ablations[policy.version, rule.name], 1 << rule.bit
            assert row["n_failing"] == sum(
                bool(value & rule_mask) for value in failure_masks
            )
            assert row["n_kept_without"] == sum(
                not value & policy.mask & ~rule_mask for value in failure_masks
            )
            assert row["n_kept_with"] == sum(
                not value & (policy.mask | rule_mask) for value in failure_masks
            )
    assert ablations[BASE.version, "too_few_words"]["words_at_stake"] == 50


def test_empty_input_returns_empty_ledger(spark):
    empty_df = build_ledger(numbered(spark, []))
    assert (
        apply_policy(empty_df).count() == compute_rule_ablations(empty_df).count() == 0
    )


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no_such_rule"):
        Policy("draft", ("no_such_rule",))
