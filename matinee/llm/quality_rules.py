"""Heuristic quality rules, with results recorded in a ledger of per-document failure bitmasks.

Text is scanned once to build the ledger. A policy selects which rules to enforce, so changing policies, comparing them
or measuring each rule's contribution requires only bitwise operations on the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_get,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from matinee.llm.columns import document_id, sanitize_text
from matinee.llm.kernels.measurements import MEASUREMENTS, measure
from matinee.runtime.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A SQL failure predicate over the measurements. ``bit`` must not change, since persisted ledgers depend on it."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(5, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(6, "one_word_dominates", "100 * n_top_word > 30 * n_words"),
    Rule(7, "repeated_line_text", "100 * dup_line_chars > 30 * line_chars"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "many_teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(11, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - {rule.name for rule in RULES}:
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        return sum(1 << rule.bit for rule in RULES if rule.name in self.rules)

    def objections(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        return col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.objections() == 0


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "one_word_dominates",
        "repeated_line_text",
        "mostly_bullets",
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "many_teasers", "repeated_lines", "too_many_words")
)
POLICIES = (BASE, STANDARD, STRICT)


def build_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Evaluate every rule once and persist each document's ``doc_id``, ``MEASUREMENTS`` and ``failure_bits``.

    The ledger is written as Parquet to ``path``, which must not exist, or materialized for the session if no path is
    given. Every row gets an entry, including duplicates and rows with a null id. Null or blank text has all-zero
    measurements and so fails only the minimum length rule. A measurement exactly at a rule's threshold passes.

    Text is never truncated, empty input returns no rows, and extra columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASUREMENTS))
    measurements = documents.select(
        document_id(), sanitize_text().alias("text")
    ).mapInArrow(measure, schema)
    failure_bits = sum(
        shiftleft(expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES
    )
    ledger = measurements.withColumn("failure_bits", failure_bits)
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the ``failed_rules`` under that policy to the ledger."""
    failed_rule_names = [
        when(bit_get(policy.objections(), lit(rule.bit)) == 1, rule.name)
        for rule in RULES
    ]
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": policy.keeps(),
            "failed_rules": concat_ws(",", *failed_rule_names),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure each rule's effect on each policy. Return one row per ``policy`` and ``rule``, none for an empty ledger.

    ``n_failing`` counts the documents that fail the rule. The policy keeps ``n_kept`` documents; it would keep
    ``n_kept_without`` with the rule disabled and ``n_kept_with`` with it enabled, and ``words_at_stake`` is the
    difference in words. ``also_failed`` is the bitmask of other rules that every failing document also fails, any of
    which makes this rule redundant.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("n_texts"), F.sum("n_words").alias("n_words")
    )
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("long").alias("rule_bit"),
            policy.objections().alias("objections"),
        )
        for policy in policies
        for rule in RULES
    ]
    fails_rule = col("failure_bits").bitwiseAND(col("rule_bit")) != 0
    passes_others = col("objections").bitwiseAND(bitwise_not("rule_bit")) == 0

    def sum_if(condition: Column, value_col: str = "n_texts") -> Column:
        return F.sum(when(condition, col(value_col)).otherwise(0))

    return (
        bitmask_counts.select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy", "rule")
        .agg(
            sum_if(fails_rule).alias("n_failing"),
            sum_if(col("objections") == 0).alias("n_kept"),
            sum_if(passes_others).alias("n_kept_without"),
            sum_if(passes_others & ~fails_rule).alias("n_kept_with"),
            sum_if(passes_others & fails_rule, "n_words").alias("words_at_stake"),
            bit_and(
                when(fails_rule, col("failure_bits").bitwiseXOR(col("rule_bit")))
            ).alias("also_failed"),
        )
    )
