"""Queries that run the corpus operators with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from matinee.llm import bpe, quality_classifier, quality_rules, secret_scan
from matinee.llm.clustering import cluster_embeddings
from matinee.llm.columns import sanitize_text
from matinee.llm.exact_dedup import find_exact_duplicate_groups
from matinee.llm.html_extraction import extract_main_text
from matinee.llm.line_dedup import drop_boilerplate_lines
from matinee.llm.lm_scoring import is_holdout_fold, score_documents
from matinee.llm.packing import pack_documents
from matinee.llm.simhash import find_near_duplicate_groups
from matinee.llm.substring_dedup import remove_repeated_substrings
from matinee.sources.tables import read_for_parsing, table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER_FILE = "word_bpe_49k.json"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few MB, unless a size is already configured.

    Spark's default suits short rows. With whole documents, batches reach 64 MB and each task holds several off-heap
    copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_for_parsing(spark, table_path(data_dir, "documents"), DOCUMENT_SCHEMA)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_classifier.select_trusted_ids(
        spark.read.parquet(table_path(data_dir, "labels"))
    )


def load_production_tokenizer(
    tokenizer_dir: str | None = None,
) -> bpe.CompiledTokenizer:
    return bpe.compile_tokenizer(bpe.tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def recompute_n_chars(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after ``text`` has been modified."""
    return documents.withColumn("n_chars", length(sanitize_text()).cast("long"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    use_small_batches(spark)
    pages = read_for_parsing(
        spark, table_path(data_dir, "pages"), "page_id long, url string, html string"
    )
    return extract_main_text(pages)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main measurements, whether it fails the base policy, and its standard policy result."""
    ledger = quality_rules.build_ledger(read_documents(spark, data_dir))
    base_failed = (~quality_rules.BASE.keeps()).alias("base_failed")
    measurement_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    policy_results = quality_rules.apply_policy(ledger, quality_rules.STANDARD)
    return policy_results.select(
        "doc_id",
        *measurement_cols,
        base_failed,
        "kept",
        "failure_bits",
        "policy",
        "failed_rules",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each quality rule on each policy."""
    return quality_rules.compute_rule_ablations(
        quality_rules.build_ledger(read_documents(spark, data_dir))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 90% of the corpus."""
    return score_documents(
        read_documents(spark, data_dir), held_out=is_holdout_fold(10)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of the full pattern matches, and all secret spans."""
    documents = read_documents(spark, data_dir)
    findings = secret_scan.find_secrets(
        documents, secret_scan.fit_scanner(documents), with_names=True
    )
    pattern_spans = F.filter("spans", lambda span: span.kind != "learned")
    counts = [
        (size("spans") - size(array_remove("spans.kind", kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return findings.select(
        "doc_id",
        *counts,
        sha2(secret_scan.format_spans(pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(
        bpe.encode(
            read_documents(spark, data_dir), load_production_tokenizer(tokenizer_dir)
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat within each document's source."""
    return recompute_n_chars(drop_boilerplate_lines(read_documents(spark, data_dir)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = load_production_tokenizer(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    return quality_classifier.classify(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and squared distance, the cluster and total inertia, and a centroid digest."""
    assignments, centroids = cluster_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    summaries = centroids.select(
        "cluster",
        col("cluster_inertia").try_cast("long"),
        centroids.agg(F.sum("cluster_inertia"))
        .scalar()
        .try_cast("long")
        .alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    # The summaries have one row per cluster, so they are small enough to broadcast.
    return assignments.join(broadcast(summaries), "cluster").select(
        *assignments.columns, *summaries.columns[1:]
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates 100+ byte spans of earlier text, and a digest of the remainder."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
