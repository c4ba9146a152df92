"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one. That output is checkpointed to Parquet before the next stage
starts, so losing an executor recomputes at most part of one stage. All stages except the last return the columns of
the documents table and drop any extra input columns. See each stage's operator for how it handles nulls, duplicate
rows and empty tables.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from matinee.llm import bpe
from matinee.llm.line_dedup import drop_boilerplate_lines
from matinee.llm.packing import pack_documents
from matinee.llm.quality_classifier import drop_low_quality
from matinee.llm.queries import (
    load_production_tokenizer,
    read_documents,
    read_trusted_ids,
    use_small_batches,
    recompute_n_chars,
)
from matinee.llm.secret_scan import fit_scanner, redact_secrets
from matinee.llm.simhash import SimHashSettings, drop_near_duplicates
from matinee.runtime import storage
from matinee.runtime.scratch import create_scratch_dir
from matinee.runtime.session import get_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    use_small_batches(spark)
    return docs.select(COLUMNS)


def keep_fluent_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on the trusted documents."""
    return drop_low_quality(
        _select_document_columns(spark, docs), read_trusted_ids(spark, sf_dir)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many pages of a source. All documents are kept, even if they become empty.

    Exact and near duplicates count as one page, so heavily duplicated text survives until the deduplication stage,
    which keeps one copy.
    """
    return recompute_n_chars(
        drop_boilerplate_lines(
            _select_document_columns(spark, docs), count_copies=False
        )
    ).select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(
        _select_document_columns(spark, docs),
        SimHashSettings(shingle_words=3, max_distance=3),
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets by replacing each with a placeholder. No documents are dropped."""
    return recompute_n_chars(
        redact_secrets(_select_document_columns(spark, docs), fit_scanner(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences. Return one row per chunk, with its token ids and their checksum."""
    chunks = pack_documents(
        bpe.encode(_select_document_columns(spark, docs), load_production_tokenizer())
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_fluent_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir`` named after the stage. By default, output goes to the
    session's shared scratch space.
    """
    base_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(storage.join(base_dir, name))
        docs = spark.read.schema(result.schema).parquet(storage.join(base_dir, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder in which each stage's result is written"
    )
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
