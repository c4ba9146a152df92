"""SHA-256 file digests, computed on the executors, that identify the exact data and model behind a version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, expr, lit, sha2, when

from matinee.kernels.hashing import hash_files

_DIGEST_PREFIX = "sha256:"
_HEX_DIGITS_PER_WORD = 8


def file_digests(
    spark: SparkSession, path: str, in_memory_bytes: int = 64 << 20
) -> DataFrame:
    """Return the ``uri`` and ``sha256`` of every data file at or under ``path``.

    Spark loads each file as a single value, so files larger than ``in_memory_bytes`` are streamed through Arrow instead.
    """
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    digests_df = files_df.filter(col("length") <= in_memory_bytes).select(
        "path", sha2("content", 256).alias("digest")
    )
    large_files_df = files_df.filter(col("length") > in_memory_bytes).select("path")
    if not large_files_df.isEmpty():
        digests_df = digests_df.unionByName(
            large_files_df.mapInArrow(hash_files, "path string, digest string")
        )
    return digests_df.select(
        col("path").alias("uri"), concat(lit(_DIGEST_PREFIX), "digest").alias("sha256")
    )


def combined_digest(digests_df: DataFrame) -> str:
    """Combine file digests into one that is independent of file names and order. A single digest is returned as is.

    The digests are summed per 32-bit word, which parallelizes across tasks, and the sums are then hashed.
    """
    word_starts = range(
        len(_DIGEST_PREFIX) + 1, len(_DIGEST_PREFIX) + 65, _HEX_DIGITS_PER_WORD
    )
    word_sums = [
        expr(
            f"sum(bigint(conv(substr(sha256, {start}, {_HEX_DIGITS_PER_WORD}), 16, 10)))"
        )
        for start in word_starts
    ]
    multi_file_digest = concat(
        lit(_DIGEST_PREFIX), sha2(concat_ws(",", *word_sums), 256)
    )
    return digests_df.agg(
        when(count("*") == 1, F.max("sha256")).otherwise(multi_file_digest)
    ).first()[0]
