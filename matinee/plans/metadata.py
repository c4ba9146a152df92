"""Named queries for the movie and user metadata cache and for data quality checks on API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.jobs import metadata
from matinee.operators import validation
from matinee.operators.metadata import movie_documents, movie_table
from matinee.plans import inputs
from matinee.runtime.frames import create_local_df
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.metadata import read_cache, read_responses
from matinee.sources.tables import table_path

RUN_YEAR = inputs.MONITORING_DATE.year


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, table_path(data_dir, "api_responses"))


def _flatten_checks(checks_df: DataFrame) -> DataFrame:
    return inputs.flatten_list_columns(
        checks_df.drop("fetched_at", "entity_type"), ",", "errors", "warnings"
    )


def load_movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cached movie documents into a typed table with normalised genres."""
    cache_df = read_cache(spark, table_path(data_dir, "metadata_cache"))
    return inputs.flatten_list_columns(
        movie_table(movie_documents(cache_df)), "|", "genres"
    )


def refresh_metadata_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch uncached metadata for watched movies and their viewers, and return the cache with new entries flagged."""
    merged_path = create_scratch_dir(spark, "cache")
    cache_path = table_path(data_dir, "metadata_cache")
    responses_path = table_path(data_dir, "api_responses")
    new_keys_df = metadata.refresh_cache(
        spark,
        data_dir,
        cache_path,
        responses_path,
        output_path=merged_path,
        run_year=RUN_YEAR,
    )
    flagged_df = read_cache(spark, merged_path).join(
        new_keys_df.withColumn("is_new", lit(True)), "cache_key", "left"
    )
    return flagged_df.fillna({"is_new": False})


def validate_movies(
    spark: SparkSession, data_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Return the validation errors and warnings for each fetched movie document."""
    return _flatten_checks(
        validation.validate_movies(_read_api_responses(spark, data_dir), run_year)
    )


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors and warnings for each fetched user document."""
    return _flatten_checks(
        validation.validate_users(_read_api_responses(spark, data_dir))
    )


def common_issues(
    spark: SparkSession, data_dir: str, run_year: int = RUN_YEAR
) -> DataFrame:
    """Return the three most frequent validation issues per severity across the fetched documents."""
    return validation.common_issues(
        validation.validate_documents(_read_api_responses(spark, data_dir), run_year)
    )


def metadata_quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate all fetched documents, export the check results, and return the summary."""
    responses_path = table_path(data_dir, "api_responses")
    output_dir = create_scratch_dir(spark, "metadata-quality")
    summary = metadata.report_quality(
        spark, responses_path, output_dir, strict=strict, run_year=RUN_YEAR
    )
    return create_local_df(spark, [summary], validation.SUMMARY_SCHEMA)
