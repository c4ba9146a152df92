"""Named queries for predictions, recommendations and offline evaluation using the released models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.jobs.training import evaluate_versions
from matinee.models import evaluation
from matinee.models.ranking import explode_ranked_lists
from matinee.models.store import ReleasedModelStore
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import union_by_name
from matinee.operators.requests import DEFAULT_LIST_LENGTH
from matinee.plans import inputs
from matinee.plans.inputs import CHALLENGER_VERSION, HYBRID_VERSION, SVD_VERSION
from matinee.runtime import storage
from matinee.runtime.scratch import create_scratch_dir
from matinee.sources.bronze import Bronze
from matinee.sources.tables import table_path


def _read_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Bronze(spark, data_dir).read("rating").select(*PAIR_KEYS).distinct()


def predict_svd(
    spark: SparkSession, data_dir: str, version: str = SVD_VERSION
) -> DataFrame:
    """Predict a rating for each recently rated user-movie pair with the SVD model."""
    return (
        ReleasedModelStore(spark, data_dir)
        .load(version)
        .predict(_read_rated_pairs(spark, data_dir))
    )


def predict_hybrid(
    spark: SparkSession,
    data_dir: str,
    versions: Sequence[str] = (HYBRID_VERSION, CHALLENGER_VERSION),
) -> DataFrame:
    """Predict a rating for each recently rated user-movie pair with each hybrid model."""
    model_store = ReleasedModelStore(spark, data_dir)
    pairs_df = _read_rated_pairs(spark, data_dir)
    predictions = {
        version: model_store.load(version).predict(pairs_df) for version in versions
    }
    return union_by_name(
        [
            df.select(lit(version).alias("model_version"), "*")
            for version, df in predictions.items()
        ]
    )


def recommend_svd(
    spark: SparkSession,
    data_dir: str,
    version: str = SVD_VERSION,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` movies for each user in the SVD model."""
    return explode_ranked_lists(
        ReleasedModelStore(spark, data_dir).load(version).top_movies(n)
    )


def approx_recommend_svd(
    spark: SparkSession,
    data_dir: str,
    version: str = SVD_VERSION,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the approximate top ``n`` movies for each user in the SVD model, scoring only part of the catalogue."""
    return explode_ranked_lists(
        ReleasedModelStore(spark, data_dir).load(version).approximate_top_movies(n)
    )


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    version: str = HYBRID_VERSION,
    n: int = DEFAULT_LIST_LENGTH,
    **options,
) -> DataFrame:
    """Return the top ``n`` unseen movies for each user in the hybrid model.

    ``options`` overrides the model settings ``popularity_penalty``, ``exclude_seen`` and ``noise_seed``.
    """
    return explode_ranked_lists(
        replace(
            ReleasedModelStore(spark, data_dir).load(version), **options
        ).top_movies(n)
    )


def explain_recommendations(
    spark: SparkSession, data_dir: str, version: str = HYBRID_VERSION
) -> DataFrame:
    """Return each hybrid recommendation with its predicted rating and the user's favourite genres that it matches."""
    model = ReleasedModelStore(spark, data_dir, store_content=True).load(version)
    explanations_df = model.explain(
        explode_ranked_lists(model.top_movies().drop("scores"))
    )
    return inputs.flatten_list_columns(
        explanations_df.drop("known"), "|", "matching_genres"
    )


def _recommend_cold_start(
    spark: SparkSession, data_dir: str, version: str, n: int
) -> DataFrame:
    model = ReleasedModelStore(spark, data_dir).load(version)
    requesting_users_df = (
        Bronze(spark, data_dir).read("request").select("user_id").distinct()
    )
    return explode_ranked_lists(
        model.cold_start(model.unknown(requesting_users_df).withColumn("n", lit(n)), n)
    )


def cold_start_diversified(
    spark: SparkSession,
    data_dir: str,
    version: str = SVD_VERSION,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return a deterministic per-user sample of popular movies for requesting users unknown to the SVD model."""
    return _recommend_cold_start(spark, data_dir, version, n)


def cold_start_popular(
    spark: SparkSession,
    data_dir: str,
    version: str = HYBRID_VERSION,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Return the top ``n`` movies by metadata popularity for requesting users unknown to the hybrid model."""
    return _recommend_cold_start(spark, data_dir, version, n).withColumnRenamed(
        "score", "popularity"
    )


def relevant_hits(
    spark: SparkSession, data_dir: str, version: str = SVD_VERSION
) -> DataFrame:
    """Count hits at 5, 10 and 20 for each known user, treating movies they later rated highly as relevant."""
    relevant_df = evaluation.select_relevant_pairs(
        Bronze(spark, data_dir).read("rating")
    )
    model = ReleasedModelStore(spark, data_dir).load(version)
    recommendations_df = model.top_movies(
        max(evaluation.CUTOFFS), among=relevant_df.select("user_id").distinct()
    )
    return evaluation.count_hits_at_k(relevant_df, recommendations_df)


def _run_evaluation(
    spark: SparkSession, data_dir: str, versions: Sequence[str]
) -> DataFrame:
    report_path = storage.join(create_scratch_dir(spark, "evaluation"), "report.json")
    return evaluate_versions(
        spark,
        data_dir,
        table_path(data_dir, "rating_events"),
        report_path,
        versions=versions,
    )


def evaluate_svd_model(
    spark: SparkSession, data_dir: str, version: str = SVD_VERSION
) -> DataFrame:
    """Compute the SVD model's RMSE, precision and recall on post-training ratings, for known users and all users."""
    return _run_evaluation(spark, data_dir, [version]).select(
        *("k", "n_test", "rmse", "users", "known_users"),
        *("precision_known", "recall_known", "precision_at_k", "recall_at_k"),
    )


def evaluate_hybrid_models(
    spark: SparkSession,
    data_dir: str,
    versions: Sequence[str] = (HYBRID_VERSION, CHALLENGER_VERSION),
) -> DataFrame:
    """Compute each hybrid model's RMSE, precision and recall on post-training ratings."""
    return _run_evaluation(spark, data_dir, versions).select(
        "model_version", "k", "n_test", "rmse", "users", "precision_at_k", "recall_at_k"
    )
