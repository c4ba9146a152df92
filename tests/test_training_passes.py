"""Training must not checkpoint the full ratings table or score a user-movie pair twice."""

from __future__ import annotations

from pyspark.sql.functions import udf

from matinee.jobs import training
from matinee.models.alternating import AlsSettings
from matinee.models.hybrid import HybridSettings, compute_validation_errors
from tests.builders import RATINGS_SCHEMA, make_synthetic_ratings, write_parquet_file


def test_validation_errors_score_each_pair_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    def score(row_id):
        call_count.add(1)
        return 4.0 if row_id % 2 else None

    scored_df = (
        spark.range(10).select(udf(score, "double")("id").alias("score")).repartition(2)
    )
    validation_df = scored_df.selectExpr(
        "isnotnull(score) AS known",
        "1 AS n_ratings",
        "nvl(score, 99) AS squared_error",
        "9D AS baseline_squared_error",
    )
    assert compute_validation_errors(validation_df) == {
        "n_validation": 5,
        "validation_rmse": 2.0,
        "baseline_rmse": 3.0,
    }
    assert call_count.value == 10


def test_hybrid_training_does_not_checkpoint_rating_level_dataframes(
    spark, tmp_path, monkeypatch
):
    rows = [(i, *triple) for i, triple in enumerate(make_synthetic_ratings(3000))]
    ratings_path = write_parquet_file(tmp_path / "data.parquet", RATINGS_SCHEMA, rows)
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    output_paths = (str(tmp_path / name) for name in ("model", "baseline", "reports"))
    result = training.train(
        spark,
        ratings_path,
        *output_paths,
        hybrid=HybridSettings(n_factors=3, alternation=AlsSettings(n_rounds=2)),
    )
    assert result["split"]["n_fit"] == 1920
    assert 0 < max(row_counts) < 1920
