"""Test ALS fitting of the hybrid model and training with a caller-supplied validation table."""

from __future__ import annotations

import json
import math
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from matinee.jobs import training
from matinee.kernels import least_squares
from matinee.models import alternating
from matinee.models.alternating import AlsSettings
from matinee.models.evaluation import compute_rating_errors
from matinee.models.hybrid import HybridSettings, fit_hybrid
from matinee.models.store import load_model
from matinee.operators import splits
from matinee.plans import training as queries
from matinee.plans.common_sql import RATED_ROWS
from matinee.runtime.scratch import materialize
from tests.builders import (
    RATINGS_SCHEMA,
    make_df,
    single_row,
    make_synthetic_ratings,
    ratings,
    rows_of,
    write_parquet_file,
)
from tests.comparison import assert_same_rows, run_sql

SETTINGS = HybridSettings(n_factors=3)
RATING_TRIPLES = make_synthetic_ratings(9000, hot_share=1 / 3)


def fit_on_train_split(spark, triples, settings):
    split_df = splits.split_with_validation(
        ratings(spark, triples).repartition(len(triples) % 7)
    )
    return fit_hybrid(split_df.filter("split != 'test'"), settings), split_df


@pytest.fixture(scope="module")
def plain_fit(spark):
    return fit_on_train_split(spark, RATING_TRIPLES, SETTINGS)


def test_als_learns_latent_factors_and_reports_accurate_errors(plain_fit):
    (model, (metrics,)), split_df = plain_fit
    errors = {
        name: single_row(compute_rating_errors(model, splits.rows_of(split_df, name)))
        for name in ("fit", "validation")
    }
    reported = [
        metrics[name] for name in ("n_validation", "validation_rmse", "baseline_rmse")
    ]
    assert reported == pytest.approx(list(errors["validation"].values()))
    assert metrics["n_fit"] == errors["fit"]["n_test"]
    assert errors["fit"]["rmse"] <= metrics["train_rmse"] < 1.1 * errors["fit"]["rmse"]
    assert metrics["validation_rmse"] < 0.45 * metrics["baseline_rmse"]


def test_replicating_hot_keys_preserves_accuracy(spark, plain_fit):
    (model, (metrics,)), _ = fit_on_train_split(
        spark,
        RATING_TRIPLES,
        replace(SETTINGS, alternation=AlsSettings(ratings_per_replica=400)),
    )
    assert (model.users.count(), model.movies.count()) == (60, 40)
    assert metrics["validation_rmse"] == pytest.approx(
        plain_fit[0].history[0]["validation_rmse"], rel=0.05
    )


def test_held_out_ratings_do_not_leak_into_model(spark, plain_fit):
    (refit_model, _), _ = fit_on_train_split(
        spark,
        RATING_TRIPLES[:7200]
        + [(user, movie, 1) for user, movie, _ in RATING_TRIPLES[7200:]],
        SETTINGS,
    )
    user_rows = (rows_of(model.users) for model in (refit_model, plain_fit[0].model))
    actual, expected = (
        [[bias, *factors] for _, bias, factors in rows] for rows in user_rows
    )
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_factors_match_spark_ml_als(spark, monkeypatch):
    monkeypatch.setattr(alternating, "_RATINGS_WORTH_A_TASK", 300)
    rng = np.random.default_rng(0)
    rows = zip(
        rng.geometric(0.03, 900).tolist(),
        rng.geometric(0.05, 900).tolist(),
        rng.normal(size=900).tolist(),
    )
    ratings_df = make_df(spark, "user int, movie int, residual double", list(rows))
    indexed_df = materialize(
        ratings_df.selectExpr("*", "residual AS target", "0D AS user_bias")
    )
    als = ALS(
        rank=12, maxIter=6, regParam=0.05, seed=3, itemCol="movie", ratingCol="residual"
    ).setNumBlocks(8)
    reference_model = als.fit(indexed_df)
    initial_factors_df = alternating._init_user_factors(
        indexed_df.select("user").distinct().toDF("index"), 900, 12, 3
    )
    factors_df, residuals_df = alternating.run_als(
        indexed_df, initial_factors_df, 900, 12, 0.05, 6
    )
    expected = [
        [idx, *vector]
        for df in (reference_model.itemFactors, reference_model.userFactors)
        for idx, vector in rows_of(df)
    ]
    actual = [
        [idx, *vector]
        for _, idx, vector in rows_of(factors_df, "entity_type", "id", "features")
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    expected_residuals_df = reference_model.transform(indexed_df).selectExpr(
        "movie", "`user`", "user_bias", "target - prediction"
    )
    np.testing.assert_allclose(
        rows_of(residuals_df), rows_of(expected_residuals_df), atol=1e-5
    )


def test_solves_one_equation_per_rating_for_sparse_users(monkeypatch):
    shapes, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: shapes.append(lhs.shape) or original_solve(lhs, rhs),
    )
    rows = [(user, movie, 1) for user in range(50) for movie in range(3)]
    block = least_squares.arrange(
        "user", "movie", 1, {"rows": np.array(rows, alternating._RATING_DTYPE)}
    )
    movie_message = (
        np.arange(3, dtype=np.int32).tobytes(),
        np.eye(3, 100, dtype=np.float32).tobytes(),
    )
    factors = least_squares.solve(100, 1.0, (block, [movie_message]))["factors"]
    assert shapes == [(50, 3, 3)]
    assert factors.tolist() == [[0.25] * 3 + [0] * 97] * 50


def test_popular_movie_receives_pre_aggregated_sums_instead_of_user_factors():
    rows = np.array(
        [(user, 0, 1) for user in range(5000)] + [(7, 1, 1)], alternating._RATING_DTYPE
    )
    user_block = least_squares.with_pools(
        2, least_squares.arrange("user", "movie", 2, {"rows": rows}, least_pooled=400)
    )
    factor_messages = dict(
        least_squares.send(user_block | {"factors": np.ones((5000, 10), np.float32)})
    )
    assert len(pickle.dumps(factor_messages)) < 1000
    rating_messages = dict(least_squares.hand_over(2, (0, user_block)))
    movie_block = least_squares.take_over(1, ({}, [rating_messages[0]]))
    assert movie_block["counts"].tolist() == [0]
    np.testing.assert_allclose(
        least_squares.solve(10, 10.0, (movie_block, [factor_messages[0]]))["factors"],
        [[0.05] * 10],
    )


@pytest.mark.parametrize("least_pooled", [1, 6, 1000])
def test_biases_and_factors_match_reference_for_any_pre_aggregation_threshold(
    spark, monkeypatch, least_pooled
):
    monkeypatch.setattr(alternating, "_RATINGS_WORTH_A_TASK", 200)
    monkeypatch.setattr(alternating, "_POOLED_RATINGS_PER_FACTOR", 0)
    monkeypatch.setattr(alternating, "_RATINGS_WORTH_A_POOL", least_pooled)
    rng = np.random.default_rng(1)
    users, movies = (
        np.unique(rng.geometric(p, 600), return_inverse=True)[1] for p in (0.03, 0.08)
    )
    targets = rng.normal(1, size=600)
    user_factors = rng.normal(size=(users.max() + 1, 4))
    indexed_df = make_df(
        spark,
        "user int, movie int, target double",
        list(zip(users.tolist(), movies.tolist(), targets)),
    )
    initial_factors_df = make_df(
        spark, "id int, features array<float>", list(enumerate(user_factors.tolist()))
    )
    factors_df, residuals_df = alternating.run_als(
        indexed_df,
        initial_factors_df,
        600,
        4,
        0.05,
        2,
        alternating.BiasInitSettings(2, 0.05, 2.0),
    )

    def compute_regularized_means(ids, errors, prior):
        return (np.bincount(ids, errors) / (np.bincount(ids) * 1.05 + prior))[ids]

    def solve_ridge(ids, fixed_factors):
        systems = (
            (fixed_factors[ids == i], residuals[ids == i]) for i in range(ids.max() + 1)
        )
        return np.array(
            [
                np.linalg.solve(x.T @ x + 0.05 * len(x) * np.eye(4), x.T @ y)
                for x, y in systems
            ]
        )

    centred, user_bias = targets - targets.mean(), 0
    for _ in range(2):
        movie_bias = compute_regularized_means(movies, centred - user_bias, 2)
        user_bias = compute_regularized_means(users, centred - movie_bias, 2)
    residuals = centred - user_bias - movie_bias
    for _ in range(2):
        movie_factors = solve_ridge(movies, user_factors[users])
        user_factors = solve_ridge(users, movie_factors[movies])
    actual = [
        vector for *_, vector in rows_of(factors_df, "entity_type", "id", "features")
    ]
    np.testing.assert_allclose(actual, [*movie_factors, *user_factors], atol=1e-5)

    final_residuals = targets - (user_factors[users] * movie_factors[movies]).sum(
        axis=1
    )
    final_residuals -= compute_regularized_means(
        movies, final_residuals - user_bias - targets.mean() / 2, 0
    )
    (sse,) = (
        alternating._fit_final_biases(residuals_df, 0.05)
        .selectExpr("sum(squared_error)")
        .first()
    )
    assert sse == pytest.approx(
        (
            (final_residuals - compute_regularized_means(users, final_residuals, 0))
            ** 2
        ).sum()
    )


@pytest.mark.parametrize("n_ratings", [500_000, 5_000_000, 500_000_000])
def test_user_block_count_is_multiple_of_cores_and_block_sizes_are_bounded(n_ratings):
    counts = alternating._compute_block_counts(n_ratings, cores=12)
    assert counts["user"] % 12 == 0
    assert (
        n_ratings <= 1_000_000 * counts["user"]
        and n_ratings <= 5_000_000 * counts["movie"]
    )


def test_rejects_unknown_solver(spark):
    with pytest.raises(ValueError, match="Unknown solver"):
        fit_hybrid(ratings(spark, []), HybridSettings(solver="guessing"))


def test_scores_minimal_validation_table_and_saves_metrics_with_model(spark, tmp_path):
    rows = [
        (row_no, *triple)
        for row_no, triple in enumerate(
            [*RATING_TRIPLES[:2000], ("1", "m1", 9.0), (None, "m1", 3.0)]
        )
    ]
    data_path = write_parquet_file(tmp_path / "data.parquet", RATINGS_SCHEMA, rows)
    model_path = str(tmp_path / "model")
    unrated_path = write_parquet_file(
        tmp_path / "pairs.parquet", "user_id int, movie_id string", [(1, "m1")]
    )
    with pytest.raises(ValueError, match="rating"):
        training.train_with_validation(spark, data_path, unrated_path, model_path)

    held_out = [
        (1, "m1", 5),
        (1, "m1", 5),
        (1, "m1", 2),
        (1, "m1", None),
        (2, "m2", None),
        (1, "new", 4),
    ]
    validation_path = write_parquet_file(
        tmp_path / "ratings.parquet",
        "user_id int, movie_id string, rating int",
        held_out,
    )
    known, unknown = rows_of(
        training.train_with_validation(
            spark, data_path, validation_path, model_path, hybrid=SETTINGS
        )
    )
    mean = np.mean([rating for *_, rating in RATING_TRIPLES[:2000]])
    predicted = single_row(
        load_model(spark, model_path).predict(ratings(spark, [("1", "m1", None)]))
    )["predicted"]
    sse, baseline_sse = (
        sum((rating - value) ** 2 for rating in (5, 5, 2))
        for value in (predicted, mean)
    )
    assert known == pytest.approx(("1", "m1", 3, True, predicted, sse, baseline_sse))
    assert unknown == pytest.approx(
        ("1", "new", 1, False, mean, (4 - mean) ** 2, (4 - mean) ** 2)
    )
    metrics = json.loads((tmp_path / "model" / training.VALIDATION_RECORD).read_text())
    assert (metrics["n_fit"], metrics["n_validation"]) == (2000, 3)
    assert metrics["validation_rmse"] == pytest.approx(math.sqrt(sse / 3))


def test_validation_query_covers_all_rated_pairs_and_beats_mean_baseline(
    spark, data_dir
):
    validation_df = queries.train_with_validation(spark, data_dir)
    expected_sql = f"""
        WITH fitting AS ({RATED_ROWS})
        SELECT user_id, movie_id, count(*) AS n_ratings,
               user_id IN (SELECT user_id FROM fitting) AND movie_id IN (SELECT movie_id FROM fitting) AS known,
               sum((rating - (SELECT avg(rating) FROM fitting)) ** 2) AS baseline_squared_error
        FROM rating_events WHERE rating IS NOT NULL GROUP BY user_id, movie_id"""
    assert_same_rows(
        validation_df.drop("predicted", "squared_error"),
        run_sql(expected_sql, data_dir),
    )
    (rmse_ratio,) = (
        validation_df.filter("known")
        .selectExpr("sqrt(sum(squared_error) / sum(baseline_squared_error))")
        .first()
    )
    assert rmse_ratio < 0.9
