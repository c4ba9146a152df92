"""Test SVD, hybrid and neural training against exact linear algebra, finite differences and held-out accuracy."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from matinee.kernels import network
from matinee.kernels.factors import FactorLearner
from matinee.kernels.network import NetworkLearner
from matinee.kernels.shards import example_dtype
from matinee.models import tiled
from matinee.models.evaluation import compute_rating_errors
from matinee.models.hybrid import HybridSettings, fit_hybrid
from matinee.models.lanczos import compute_top_eigenpairs
from matinee.models.neural import NeuralModel, NeuralSettings, fit_neural
from matinee.models.sharded import Sharding
from matinee.models.svd import SvdSettings, fit_svd
from matinee.operators import splits
from matinee.operators.interactions import normalize_interactions
from matinee.plans import training
from matinee.plans.common_sql import RATED_ROWS
from matinee.plans.features_sql import split_by_time
from tests.builders import (
    RATINGS_SCHEMA,
    make_df,
    single_row,
    make_synthetic_ratings,
    ratings,
    rows_of,
)
from tests.comparison import run_sql


def residual_matrix(triples):
    pdf = pd.DataFrame(triples, columns=["user", "movie", "rating"])
    means = {
        key: pdf.groupby(key)["rating"].transform("mean") for key in ("user", "movie")
    }
    pdf["residual"] = (
        pdf["rating"] - means["user"] - means["movie"] + pdf["rating"].mean()
    )
    return pdf.pivot_table("residual", "user", "movie", "sum", 0).to_numpy()


def collect_factors(df):
    return np.array([factors for *_, factors in rows_of(df)])


@pytest.mark.parametrize(
    ("n_users", "n_movies", "most_bytes"),
    [(150, 90, 10**6), (70, 150, 10**6), (40, 30, 1000)],
)
def test_svd_matches_best_low_rank_approximation(
    spark, monkeypatch, n_users, n_movies, most_bytes
):
    monkeypatch.setattr(tiled, "BRANCHES", 5)
    triples = make_synthetic_ratings(1200, n_users, n_movies, hot_share=1 / 3)
    model, spectrum = fit_svd(
        ratings(spark, triples), SvdSettings(n_factors=6, block_bytes=most_bytes)
    )
    u, singular_values, vt = np.linalg.svd(
        residual_matrix(triples), full_matrices=False
    )
    user_factors = collect_factors(model.users)
    movie_factors = collect_factors(model.movies)
    assert [component["singular_value"] for component in spectrum] == pytest.approx(
        singular_values[:6]
    )
    assert spectrum[0]["energy_share"] == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )
    np.testing.assert_allclose(movie_factors.T @ movie_factors, np.eye(6), atol=1e-8)
    np.testing.assert_allclose(
        user_factors @ movie_factors.T,
        u[:, :6] * singular_values[:6] @ vt[:6],
        atol=1e-7,
    )


@pytest.mark.parametrize(
    ("triples", "values"),
    [
        ([], []),
        ([("u", "a", 1), ("u", "b", 5)], []),
        ([(user, movie, 3) for user in "uvw" for movie in "abc"], [0, 0]),
    ],
)
def test_svd_handles_degenerate_matrices(spark, triples, values):
    model, spectrum = fit_svd(ratings(spark, triples))
    assert [component["singular_value"] for component in spectrum] == values
    assert rows_of(model.predict(ratings(spark, triples)), "predicted") == [
        (rating,) for *_, rating in triples
    ]


@dataclass
class LocalVectors:
    """In-memory Lanczos basis for a diagonal operator with the given eigenvalues."""

    spectrum: np.ndarray
    columns: np.ndarray
    size: int

    def inner_products(self, start_col):
        return self.columns.T @ self.columns[:, start_col:]

    def rebuilt(self, n_kept, coefficients, n_images):
        combined = self.columns @ coefficients
        images = (
            self.spectrum[:, None] * combined[:, coefficients.shape[1] - n_images :]
        )
        return replace(
            self, columns=np.hstack([self.columns[:, :n_kept], combined, images])
        )


@pytest.mark.parametrize(
    "spectrum",
    [np.linspace(2, 1, 3000), np.repeat([9, 4, 0], [3, 4, 93]), 0.5 ** np.arange(99)],
)
def test_eigensolver_handles_flat_repeated_and_decaying_spectra(spectrum):
    initial_vectors = np.random.default_rng(0).standard_normal((len(spectrum), 20))
    eigenvalues, basis, coefficients = compute_top_eigenpairs(
        LocalVectors(spectrum, initial_vectors, len(spectrum)), 10
    )
    eigenvectors = basis.columns @ coefficients
    np.testing.assert_allclose(
        spectrum[:, None] * eigenvectors, eigenvectors * eigenvalues, atol=1e-11
    )
    np.testing.assert_allclose(eigenvalues, spectrum[:10], atol=1e-12)
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(10), atol=1e-10)


def test_svd_of_large_catalogue_collects_and_broadcasts_only_small_matrices(
    spark, monkeypatch
):
    # Block-diagonal matrix of 2x2 user-movie blocks; each block's singular value is twice its amplitude.
    amplitudes = [2, 1.5, 1, *[0.25] * 6000]
    cells = [
        (user, movie, (-1) ** (user + movie)) for user in (0, 1) for movie in (0, 1)
    ]
    triples = [
        (f"{i}/{u}", f"{i}/{m}", 3 + sign * amp)
        for i, amp in enumerate(amplitudes)
        for u, m, sign in cells
    ]
    ratings_df = ratings(spark, triples)
    sc = spark.sparkContext
    transfer_sizes = []
    original_to_arrow = type(ratings_df).toArrow
    original_broadcast = sc.broadcast

    def record_size(data):
        transfer_sizes.append(data.nbytes)
        return data

    monkeypatch.setattr(
        type(ratings_df), "toArrow", lambda df: record_size(original_to_arrow(df))
    )
    monkeypatch.setattr(
        sc, "broadcast", lambda data: original_broadcast(record_size(data))
    )
    _, spectrum = fit_svd(ratings_df, SvdSettings(n_factors=3, block_bytes=1 << 20))
    assert 0 < max(transfer_sizes) < 8 * 12_006 / 4
    assert [component["singular_value"] for component in spectrum] == pytest.approx(
        [4, 3, 2]
    )
    assert spectrum[0]["n_movies"] == 12_006


def test_network_supports_high_genre_cardinality(spark):
    genres = [
        ", ".join(f"g{100 * i + j}" for j in range(100 - i % 2)) for i in range(110)
    ]
    rows = [
        (i, f"u{i % 5}", f"m{i % 7}", 1 + i % 5, names)
        for i, names in enumerate(genres)
    ]
    ratings_df = normalize_interactions(
        make_df(spark, f"{RATINGS_SCHEMA}, genres string", rows)
    )
    model, history = fit_neural(
        ratings_df,
        NeuralSettings(hidden_layers=(8,), n_epochs=2, sharding=Sharding(min_shards=1)),
    )
    assert (model.network.n_genres, model.network.n_genre_slots) == (10_945, 100)
    actual, predicted = np.array(
        rows_of(model.predict(ratings_df, "rating"), "rating", "predicted")
    ).T
    assert np.mean((actual - predicted) ** 2) < history[1]["loss"] < history[0]["loss"]


def test_single_sgd_step_follows_update_rule():
    learner = FactorLearner(1, 0.1, 0.5, 0, 0, (1, 5))
    vectors = np.array([[0.2, 1.0], [-0.4, 0.5]], np.float32)
    error = 5 - (3 + 0.2 - 0.4 + 0.5)
    assert learner.train(
        vectors, np.array([(0, 1, 1, 5, [3])], example_dtype(learner))
    ) == pytest.approx(error**2)
    expected_user = [0.2 + 0.1 * (error - 0.1), 1 + 0.1 * (error * 0.5 - 0.5)]
    expected_movie = [-0.4 + 0.1 * (error + 0.2), 0.5 + 0.1 * (error - 0.25)]
    np.testing.assert_allclose(vectors, [expected_user, expected_movie], rtol=1e-5)


def test_sharded_sgd_matches_single_shard_accuracy_on_skewed_data(spark):
    split_df = splits.split_with_validation(
        ratings(spark, make_synthetic_ratings(6000, hot_share=1 / 3))
    )
    errors = {}
    for n_shards in (1, 16):
        settings = HybridSettings(
            solver="sgd",
            n_factors=8,
            n_epochs=30,
            sharding=Sharding(min_shards=n_shards),
        )
        fit = fit_hybrid(split_df.where("split != 'test'"), settings)
        errors[n_shards] = single_row(
            compute_rating_errors(fit.model, splits.rows_of(split_df, "test"))
        )
    assert errors[16]["rmse"] < 0.6 * errors[16]["baseline_rmse"]
    assert errors[16]["rmse"] < 1.15 * errors[1]["rmse"]


def test_sgd_reports_accurate_learning_curve_without_test_leakage(spark):
    triples = make_synthetic_ratings(1500)
    settings = HybridSettings(
        solver="sgd", n_factors=4, n_epochs=6, sharding=Sharding(min_shards=3)
    )
    split_df = splits.split_with_validation(ratings(spark, triples))
    model, history = fit_hybrid(split_df.where("split != 'test'"), settings)
    assert [epoch["epoch"] for epoch in history] == [1, 2, 3, 4, 5, 6]
    assert history[-1]["train_rmse"] < history[0]["train_rmse"]
    assert all(epoch["seconds"] > 0 and epoch["validation_rmse"] for epoch in history)
    measured = single_row(
        compute_rating_errors(model, splits.rows_of(split_df, "validation"))
    )
    reported = [
        history[-1][name]
        for name in ("n_validation", "validation_rmse", "baseline_rmse")
    ]
    assert reported == pytest.approx(list(measured.values()), rel=1e-5)

    altered_df = ratings(
        spark, triples[:1200] + [(user, movie, 1) for user, movie, _ in triples[1200:]]
    ).repartition(5)
    refit_model = fit_hybrid(
        splits.split_with_validation(altered_df).where("split != 'test'"), settings
    ).model
    np.testing.assert_allclose(
        collect_factors(refit_model.users), collect_factors(model.users), atol=1e-6
    )


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no rated rows"):
        fit_hybrid(splits.split_with_validation(ratings(spark, [])))
    with pytest.raises(ValueError, match="no rated rows"):
        fit_neural(ratings(spark, []))


def test_network_gradients_match_finite_differences():
    learner = NetworkLearner(3, 2, (5, 4), 0.001, 32, 3.0)
    rng = np.random.default_rng(0)
    weights, inputs, targets = (
        rng.normal(size=shape) for shape in ((learner.n_shared, 3), (6, 8), 6)
    )
    gradient = np.zeros_like(weights)
    _, input_gradient = learner.backpropagate(
        learner.layers(weights), inputs, targets, learner.layers(gradient)
    )

    def compute_loss():
        return np.mean(
            (learner.activations(learner.layers(weights), inputs)[-1][:, 0] - targets)
            ** 2
        )

    for values, analytic_gradient in ((weights, gradient), (inputs, input_gradient)):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                analytic_gradient[index], abs=1e-3
            )
            values[index] -= 1e-7


def test_network_beats_mean_baseline_and_round_trips_through_save(spark, tmp_path):
    triples = make_synthetic_ratings(5000, hot_share=1 / 3)
    model, history = fit_neural(
        ratings(spark, triples[:4000]),
        NeuralSettings(n_epochs=5, sharding=Sharding(min_shards=4)),
    )
    assert history[-1]["loss"] < 0.5 * history[0]["rating_variance"]
    test_df = ratings(spark, [*triples[4000:], ("stranger", "m1", 3), (None, None, 3)])
    *known_rows, unknown_user_row, null_ids_row = predictions = rows_of(
        model.predict(test_df, "row_no", "rating")
    )
    assert unknown_user_row[2:] == null_ids_row[2:] == (False, None)
    assert (
        np.mean([(rating - pred) ** 2 for _, rating, _, pred in known_rows])
        < 0.5 * history[0]["rating_variance"]
    )
    model.save(str(tmp_path))
    assert (
        rows_of(
            NeuralModel.load(spark, str(tmp_path)).predict(test_df, "row_no", "rating")
        )
        == predictions
    )


@pytest.mark.parametrize(
    "query",
    [training.fit_hybrid, training.predict_neural],
    ids=lambda query: query.__name__,
)
def test_default_settings_beat_mean_baseline_on_held_out_rows(spark, data_dir, query):
    actual, predicted = np.array(
        rows_of(query(spark, data_dir).where("known"), "rating", "predicted")
    ).T
    assert math.sqrt(np.mean((actual - predicted) ** 2)) < 0.8 * actual.std()


@pytest.mark.parametrize("n_rows", [5, 70, 1000])
def test_network_uses_configured_batch_size_regardless_of_shard_size(
    monkeypatch, n_rows
):
    learner = NetworkLearner(3, 2, (5, 4), 0.001, 32, 3.0)
    batch_sizes = []
    backpropagate = NetworkLearner.backpropagate

    def spy_backpropagate(self, layers, inputs, targets, gradients):
        batch_sizes.append(len(targets))
        return backpropagate(self, layers, inputs, targets, gradients)

    monkeypatch.setattr(NetworkLearner, "backpropagate", spy_backpropagate)
    learner.train(
        np.zeros((1 + learner.n_shared, 3), np.float32),
        np.zeros(n_rows, example_dtype(learner)),
    )
    assert batch_sizes == [32] * (n_rows // 32) + [n_rows % 32]


def test_single_update_per_batch_matches_reference_adam_for_layers_and_embeddings(
    monkeypatch,
):
    learner = NetworkLearner(3, 2, (5, 4), 0.001, 32, 3.0)
    rng = np.random.default_rng(0)
    rows = [
        (*rng.integers((0, 40), (40, 45)), 1, rng.integers(1, 6), rng.normal(size=2))
        for _ in range(70)
    ]
    examples = np.array(rows, example_dtype(learner))
    expected = rng.normal(size=(45 + learner.n_shared, 3))
    vectors, (first_moment, second_moment) = expected.astype(np.float32), np.zeros(
        (2, *expected.shape)
    )
    for step, batch in enumerate(np.split(examples, [32, 64]), 1):
        gradient = np.zeros_like(expected)
        layers = learner.layers(expected[45:])
        layer_gradients = learner.layers(gradient[45:])
        inputs = np.hstack(
            [expected[batch["user"]], expected[batch["movie"]], batch["inputs"]]
        )
        _, input_gradient = learner.backpropagate(
            layers, inputs, batch["rating"], layer_gradients
        )
        np.add.at(gradient, batch["user"], input_gradient[:, :3])
        np.add.at(gradient, batch["movie"], input_gradient[:, 3:6])
        active_rows = np.unique(
            [*batch["user"], *batch["movie"], *range(45, len(expected))]
        )
        first_moment[active_rows] = (
            0.9 * first_moment[active_rows] + 0.1 * gradient[active_rows]
        )
        second_moment[active_rows] = (
            0.999 * second_moment[active_rows] + 0.001 * gradient[active_rows] ** 2
        )
        step_size = 0.001 * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        expected[active_rows] -= (
            step_size
            * first_moment[active_rows]
            / (np.sqrt(second_moment[active_rows]) + 1e-8)
        )

    calls, original_adam_step = [], network._adam_step
    monkeypatch.setattr(
        network,
        "_adam_step",
        lambda *args: calls.append(1) or original_adam_step(*args),
    )
    learner.train(vectors, examples)
    np.testing.assert_allclose(vectors, expected, atol=1e-5)
    assert len(calls) == 3


def test_learning_rate_decays_on_validation_plateau(spark):
    noise = [
        (user, movie, 1 + i % 5)
        for i, (user, movie, _) in enumerate(make_synthetic_ratings(400))
    ]
    train_df = splits.split_with_validation(ratings(spark, noise)).where(
        "split != 'test'"
    )
    settings = HybridSettings(
        solver="sgd",
        n_factors=20,
        learning_rate=0.05,
        n_epochs=15,
        factor_deviation=0.1,
    )
    history = fit_hybrid(
        train_df,
        replace(settings, patience=1, rate_decay=1e-9, sharding=Sharding(min_shards=1)),
    ).history
    errors = [epoch["train_rmse"] for epoch in history]
    assert errors[9] < 0.99 * errors[5]
    assert errors[14] == pytest.approx(errors[10], rel=1e-4)


def test_default_learning_curves_fall_below_baselines(spark, data_dir):
    hybrid_history = rows_of(training.fit_hybrid_epochs(spark, data_dir))
    epochs, _, _, train_rmse, validation_rmse, baseline_rmse = zip(*hybrid_history)
    assert epochs == tuple(range(1, 51))
    assert (
        train_rmse[-1] < train_rmse[0] and min(validation_rmse) < 0.9 * baseline_rmse[0]
    )
    first_epoch, *_, last_epoch = rows_of(
        training.train_neural(spark, data_dir), "epoch", "loss", "rating_variance"
    )
    assert last_epoch[1] < min(first_epoch[1], 0.5 * last_epoch[2])


def test_train_svd_rmse_matches_exact_decomposition(spark, data_dir):
    pdf = (
        run_sql(split_by_time(RATED_ROWS), data_dir)
        .to_pandas()
        .rename(columns={"user_id": "user", "movie_id": "movie"})
    )
    train, test = (
        pdf.loc[pdf["split"] == split, ["user", "movie", "rating"]]
        for split in ("train", "test")
    )
    u, singular_values, vt = np.linalg.svd(residual_matrix(train), full_matrices=False)
    user_means, movie_means, mean = (
        *(train.groupby(key)["rating"].mean() for key in ("user", "movie")),
        train["rating"].mean(),
    )
    scores = (
        u[:, :100] * singular_values[:100] @ vt[:100]
        + np.add.outer(user_means.to_numpy(), movie_means.to_numpy())
        - mean
    )
    user_idx = user_means.index.get_indexer(test["user"])
    movie_idx = movie_means.index.get_indexer(test["movie"])
    predicted = np.where(
        (user_idx >= 0) & (movie_idx >= 0), scores[user_idx, movie_idx].clip(1, 5), mean
    )
    (actual,) = rows_of(
        training.train_svd(spark, data_dir),
        "n_train",
        "n_users",
        "n_movies",
        "global_mean",
        "rmse",
    )
    rmse = math.sqrt(np.mean((predicted - test["rating"]) ** 2))
    assert actual == pytest.approx(
        (len(train), len(user_means), len(movie_means), mean, rmse), rel=1e-9
    )
