"""Train the hybrid recommender by fitting biases and latent factors on top of a fixed content score."""

from __future__ import annotations

import math
import time
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, isnotnull, var_pop, when

from matinee.functions.ratings import MAX_STARS, MIN_STARS
from matinee.kernels.factors import FactorLearner
from matinee.models.alternating import AlsSettings, prepare_replicas, solve
from matinee.models.recommenders import (
    CONTENT_WEIGHT,
    ContentFeatures,
    HybridModel,
    ModelCard,
)
from matinee.models.sharded import ShardedTrainer, Sharding, build_examples
from matinee.operators.features import filter_by_entity_type, popular_movies
from matinee.operators.interactions import PAIR_KEYS
from matinee.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    salted_lookup_join,
)
from matinee.operators.profiles import with_content_score
from matinee.operators.splits import flag_known_rows
from matinee.runtime.concurrency import run_concurrently
from matinee.runtime.scratch import materialize

HISTORY_SCHEMA = (
    "epoch int, n_fit bigint, n_validation bigint, train_rmse double, validation_rmse double, "
    "baseline_rmse double, seconds double"
)
SOLVERS = ("als", "sgd")

_EPOCHS_PER_CHECK = 5


@dataclass(frozen=True)
class HybridSettings:
    """Hyperparameters of the hybrid model. ``regularization`` is the L2 weight per rating.

    The 'als' ``solver`` (alternating least squares) is configured by ``alternation``. It is faster and more accurate.

    The 'sgd' solver (stochastic gradient descent) produces a learning curve and uses the fields from ``learning_rate``
    onward. After each epoch, the shards' vectors are merged and the validation error is computed. The error is checked
    every five epochs; after ``patience`` checks without improvement, the learning rate is multiplied by ``rate_decay``.
    """

    n_factors: int = 100
    regularization: float = 0.005
    content_weight: float = CONTENT_WEIGHT
    seed: int = 42
    solver: str = "als"
    alternation: AlsSettings = AlsSettings()
    learning_rate: float = 0.015
    n_epochs: int = 50
    factor_deviation: float = 0.2
    bias_deviation: float = 0.01
    patience: int = 10
    rate_decay: float = 0.95
    sharding: Sharding = Sharding()


class HybridFit(NamedTuple):
    """Training result. ``history`` has one ``HISTORY_SCHEMA`` record per SGD epoch, or one for the final ALS round."""

    model: HybridModel
    history: list[dict[str, Any]]

    def diagnostics(self) -> dict[str, Any]:
        errors = [
            epoch["validation_rmse"]
            for epoch in self.history
            if epoch["validation_rmse"] is not None
        ]
        return {
            "best_validation_rmse": min(errors, default=None),
            "epochs": self.history,
        }


def _rmse_from_mse(mse: float | None) -> float | None:
    return None if mse is None else math.sqrt(mse)


def _run_sgd_epochs(trainer: ShardedTrainer, settings: HybridSettings) -> None:
    best_mse, n_bad_checks = math.inf, 0
    for start_epoch in range(0, settings.n_epochs, _EPOCHS_PER_CHECK):
        trainer.run(min(_EPOCHS_PER_CHECK, settings.n_epochs - start_epoch))
        errors = [
            epoch.validation_mse
            for epoch in trainer.history.values()
            if epoch.validation_mse is not None
        ]
        if errors:
            best_mse, n_bad_checks = (
                (errors[-1], 0)
                if errors[-1] < best_mse
                else (best_mse, n_bad_checks + 1)
            )
        if n_bad_checks >= settings.patience:
            decayed_rate = trainer.learner.learning_rate * settings.rate_decay
            trainer.learner, n_bad_checks = (
                replace(trainer.learner, learning_rate=decayed_rate),
                0,
            )


def _fit_with_sgd(
    examples: DataFrame, global_mean: float, settings: HybridSettings
) -> tuple[DataFrame, list[dict[str, Any]]]:
    """Train with SGD and return the user and movie parameters along with the per-epoch history."""
    learner = FactorLearner(
        settings.n_factors,
        settings.learning_rate,
        settings.regularization,
        settings.factor_deviation,
        settings.bias_deviation,
        (MIN_STARS, MAX_STARS),
    )
    baseline = examples.filter(~col("fits")).agg(
        avg((col("rating") - global_mean) ** 2)
    )
    with closing(
        ShardedTrainer(examples, learner, settings.sharding, settings.seed)
    ) as trainer:
        _run_sgd_epochs(trainer, settings)
        vectors, (baseline_mse,), _ = run_concurrently(
            examples.sparkSession, trainer.vectors, baseline.first, trainer.validate
        )
    parameters = vectors.selectExpr(
        "entity_type",
        "entity_id",
        "vector[0] AS bias",
        f"slice(vector, 2, {settings.n_factors}) AS factors",
    )
    return parameters, [
        {
            "epoch": epoch,
            "n_fit": trainer.n_fit,
            "n_validation": trainer.n_validation,
            "train_rmse": _rmse_from_mse(metrics.fit_mse),
            "validation_rmse": _rmse_from_mse(metrics.validation_mse),
            "baseline_rmse": _rmse_from_mse(baseline_mse),
            "seconds": metrics.seconds,
        }
        for epoch, metrics in trainer.history.items()
    ]


def validate_pairs(model: HybridModel, ratings: DataFrame) -> DataFrame:
    """Evaluate the model on each rated user-movie pair.

    Returns ``n_ratings``, ``known``, ``predicted`` and the summed squared errors of the model and of the global-mean
    baseline.
    """
    moments = (
        count("*").alias("n_ratings"),
        avg("rating").alias("mean"),
        var_pop("rating").alias("variance"),
    )
    pairs = ratings.filter(isnotnull("rating")).groupBy(*PAIR_KEYS).agg(*moments)
    predictions = {
        "squared_error": col("predicted"),
        "baseline_squared_error": model.card.global_mean,
    }
    mse_cols = {
        name: col("variance") + (col("mean") - prediction) ** 2
        for name, prediction in predictions.items()
    }
    sse_cols = {name: col("n_ratings") * mse for name, mse in mse_cols.items()}
    return (
        model.for_many_pairs()
        .predict(pairs)
        .withColumns(sse_cols)
        .drop("mean", "variance")
    )


def compute_validation_errors(pair_errors: DataFrame) -> dict[str, Any]:
    """Return the rating count, model RMSE and baseline RMSE over the known pairs."""
    # Mask instead of filtering: Spark would push a ``known`` filter below the prediction and compute every score twice.
    metric_cols = ("n_ratings", "squared_error", "baseline_squared_error")
    errors = pair_errors.select(
        *(when(col("known"), col(name)).alias(name) for name in metric_cols)
    ).selectExpr(
        "zeroifnull(sum(n_ratings)) AS n_validation",
        "sqrt(sum(squared_error) / sum(n_ratings)) AS validation_rmse",
        "sqrt(sum(baseline_squared_error) / sum(n_ratings)) AS baseline_rmse",
    )
    return errors.first().asDict()


def fit_hybrid(
    ratings: DataFrame, settings: HybridSettings = HybridSettings()
) -> HybridFit:
    """Train a hybrid model on rated rows whose ``split`` is 'fit' or 'validation'.

    User profiles and movie features are built from both splits. Biases and factors are fitted on the 'fit' rows only,
    and only those rows count as seen. Each row's content score is computed once.
    """
    if settings.solver not in SOLVERS:
        raise ValueError(
            f"Unknown solver {settings.solver!r}; expected one of {SOLVERS}"
        )
    is_fit = col("split") == "fit"
    fit_df = ratings.filter(is_fit)
    validation_df = ratings.filter(~is_fit)
    use_als = settings.solver == "als"
    content, (global_mean,), hot_users, replicas = run_concurrently(
        ratings.sparkSession,
        ContentFeatures.of(ratings, seen=fit_df).stored,
        fit_df.agg(avg("rating")).first,
        lambda: find_hot_keys(ratings, "user_id"),
        lambda: use_als
        and prepare_replicas(
            fit_df, settings.n_factors, settings.alternation, settings.seed
        ),
    )
    if global_mean is None:
        raise ValueError("There are no rated rows to train on")

    def to_examples(scored: DataFrame, *passthrough_cols: str) -> DataFrame:
        offset = global_mean + settings.content_weight * col("content_score")
        return build_examples(scored, array(offset), is_fit, *passthrough_cols)

    def build_model(parameters: DataFrame, *solver_hyperparams: str) -> HybridModel:
        hyperparam_names = (
            "n_factors",
            "regularization",
            "content_weight",
            *solver_hyperparams,
        )
        return HybridModel(
            card=ModelCard(
                "hybrid",
                global_mean,
                {name: getattr(settings, name) for name in hyperparam_names},
            ),
            users=filter_by_entity_type(parameters, "user"),
            movies=filter_by_entity_type(parameters, "movie"),
            popular=popular_movies(ratings).select("rank", "movie_id", "score"),
            content=content,
            content_weight=settings.content_weight,
        )

    if not use_als:
        known_validation_df = (
            flag_known_rows(validation_df, fit_df, hot_users)
            .filter("known")
            .drop("known")
        )
        examples = materialize(
            to_examples(
                content.score(fit_df.unionByName(known_validation_df), hot_users)
            )
        )
        parameters, history = _fit_with_sgd(examples, global_mean, settings)
        return HybridFit(build_model(parameters, "learning_rate"), history)

    start_time, (users, movies) = time.monotonic(), content.attach(
        replicas.of("user"), replicas.of("movie")
    )
    movies = broadcast_if_small(materialize(movies))
    scored = with_content_score(
        salted_lookup_join(
            salted_lookup_join(fit_df, users, "user_id", hot=hot_users),
            movies,
            "movie_id",
        )
    )
    targets = to_examples(scored, "user_replicas", "movie_replicas").withColumn(
        "target", expr("rating - inputs[0]")
    )
    parameters, n_fit, train_mse = solve(
        targets,
        replicas,
        settings.n_factors,
        settings.regularization,
        settings.alternation,
    )
    model = build_model(parameters)
    seconds = time.monotonic() - start_time
    train_metrics = {
        "epoch": settings.alternation.n_rounds,
        "n_fit": n_fit,
        "train_rmse": _rmse_from_mse(train_mse),
        "seconds": seconds,
    }
    return HybridFit(
        model,
        [
            train_metrics
            | compute_validation_errors(validate_pairs(model, validation_df))
        ],
    )
