"""Stochastic gradient descent for biased matrix factorization on a single shard of examples."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np

from matinee.kernels.arrays import scatter_add_rows

# Clipping bounds that keep training stable: one for predictions during training, one for individual updates.
TRAINING_RANGE = (0.5, 5.5)
MAX_UPDATE = 5.0

_BATCH_SIZE = 256


@dataclass(frozen=True)
class FactorLearner:
    """SGD learner for vectors laid out as ``[bias, *factors]``. An example's only input is its prediction offset."""

    n_factors: int
    learning_rate: float
    regularization: float
    factor_deviation: float
    bias_deviation: float
    rating_range: tuple[float, float]

    n_inputs = 1
    n_shared = 0

    @property
    def width(self) -> int:
        return 1 + self.n_factors

    def initialise(self, noise: np.ndarray) -> np.ndarray:
        return noise * np.array(
            [self.bias_deviation] + [self.factor_deviation] * self.n_factors
        )

    @staticmethod
    def _unclipped(
        user_vectors: np.ndarray, movie_vectors: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        dot_products = np.einsum("ij,ij->i", user_vectors[:, 1:], movie_vectors[:, 1:])
        return (
            examples["inputs"][:, 0]
            + user_vectors[:, 0]
            + movie_vectors[:, 0]
            + dot_products
        )

    def predict(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        return self._unclipped(
            vectors[examples["user"]], vectors[examples["movie"]], examples
        ).clip(*self.rating_range)

    def effort(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Return each vector's total bias and factor curvature, scaled by the learning rate.

        Each example contributes 1 for the bias, and the squared norm of the other side's factors for the factors.
        """
        indices, other_indices = (
            np.concatenate([examples[side], examples[other]])
            for side, other in permutations(("user", "movie"))
        )
        squared_norms = np.einsum("ij,ij->i", vectors[:, 1:], vectors[:, 1:])
        curvatures = [
            np.bincount(indices, weights, len(vectors))
            for weights in (None, squared_norms[other_indices])
        ]
        return self.learning_rate * np.column_stack(curvatures)

    def train(self, vectors: np.ndarray, examples: np.ndarray) -> float:
        """Run one pass of mini-batch SGD, updating ``vectors`` in place, and return the sum of squared errors.

        Each example contributes its own update, but all updates in a batch are computed from the same vectors. A
        vector that occurs c times in a batch would overshoot, because each sequential step would have reduced the
        error for the next. Its learning rate is scaled down so that the c updates match c sequential steps.
        """
        occurrences = np.arange(1, _BATCH_SIZE + 1)
        rates_by_count = (
            (1 - (1 - self.learning_rate) ** occurrences) / occurrences
        ).astype(np.float32)
        squared_error = 0.0
        for start in range(0, len(examples), _BATCH_SIZE):
            batch = examples[start : start + _BATCH_SIZE]
            rows = np.concatenate([batch["user"], batch["movie"]])
            batch_vectors = vectors.take(rows, axis=0).reshape(2, len(batch), -1)
            errors = batch["rating"] - self._unclipped(*batch_vectors, batch).clip(
                *TRAINING_RANGE
            )
            squared_error += float(errors @ errors)

            _, first_indices, inverse_indices, counts = np.unique(
                rows, return_index=True, return_inverse=True, return_counts=True
            )
            batch_rates = rates_by_count[counts[inverse_indices] - 1].reshape(2, -1, 1)
            updates = batch_vectors[::-1] * errors[:, None]
            updates[:, :, 0] = errors
            updates -= self.regularization * batch_vectors
            updates *= batch_rates
            batch_vectors += updates.clip(-MAX_UPDATE, MAX_UPDATE, out=updates)
            # Assignment is much faster than scatter-add, which is only needed for a vector's repeat occurrences.
            vectors[rows[first_indices]] = batch_vectors.reshape(len(rows), -1)[
                first_indices
            ]
            duplicate_indices = np.delete(np.arange(len(rows)), first_indices)
            scatter_add_rows(
                vectors,
                rows[duplicate_indices],
                updates.reshape(len(rows), -1)[duplicate_indices],
            )
        return squared_error
