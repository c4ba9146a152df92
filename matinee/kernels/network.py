"""Forward and backward passes of the neural recommender over the examples of one shard or batch."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import matrix, as_numpy, list_parent_indices

# Adam's decay rates for the two moments, and its guard against division by zero (Kingma and Ba, 2015).
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-8
# Adam's step size does not depend on curvature, so replica merging uses fixed multiples of the learning rate: one per
# occurrence of an embedding, and one per optimiser step for the dense layers.
_EFFORT_PER_VISIT, _EFFORT_PER_STEP = 10, 100
_INPUTS_PER_STEP = 1 << 22
_INPUTS_PER_CHUNK = 1 << 16
_CACHE_LINE_BYTES = 64

Layers = list[tuple[np.ndarray, np.ndarray]]


def _adam_step(
    gradient: np.ndarray, first: np.ndarray, second: np.ndarray, rate: float
) -> np.ndarray:
    """Update both moments (stored as decayed sums) in place and overwrite ``gradient`` with the step to subtract."""
    # The tiny offset keeps inactive moments from decaying into subnormal numbers, which are very slow.
    gradient += 1e-15
    first *= _FIRST_DECAY
    first += gradient
    second *= _SECOND_DECAY
    second += np.square(gradient, out=gradient)
    step = np.sqrt(second, out=gradient)
    step += _EPSILON / math.sqrt(1 - _SECOND_DECAY)
    np.divide(first, step, out=step)
    step *= rate * (1 - _FIRST_DECAY) / math.sqrt(1 - _SECOND_DECAY)
    return step


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate cache-line-aligned zeros. NumPy does not guarantee this, and SIMD access across two lines is slow."""
    n_bytes = 4 * math.prod(shape)
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + n_bytes].view(np.float32).reshape(shape)


@dataclass(frozen=True)
class NetworkLearner:
    """A ReLU network that predicts an unclipped rating from a user embedding, a movie embedding and metadata.

    The network takes a multi-hot encoding of ``n_genres`` genres, but each example stores only its genre indices, in
    the first ``n_genre_slots`` of its inputs. Unused slots are padded with -1.
    """

    width: int
    n_inputs: int
    hidden: tuple[int, ...]
    learning_rate: float
    batch_size: int
    initial_output: float
    n_genres: int = 0
    n_genre_slots: int = 0

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        sizes = [
            2 * self.width + self.n_genres + self.n_inputs - self.n_genre_slots,
            *self.hidden,
            1,
        ]
        return list(zip(sizes, sizes[1:]))

    @property
    def n_shared(self) -> int:
        return math.ceil(
            sum((fan_in + 1) * fan_out for fan_in, fan_out in self._shapes) / self.width
        )

    def layers(self, shared: np.ndarray) -> Layers:
        """Return each layer's weights and biases as views of the shared vectors."""
        blocks = np.split(
            shared.reshape(-1),
            np.cumsum([(fan_in + 1) * fan_out for fan_in, fan_out in self._shapes]),
        )
        stacked = [
            block.reshape(-1, fan_out)
            for block, (_, fan_out) in zip(blocks, self._shapes)
        ]
        return [(block[:-1], block[-1]) for block in stacked]

    def initialise(self, noise: np.ndarray) -> np.ndarray:
        """Initialise small embeddings, He-scaled weights, and an output bias near the mean rating."""
        noise[: -self.n_shared] /= self.width
        layers = self.layers(noise[-self.n_shared :])
        for weights, biases in layers:
            weights *= math.sqrt(2 / len(weights))
            biases[:] = 0
        layers[-1][1][:] = self.initial_output
        return noise

    @staticmethod
    def activations(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
        values = [inputs]
        for weights, biases in layers[:-1]:
            values.append(np.maximum(values[-1] @ weights + biases, 0))
        weights, biases = layers[-1]
        return [*values, values[-1] @ weights + biases]

    def _metadata(self, examples: np.ndarray) -> np.ndarray:
        genre_indices, scaled_features = np.split(
            examples["inputs"], [self.n_genre_slots], axis=1
        )
        genre_flags = np.zeros((len(examples), self.n_genres + 1), np.float32)
        genre_flags[
            np.arange(len(examples))[:, None], genre_indices.astype(np.intp)
        ] = 1
        return np.concatenate([genre_flags[:, :-1], scaled_features], axis=1)

    def _inputs(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                vectors[examples["user"]],
                vectors[examples["movie"]],
                self._metadata(examples),
            ],
            axis=1,
        )

    def predict(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        return self.activations(
            self.layers(vectors[-self.n_shared :]), self._inputs(vectors, examples)
        )[-1][:, 0]

    def backpropagate(
        self, layers: Layers, inputs: np.ndarray, ratings: np.ndarray, gradients: Layers
    ) -> tuple[float, np.ndarray]:
        """Write the layers' MSE gradients to ``gradients``; return the sum of squared errors and the input gradient."""
        *layer_inputs, output = self.activations(layers, inputs)
        errors = output[:, 0] - ratings
        grad = errors[:, None] * (2 / len(errors))
        for depth in reversed(range(len(layers))):
            np.matmul(layer_inputs[depth].T, grad, out=gradients[depth][0])
            grad.sum(axis=0, out=gradients[depth][1])
            grad = grad @ layers[depth][0].T
            if depth:
                grad *= layer_inputs[depth] > 0
        return float(errors @ errors), grad

    def effort(self, vectors: np.ndarray, examples: np.ndarray) -> np.ndarray:
        counts = sum(
            np.bincount(examples[field], minlength=len(vectors))
            for field in ("user", "movie")
        )
        multipliers = _EFFORT_PER_VISIT * counts
        multipliers[-self.n_shared :] = _EFFORT_PER_STEP * len(
            self._batch_starts(examples)
        )
        return np.outer(multipliers, [self.learning_rate] * 2)

    def _batch_starts(self, examples: np.ndarray) -> range:
        return range(0, len(examples), self.batch_size)

    def _batches(
        self, examples: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's embedding row indices, metadata and ratings, preparing many batches at a time."""
        size = self.batch_size * max(
            1,
            _INPUTS_PER_CHUNK
            // (self.batch_size * (self.n_genres + self.n_inputs + 1)),
        )
        for chunk in (
            examples[start : start + size] for start in range(0, len(examples), size)
        ):
            rows = np.column_stack([chunk["user"], chunk["movie"]]).astype(np.intp)
            metadata = self._metadata(chunk)
            ratings = chunk["rating"].copy()
            for start in self._batch_starts(chunk):
                batch = slice(start, start + self.batch_size)
                yield rows[batch].ravel(), metadata[batch], ratings[batch]

    def train(self, vectors: np.ndarray, examples: np.ndarray) -> float:
        """Run one epoch of Adam with zero-initialised moments, updating only the embeddings that each batch uses.

        Those embeddings and their moments are copied into a buffer after the layer weights, so one update covers both.
        """
        n_shared, width = self.n_shared, self.width
        state = _aligned_zeros(len(vectors), 3, width)
        state[:, 0] = vectors
        buffer = _aligned_zeros(
            4, n_shared + 2 * min(self.batch_size, len(examples)), width
        )
        params, first_moment, second_moment, gradient = buffer
        params[:n_shared] = vectors[-n_shared:]
        layers = self.layers(params[:n_shared])
        gradients = self.layers(gradient[:n_shared])
        padding = gradient[:n_shared].reshape(-1)[
            sum(weights.size + biases.size for weights, biases in layers) :
        ]
        squared_error = 0.0
        for step, (rows, metadata, ratings) in enumerate(self._batches(examples), 1):
            end = n_shared + len(rows)
            batch_state = buffer[:3, n_shared:end].swapaxes(0, 1)
            batch_state[:] = state.take(rows, axis=0)
            inputs = np.concatenate(
                [params[n_shared:end].reshape(-1, 2 * width), metadata], axis=1
            )
            batch_error, input_grad = self.backpropagate(
                layers, inputs, ratings, gradients
            )
            squared_error += batch_error
            # Every occurrence of a duplicate row gets the summed gradient, so all of them write back the same value.
            same_row_mask = (rows[:, None] == rows).astype(np.float32)
            np.matmul(
                same_row_mask,
                input_grad[:, : 2 * width].reshape(-1, width),
                out=gradient[n_shared:end],
            )
            padding[:] = 0
            rate = (
                self.learning_rate
                * math.sqrt(1 - _SECOND_DECAY**step)
                / (1 - _FIRST_DECAY**step)
            )
            params[:end] -= _adam_step(
                gradient[:end], first_moment[:end], second_moment[:end], rate
            )
            state[rows] = batch_state
        vectors[:-n_shared], vectors[-n_shared:] = (
            state[:-n_shared, 0],
            params[:n_shared],
        )
        return squared_error


def score_batches(
    learner: NetworkLearner, shared: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``embeddings``, ``genre_indices`` and ``scaled`` with ``predicted``; null embeddings predict null."""
    # Computing in double precision and rounding once keeps a row's result independent of the batch that it is in.
    layers = learner.layers(shared.astype(np.float64))
    size = max(1, _INPUTS_PER_STEP // len(layers[0][0]))
    for chunk in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        has_embeddings = as_numpy(chunk["embeddings"].is_valid())
        predicted = np.zeros(len(chunk), np.float32)
        if len(rows := chunk.filter(has_embeddings)):
            genre_flags = np.zeros((len(rows), learner.n_genres))
            genre_flags[
                list_parent_indices(rows["genre_indices"]),
                as_numpy(rows["genre_indices"].flatten()),
            ] = 1
            inputs = np.hstack(
                [matrix(rows["embeddings"]), genre_flags, matrix(rows["scaled"])]
            )
            predicted[has_embeddings] = learner.activations(layers, inputs)[-1][:, 0]
        passthrough = chunk.drop_columns(["embeddings", "genre_indices", "scaled"])
        yield passthrough.append_column(
            "predicted", pa.array(predicted, pa.float64(), mask=~has_embeddings)
        )
