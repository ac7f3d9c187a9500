"""A log-bilinear language model over a fixed vocabulary, trained by noise-contrastive estimation (NCE).

The context tokens predict a vector, and a target token's score is the dot product of that vector with its embedding,
plus a bias. See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models" (2012).
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

_TOKENS_PER_STEP = 2048
# Number of tokens that share one draw of noise samples, so noise scores can be computed as matrix products.
_TOKENS_PER_DRAW = 32
_NOISE_SAMPLES = 8
_CONTEXTS_PER_MATMUL = 128
_NORMALISER_CACHE_SIZE = 1 << 20


class LogBilinear:
    """Model weights, stored as views of one flat array so that they are easy to serialize and average."""

    def __init__(
        self, unigram_probs: np.ndarray, context: int, dimensions: int, seed: int
    ):
        """Initialize close to the unigram model. `unigram_probs` must be positive and is also the noise distribution."""
        self.shares = unigram_probs
        self.context = context
        self.dimensions = dimensions
        self._shapes = [
            (len(unigram_probs), dimensions),
            (context * dimensions, dimensions),
            (len(unigram_probs), dimensions + 1),
        ]
        self._edges = np.cumsum(
            [0, *(rows * columns for rows, columns in self._shapes)]
        ).tolist()
        self.weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self._edges[-1])
            .astype(np.float32)
        )
        self.parts(self.weights)[-1][:, -1] = 0

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split `flat` into views of the context embeddings, position matrices, and output embeddings with biases."""
        return [
            flat[start:end].reshape(shape)
            for start, end, shape in zip(self._edges, self._edges[1:], self._shapes)
        ]

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's concatenated embeddings and its predicted vector, with a 1 appended for the bias."""
        embeddings, position_weights, _ = self.parts(self.weights)
        embedded = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), self.dimensions + 1), np.float32)
        predicted[:, :-1] = embedded @ position_weights
        return embedded, predicted


class SoftmaxScorer:
    """Computes exact softmax probabilities for a trained model, caching the normalisers of recent contexts."""

    def __init__(self, model: LogBilinear):
        self._model = model

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(_NORMALISER_CACHE_SIZE, -1), np.zeros(_NORMALISER_CACHE_SIZE)

    def logarithms(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target given its row of `contexts`."""
        model, (cache_keys, cache_values) = self._model, self._memory
        shape = (len(model.shares),) * model.context
        encoded = pa.array(np.ravel_multi_index(contexts.T, shape)).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        context_indices = encoded.indices.to_numpy()
        _, predicted = model.predict(np.column_stack(np.unravel_index(keys, shape)))

        slots = keys % _NORMALISER_CACHE_SIZE
        log_normalisers = cache_values[slots]
        misses = np.flatnonzero(cache_keys[slots] != keys)
        for start in range(0, len(misses), _CONTEXTS_PER_MATMUL):
            batch = misses[start : start + _CONTEXTS_PER_MATMUL]
            log_normalisers[batch] = self._log_totals(predicted[batch])
        _, to_cache = np.unique(slots[misses], return_index=True)
        cache_keys[slots[misses[to_cache]]], cache_values[slots[misses[to_cache]]] = (
            keys[misses[to_cache]],
            log_normalisers[misses[to_cache]],
        )

        output_weights = model.parts(model.weights)[-1]
        scores = np.einsum(
            "td,td->t",
            predicted.take(context_indices, axis=0),
            output_weights.take(targets, axis=0),
        )
        return scores + np.log(model.shares)[targets] - log_normalisers[context_indices]

    def _log_totals(self, predicted: np.ndarray) -> np.ndarray:
        scores = self._model.parts(self._model.weights)[-1] @ predicted.T
        max_scores = scores.max(axis=0)
        scores -= max_scores
        return max_scores + np.log(
            self._model.shares.astype(np.float32) @ np.exp(scores, out=scores)
        )


class Trainer:
    """Minimizes the NCE loss with Adagrad, updating the model's weights in place."""

    def __init__(
        self, model: LogBilinear, learning_rate: float, rng: np.random.Generator
    ):
        self._model = model
        self._rate = learning_rate
        self._random = rng
        # An unpickled array has its own dtype object, which makes `np.add.at` many times slower.
        model.weights = model.weights.astype(np.float32)
        self._squares = np.full_like(model.weights, 1.0)
        self._noise_edges = np.cumsum(model.shares)[:-1]

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the examples, using strided mini-batches that each span the whole input."""
        n_steps = -(-len(targets) // _TOKENS_PER_STEP)
        for step in range(n_steps):
            batch = np.arange(step, len(targets), n_steps)
            batch = np.resize(batch, len(batch) + -len(batch) % _TOKENS_PER_DRAW)
            draws = self._random.random(
                (len(batch) // _TOKENS_PER_DRAW, _NOISE_SAMPLES)
            )
            gradient = self.gradient(
                contexts[batch],
                targets[batch],
                np.searchsorted(self._noise_edges, draws),
            )
            self._squares += gradient**2
            self._model.weights -= self._rate * gradient / np.sqrt(self._squares)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss. Each row of `noise` is shared by an equal-sized slice of examples.

        Scores are relative to the noise distribution, so the log-odds that a token is the true target are its score
        minus the log of the number of noise samples.
        """
        model = self._model
        log_n_noise = np.float32(np.log(noise.shape[1]))
        _, position_weights, output_weights = model.parts(model.weights)
        embedded, predicted = model.predict(contexts)
        target_vectors = output_weights.take(targets, axis=0)
        noise_vectors = output_weights.take(noise, axis=0)
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        target_error = (
            _sigmoid(np.einsum("td,td->t", predicted, target_vectors) - log_n_noise)[
                :, None
            ]
            - 1
        )
        noise_error = _sigmoid(grouped @ noise_vectors.mT - log_n_noise)
        grad_predicted = (
            target_error * target_vectors
            + (noise_error @ noise_vectors).reshape(predicted.shape)
        )[:, :-1]

        gradient = np.zeros_like(model.weights)
        grad_embeddings, grad_positions, grad_outputs = model.parts(gradient)
        grad_positions += embedded.T @ grad_predicted
        _scatter_add_rows(
            grad_embeddings, contexts, grad_predicted @ position_weights.T
        )
        _scatter_add_rows(grad_outputs, targets, target_error * predicted)
        _scatter_add_rows(grad_outputs, noise, noise_error.mT @ grouped)
        return gradient


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.reshape(-1, 1) * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
