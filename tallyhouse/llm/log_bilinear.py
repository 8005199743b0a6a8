"""A log-bilinear trigram model over integer unit ids, following Mnih and Teh (2012).

The embeddings of the two preceding units are each multiplied by a position-specific matrix and
summed to predict the embedding of the next unit. A unit's logit is the dot product of its embedding
with that prediction, plus its bias and its log-frequency.
"""

import numpy as np

DIMENSIONS = 16

# Each group of examples shares a few noise samples, so scoring them takes one small matrix product.
_GROUP, _NOISE_DRAWS = 32, 8
_BATCH_SIZE = 64 * _GROUP
_LEARNING_RATE, _WEIGHT_DECAY = 0.15, 0.02
_ADAGRAD_INITIAL_ACCUMULATOR = 10.0


def init_parameters(num_units: int, seed: int) -> np.ndarray:
    """Initialize small random embeddings and zero biases, so the model starts near the unigram distribution."""
    parameters = np.zeros(
        num_units * (2 * DIMENSIONS + 1) + 2 * DIMENSIONS**2, np.float32
    )
    input_embeddings, position_weights, output_embeddings, _ = _unpack_parameters(
        parameters, num_units
    )
    random = np.random.default_rng(seed)
    input_embeddings[:], output_embeddings[:] = random.normal(
        0, 0.05, (2, num_units, DIMENSIONS)
    )
    position_weights[:] = np.vstack([np.eye(DIMENSIONS), np.eye(DIMENSIONS) / 2])
    return parameters


def _unpack_parameters(
    parameters: np.ndarray, num_units: int
) -> tuple[np.ndarray, ...]:
    """Return views of the input embeddings, the two stacked position matrices, the output embeddings and the biases."""
    vectors = parameters[:-num_units].reshape(-1, DIMENSIONS)
    return (
        vectors[:num_units],
        vectors[num_units:-num_units],
        vectors[-num_units:],
        parameters[-num_units:],
    )


class Trainer:
    """Noise-contrastive estimation (NCE) with Adagrad: learns to distinguish true targets from unigram noise."""

    def __init__(
        self,
        parameters: np.ndarray,
        frequencies: np.ndarray,
        random: np.random.Generator,
    ):
        self.parameters = parameters.copy()
        self._squared_gradients = np.full_like(parameters, _ADAGRAD_INITIAL_ACCUMULATOR)
        self._units = len(frequencies)
        self._noise = random.choice(self._units, 2**18, p=frequencies)
        self._random = random

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Run one pass over the examples in random order. The last group is padded with repeated examples."""
        order = np.resize(
            self._random.permutation(len(targets)), -(-len(targets) // _GROUP) * _GROUP
        )
        for start in range(0, len(order), _BATCH_SIZE):
            batch = order[start : start + _BATCH_SIZE]
            gradient = self._gradient(contexts.take(batch, axis=0), targets[batch])
            self._squared_gradients += gradient * gradient
            self.parameters -= (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )

    def _gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the NCE gradient. Noise is sampled by frequency, so the log-frequency cancels in the log-odds."""
        input_embeddings, position_weights, output_embeddings, biases = (
            _unpack_parameters(self.parameters, self._units)
        )
        noise = self._random.choice(self._noise, (len(targets) // _GROUP, _NOISE_DRAWS))
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            len(targets), -1
        )
        predicted = context_vectors @ position_weights
        grouped = predicted.reshape(-1, _GROUP, DIMENSIONS)
        target_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings.take(noise, axis=0)

        target_errors = (
            _nce_posterior(
                np.einsum("ij,ij->i", predicted, target_vectors) + biases[targets]
            )
            - 1
        )
        noise_errors = _nce_posterior(
            grouped @ noise_vectors.mT + biases[noise][:, None]
        )
        prediction_grad = target_errors[:, None] * target_vectors + (
            noise_errors @ noise_vectors
        ).reshape(predicted.shape)

        gradient = _WEIGHT_DECAY * self.parameters
        input_grad, position_grad, output_grad, bias_grad = _unpack_parameters(
            gradient, self._units
        )
        position_grad += context_vectors.T @ prediction_grad
        _scatter_add_rows(input_grad, contexts, prediction_grad @ position_weights.T)
        _scatter_add_rows(output_grad, targets, target_errors[:, None] * predicted)
        _scatter_add_rows(output_grad, noise, noise_errors.mT @ grouped)
        np.add.at(bias_grad, targets, target_errors)
        np.add.at(bias_grad, noise.ravel(), noise_errors.sum(axis=1).ravel())
        return gradient


def _nce_posterior(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + _NOISE_DRAWS * np.exp(np.minimum(-logits, 50)))


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices.reshape(-1, 1) * DIMENSIONS + np.arange(DIMENSIONS)
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())


class Scorer:
    """Computes exactly normalized log-probabilities.

    The exponential of a logit is a product of one factor for each of the two context units, so a
    single matrix product gives the softmax denominators of all contexts.
    """

    def __init__(self, parameters: np.ndarray, frequencies: np.ndarray):
        input_embeddings, position_weights, output_embeddings, biases = (
            _unpack_parameters(parameters, len(frequencies))
        )
        self._near = input_embeddings @ position_weights[
            :DIMENSIONS
        ] @ output_embeddings.T + (biases + np.log(frequencies, dtype=np.float32))
        self._far = (
            input_embeddings @ position_weights[DIMENSIONS:] @ output_embeddings.T
        )
        for logits in (self._near, self._far):
            logits -= logits.max(axis=1, keepdims=True)
        self._log_denominators = np.log(np.exp(self._near) @ np.exp(self._far).T)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log-probability given its two context units, ordered most recent first."""
        lag1, lag2 = contexts.T
        return (
            self._near[lag1, targets]
            + self._far[lag2, targets]
            - self._log_denominators[lag1, lag2]
        )
