"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed into a predicted vector. A symbol's
score is the dot product of that vector with its output embedding, plus its log unigram probability. Symbols are
grouped into classes that are scored the same way, so an exact probability needs only two small softmaxes (over
classes, then within a class) instead of a full softmax over all symbols.
"""

import math
from itertools import pairwise

import numpy as np

from cohortcast.llm.ragged import Ragged

# Each group of NOISE_GROUP tokens shares NOISE_SAMPLES noise symbols, so noise scores become matrix products.
NOISE_GROUP, NOISE_SAMPLES = 32, 4
NOISE_TABLE_SIZE = 1 << 18
TOKENS_PER_MATMUL = 2048


class LogBilinear:
    """A log-bilinear model over zero-based symbol ids, given their unigram ``masses`` in descending order.

    All parameters are stacked as rows of ``weights``: output embeddings for symbols and classes, input embeddings for
    symbols and the start token, and the position matrices. Output embeddings start at zero, so an untrained model
    equals the unigram model.
    """

    def __init__(self, masses: np.ndarray, dimensions: int, context: int):
        if dimensions % 2:
            raise ValueError("the number of dimensions must be even")
        self.symbols = len(masses)
        self.context = context
        self.prior = masses / masses.sum()
        # Square-root frequency binning puts frequent symbols in small classes, making most tokens cheap to score.
        sqrt_prior = np.sqrt(self.prior)
        bins = (
            (np.cumsum(sqrt_prior) - sqrt_prior)
            / sqrt_prior.sum()
            * math.ceil(math.sqrt(self.symbols) / 2)
        )
        _, class_starts, self.class_of = np.unique(
            bins.astype(int), return_index=True, return_inverse=True
        )
        self.class_bounds, self.class_prior = np.append(
            class_starts, self.symbols
        ), np.add.reduceat(self.prior, class_starts)
        self.first_input = self.symbols + len(class_starts)
        inputs = np.random.default_rng(0).normal(0, 0.1, (self.symbols + 1, dimensions))
        position_weights = np.tile(np.eye(dimensions) / context, (context, 1))
        self.weights = np.vstack(
            [np.zeros((self.first_input, dimensions)), inputs, position_weights]
        ).astype(np.float32)
        self.position_rows = slice(-len(position_weights), None)

    def contexts(self, texts: Ragged) -> np.ndarray:
        """Return the input embedding row indices of each token's preceding symbols, most recent first."""
        rows = np.empty((len(texts.values), self.context), np.int64)
        shifted = texts.values
        for position in range(self.context):
            shifted = np.roll(shifted, 1)
            shifted[texts.offsets[:-1]] = self.symbols
            rows[:, position] = shifted + self.first_input
        return rows

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalized over all symbols."""
        classes = self.class_of[targets]
        by_class = np.argsort(classes.astype(np.uint16), kind="stable")
        by_class = np.split(
            by_class,
            np.cumsum(np.bincount(classes, minlength=len(self.class_prior)))[:-1],
        )
        class_vectors = self.weights[self.symbols : self.first_input]
        log_probs = np.empty(len(targets))
        for token_indices, (class_start, class_end) in zip(
            by_class, pairwise(self.class_bounds)
        ):
            vectors = self.weights[class_start:class_end]
            prior = self.prior[class_start:class_end]
            for start in range(0, len(token_indices), TOKENS_PER_MATMUL):
                batch = token_indices[start : start + TOKENS_PER_MATMUL]
                predicted = (
                    self._inputs(contexts.take(batch, axis=0))
                    @ self.weights[self.position_rows]
                )
                log_probs[batch] = _log_softmax(
                    predicted, class_vectors, self.class_prior, classes[batch]
                )
                log_probs[batch] += _log_softmax(
                    predicted, vectors, prior, targets[batch] - class_start
                )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood at both the symbol and class levels.

        ``noise`` has one row of symbols, sampled from the unigram distribution, per equal-sized group of tokens.
        """
        gradient = np.zeros_like(self.weights)
        position_weights = self.weights[self.position_rows]
        inputs = self._inputs(contexts)
        predicted = inputs @ position_weights
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        predicted_grad = np.zeros_like(predicted)
        class_rows = (
            self.symbols + self.class_of[targets],
            self.symbols + self.class_of[noise],
        )
        for true_rows, noise_rows in ((targets, noise), class_rows):
            true_vectors = self.weights.take(true_rows, axis=0)
            noise_vectors = self.weights.take(noise_rows, axis=0)
            true_score_grad = 1 - _nce_posterior(
                np.einsum("td,td->t", predicted, true_vectors), noise.shape[1]
            )
            true_score_grad = true_score_grad.repeat(predicted.shape[1]).reshape(
                predicted.shape
            )
            noise_score_grad = -_nce_posterior(
                noise_vectors @ grouped.swapaxes(1, 2), noise.shape[1]
            )
            predicted_grad += true_score_grad * true_vectors
            predicted_grad += (noise_score_grad.swapaxes(1, 2) @ noise_vectors).reshape(
                predicted.shape
            )
            _scatter_add(gradient, true_rows, true_score_grad * predicted)
            _scatter_add(gradient, noise_rows, noise_score_grad @ grouped)
        _scatter_add(gradient, contexts, predicted_grad @ position_weights.T)
        gradient[self.position_rows] = inputs.T @ predicted_grad / len(targets)
        return gradient

    def _inputs(self, contexts: np.ndarray) -> np.ndarray:
        return self.weights.take(contexts, axis=0).reshape(len(contexts), -1)


class Trainer:
    """Trains a model in place on minibatches, using row-wise AdaGrad."""

    def __init__(
        self,
        model: LogBilinear,
        step_tokens: int,
        learning_rate: float,
        seed: list[int],
    ):
        self.model = model
        self.learning_rate = learning_rate
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` 20x slower.
        model.weights = model.weights.astype(np.float32)
        self.step_tokens = math.ceil(step_tokens / NOISE_GROUP) * NOISE_GROUP
        self.squares = np.ones(len(model.weights), np.float32)
        self.noise_table = np.searchsorted(
            model.prior.cumsum(), (np.arange(NOISE_TABLE_SIZE) + 0.5) / NOISE_TABLE_SIZE
        )
        self.random = np.random.default_rng(seed)

    def learn(self, texts: Ragged) -> None:
        """Train on all tokens in shuffled order, repeating a few to pad the last noise group."""
        contexts = self.model.contexts(texts)
        n_tokens = len(texts.values)
        order = np.resize(
            self.random.permutation(n_tokens),
            math.ceil(n_tokens / NOISE_GROUP) * NOISE_GROUP,
        )
        for start in range(0, len(order), self.step_tokens):
            batch = order[start : start + self.step_tokens]
            noise = self.random.choice(
                self.noise_table, (len(batch) // NOISE_GROUP, NOISE_SAMPLES)
            )
            gradient = self.model.gradient(
                contexts.take(batch, axis=0), texts.values[batch], noise
            )
            self.squares += np.einsum("rd,rd->r", gradient, gradient)
            gradient *= (self.learning_rate / np.sqrt(self.squares))[:, None]
            self.model.weights += gradient


def _nce_posterior(dot_products: np.ndarray, noise_samples: int) -> np.ndarray:
    """Return the probability that a symbol is the true target rather than noise.

    The unigram term cancels because it is also the noise distribution.
    """
    return 1 / (1 + noise_samples * np.exp(np.minimum(-dot_products, 50)))


def _scatter_add(table: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Add ``vectors`` to the given ``rows`` of ``table`` in place, accumulating over duplicate indices.

    ``np.add.at`` is only fast on 1-D arrays, so this works column by column, packing two floats per complex element.
    """
    complex_dtype = np.result_type(table.dtype, np.complex64)
    rows = rows.reshape(-1)
    for column, values in zip(
        table.view(complex_dtype).T,
        vectors.reshape(len(rows), -1).view(complex_dtype).T,
    ):
        np.add.at(column, rows, values)


def _log_softmax(
    predicted: np.ndarray, vectors: np.ndarray, prior: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    scores = vectors @ predicted.T
    scores += np.log(prior, dtype=np.float32)[:, None]
    scores -= scores.max(axis=0)
    target_scores = scores[targets, np.arange(len(targets))]
    return target_scores - np.log(np.exp(scores, out=scores).sum(axis=0))
