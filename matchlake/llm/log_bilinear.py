"""A log-bilinear model (Mnih and Hinton, 2007) that predicts a symbol from the previous two.

The context embeddings are multiplied by per-position matrices and summed into a predicted vector.
A symbol's score is the dot product of that vector and its output embedding. Training uses
noise-contrastive estimation (NCE; Mnih and Teh, 2012), which distinguishes true symbols from noise
sampled by frequency, so only scoring has to normalise over the vocabulary.
"""

from dataclasses import dataclass

import numpy as np

# End-of-text symbol, also used to pad the context at the start of a text.
END = 0
CONTEXT_SIZE = 2

# Examples in the same group share their noise samples.
_GROUP_SIZE = 32
_NOISE_SAMPLES = 16
_VECTOR_LEARNING_RATE = 0.25
_MATRIX_LEARNING_RATE = 0.01
_ROW_BATCH_SIZE = 512
_SYMBOL_BATCH_SIZE = 8192


@dataclass(frozen=True)
class LogBilinear:
    """A trainable model whose ``state`` stacks the weights and their summed squared gradients.

    The weight rows are the input embeddings, the output embeddings, and one matrix per position.
    The last coordinate of a predicted vector is 1, so that of an output embedding acts as its bias.
    ``frequencies`` is both the noise distribution and the baseline that scores are relative to.
    """

    frequencies: np.ndarray
    state: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, dimensions: int) -> "LogBilinear":
        """Initialise a model that predicts ``frequencies`` regardless of context."""
        shape = (2, 2 * len(frequencies) + CONTEXT_SIZE * dimensions, dimensions)
        model = cls(frequencies, np.zeros(shape, np.float32))
        inputs, _, matrices = model.parts(model.state[0])
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        matrices[:] = np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1)) / CONTEXT_SIZE
        model.state[1] = 1
        return model

    def parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, output embeddings and stacked position matrices."""
        return np.split(weights, [len(self.frequencies), 2 * len(self.frequencies)])

    def learn(
        self, symbols: np.ndarray, batch_size: int, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch in place over a concatenation of complete texts."""
        contexts = _contexts(symbols)
        order = np.resize(
            rng.permutation(len(symbols)), -(-len(symbols) // _GROUP_SIZE) * _GROUP_SIZE
        )
        order = order.reshape(-1, _GROUP_SIZE)
        noise = rng.choice(
            len(self.frequencies), (len(order), _NOISE_SAMPLES), p=self.frequencies
        )
        weights, squared_grad_sums = self.state
        learning_rates = np.full_like(weights, _VECTOR_LEARNING_RATE)
        self.parts(learning_rates)[2][:] = _MATRIX_LEARNING_RATE
        for start in range(0, len(order), batch_size // _GROUP_SIZE):
            groups = slice(start, start + batch_size // _GROUP_SIZE)
            indices = order[groups].ravel()
            gradient = self.gradient(contexts[indices], symbols[indices], noise[groups])
            squared_grad_sums += gradient * gradient
            weights += learning_rates * gradient / np.sqrt(squared_grad_sums)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for ``targets``, given a ``noise`` row per group."""
        inputs, outputs, matrices = self.parts(self.state[0])
        context_vectors = inputs.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_vectors @ matrices
        predicted[:, -1] = 1
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        target_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)

        def data_probability(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh((scores - float(np.log(noise.shape[1]))) / 2)

        grad_pos = (
            1
            - data_probability(np.einsum("ij,ij->i", predicted, target_vectors))[
                :, None
            ]
        )
        grad_neg = -data_probability(grouped @ noise_vectors.transpose(0, 2, 1))
        grad_predicted = grad_pos * target_vectors + (grad_neg @ noise_vectors).reshape(
            predicted.shape
        )
        grad_predicted[:, -1] = 0

        gradient = np.zeros_like(self.state[0])
        grad_inputs, grad_outputs, grad_matrices = self.parts(gradient)
        grad_matrices[:] = context_vectors.T @ grad_predicted
        _add_rows(grad_inputs, contexts, grad_predicted @ matrices.T)
        _add_rows(grad_outputs, targets, grad_pos * predicted)
        _add_rows(grad_outputs, noise, grad_neg.transpose(0, 2, 1) @ grouped)
        return gradient

    def predictor(self) -> "Predictor":
        """Build a predictor from the current weights, precomputing every context's normaliser.

        A score is a sum of one term per position, so its exponential factorises. Summing over the
        vocabulary for all contexts therefore reduces to a matrix multiplication.
        """
        inputs, outputs, matrices = self.parts(self.state[0])
        from_last, from_earlier = (
            inputs @ matrix[:, :-1] for matrix in np.split(matrices, CONTEXT_SIZE)
        )
        vectors = outputs[:, :-1].copy()
        biases = outputs[:, -1] + np.log(self.frequencies)
        exp_earlier = np.exp(vectors @ from_earlier.T + biases[:, None])
        normalisers = [
            np.log(np.exp(batch @ vectors.T, dtype=float) @ exp_earlier).astype(
                np.float32
            )
            for batch in np.split(
                from_last, range(_ROW_BATCH_SIZE, len(biases), _ROW_BATCH_SIZE)
            )
        ]
        return Predictor(
            from_last, from_earlier, vectors, biases, np.concatenate(normalisers)
        )


@dataclass(frozen=True)
class Predictor:
    """Projected embeddings for both context positions, and the log normaliser of each context."""

    from_last: np.ndarray
    from_earlier: np.ndarray
    vectors: np.ndarray
    biases: np.ndarray
    normalisers: np.ndarray

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability in a concatenation of complete texts."""
        last, earlier = _contexts(symbols).T
        log_probs = self.biases[symbols] - self.normalisers[last, earlier]
        for start in range(0, len(symbols), _SYMBOL_BATCH_SIZE):
            batch = slice(start, start + _SYMBOL_BATCH_SIZE)
            predicted = self.from_last.take(last[batch], 0) + self.from_earlier.take(
                earlier[batch], 0
            )
            log_probs[batch] += np.einsum(
                "ij,ij->i", predicted, self.vectors.take(symbols[batch], 0)
            )
        return log_probs


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """Return each symbol's two predecessors, nearest first, without crossing text boundaries."""
    padded = np.concatenate([[END, END], symbols])
    last = padded[1:-1]
    return np.stack([last, np.where(last == END, END, padded[:-2])], axis=1)


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    width = table.shape[1]
    flat_indices = rows.astype(np.intp).reshape(-1, 1) * width + np.arange(width)
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )
