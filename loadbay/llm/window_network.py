"""A small neural network that predicts a masked token's class and group from its context window."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from loadbay.llm.batches import expand_ranges, sizes_to_offsets

BATCH_TOKENS = 1024


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds ``reach`` symbols on each side and feeds them through one ReLU layer to a two-level softmax.

    The first level predicts the class and the second a group within it; a target is ``class * groups + group``.
    ``priors``, indexed by group and class, are fixed offsets added to the second level's logits.

    The first hidden unit is fixed at 1, so its weights act as the output bias. The parameters are stored
    as one flat float32 vector, which is easy to serialize and average.
    """

    symbols: int
    classes: int
    reach: int = 2
    embedding: int = 8
    hidden: int = 32
    groups: int = 1

    def initial(self, class_frequencies: np.ndarray) -> np.ndarray:
        """Initialize random weights, setting the output bias to predict each class's relative frequency."""
        rng = np.random.default_rng(0)
        num_parameters = self.symbols * self.embedding + self.hidden * (
            self._joined + self.classes + self.groups
        )
        parameters = np.zeros(num_parameters, np.float32)
        embeddings, hidden_weights, output_weights = self._layers(parameters)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, (2 / self._joined) ** 0.5, hidden_weights.shape
        )
        output_weights[: self.classes, 0] = np.log(class_frequencies)
        return parameters

    def laid_out(
        self, symbols: np.ndarray, text_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad each text on both sides and return the padded array and each symbol's position in it."""
        padded_offsets = sizes_to_offsets(text_lengths + self.reach) + self.reach
        positions = expand_ranges(padded_offsets[:-1], text_lengths)
        padded = np.zeros(padded_offsets[-1], np.int16)
        padded[positions] = symbols
        return padded, positions

    def contexts(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the context window around each position, masking the centre symbol by omitting it."""
        window_offsets = np.concatenate(
            [np.arange(-self.reach, 0), np.arange(1, self.reach + 1)]
        )
        return symbols[positions[:, None] + window_offsets]

    def log_probabilities(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        priors: np.ndarray | None = None,
    ) -> np.ndarray:
        log_probs = np.zeros(len(targets))
        for logits, target_indices in self._levels(
            self._forward(parameters, contexts)[-1], targets, priors
        ):
            log_probs += logits.take(target_indices)
            log_probs -= np.log(fast_exp(logits).sum(axis=0))
        return log_probs

    def gradient(
        self,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        priors: np.ndarray | None = None,
        exp: Callable = np.exp,
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood. Its accuracy depends on that of ``exp``."""
        _, hidden_weights, output_weights = self._layers(parameters)
        inputs, hidden, output_error = self._forward(parameters, contexts)
        for level, target_indices in self._levels(output_error, targets, priors):
            exp(level, out=level)
            level *= 1 / level.sum(axis=0)
            level.ravel()[target_indices] -= 1
        hidden_error = output_weights.T @ output_error
        hidden_error *= hidden > 0
        hidden_error[0] = 0
        gradient = np.empty_like(parameters)
        embeddings_grad, hidden_weights_grad, output_weights_grad = self._layers(
            gradient
        )
        # Group the inputs by embedding dimension so that each dimension's errors are contiguous.
        weights_by_dimension = hidden_weights.reshape(
            self.hidden, -1, self.embedding
        ).T.reshape(-1, self.hidden)
        symbols = contexts.T.astype(np.intp, order="C").ravel()
        for dimension, errors in enumerate(
            (weights_by_dimension @ hidden_error).reshape(self.embedding, -1)
        ):
            embeddings_grad[:, dimension] = np.bincount(symbols, errors, self.symbols)
        np.matmul(hidden_error, inputs, out=hidden_weights_grad)
        np.matmul(output_error, hidden.T, out=output_weights_grad)
        return gradient / len(targets)

    def _forward(
        self, parameters: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass. Activations and logits have tokens on axis 1, the fastest layout for numpy's reductions."""
        embeddings, hidden_weights, output_weights = self._layers(parameters)
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = hidden_weights @ inputs.T
        np.maximum(hidden, 0, out=hidden)
        hidden[0] = 1
        return inputs, hidden, output_weights @ hidden

    def _levels(
        self, logits: np.ndarray, targets: np.ndarray, priors: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each softmax level's logits, shifted in place to a maximum of 0, and the flat indices of its targets."""
        classes, groups = np.divmod(targets.astype(np.intp), self.groups)
        if priors is not None:
            logits[self.classes :] += priors.take(classes, axis=1)
        for level, labels in (
            (logits[: self.classes], classes),
            (logits[self.classes :], groups),
        ):
            level -= level.max(axis=0)
            yield level, labels * len(targets) + np.arange(len(targets))

    @property
    def _joined(self) -> int:
        return 2 * self.reach * self.embedding

    def _layers(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_offset = self.symbols * self.embedding
        output_offset = -(self.classes + self.groups) * self.hidden
        return (
            parameters[:hidden_offset].reshape(self.symbols, -1),
            parameters[hidden_offset:output_offset].reshape(self.hidden, -1),
            parameters[output_offset:].reshape(-1, self.hidden),
        )


def fast_exp(values: np.ndarray) -> np.ndarray:
    """Compute ``exp`` of non-positive values, approximating float32 to within 1e-5 by a power of a short Taylor series.

    ``np.exp`` is not vectorized on many processors.
    """
    if values.dtype != np.float32:
        return np.exp(values)
    result = values * np.float32(-1 / 6 / 32**3)
    for coefficient in (1 / 2 / 32**2, -1 / 32):
        result += coefficient
        result *= values
    result += 1
    np.reciprocal(result, out=result)
    for _ in range(5):
        np.square(result, out=result)
    return result


def rough_exp(values: np.ndarray, out: np.ndarray) -> None:
    """Approximate ``exp`` of non-positive float32 values to within 3%, several times faster (Schraudolph, 1999).

    A float's bits, read as an integer, are nearly linear in its logarithm. This is accurate enough for gradients.
    """
    np.maximum(values, -40, out=out)
    out *= np.float32(2**23 / np.log(2))
    out += np.float32((127 - 0.0437) * 2**23)
    out[:] = out.astype(np.int32).view(np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The 1e-20 terms keep the moments of unused symbols from decaying into subnormal floats, which are slow.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.001 * (gradient * gradient + 1e-20 - self._square)
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
