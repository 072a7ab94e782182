"""A NumPy convolutional neural network that classifies fixed-length byte windows.

The layers are a byte embedding, 1D convolutions with several kernel sizes, global max pooling,
ReLU and a softmax output layer.
"""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Token id used to pad a window past the end of its text.
PADDING_ID = 256
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


class ByteCnn:
    """Byte-level CNN with ``filters`` filters per kernel size.

    All kernels are stored at the largest size, with the unused weights masked.
    """

    def __init__(
        self,
        n_classes: int,
        kernel_sizes: Sequence[int],
        filters: int,
        depth: int,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        self._span = max(kernel_sizes)
        self._mask = np.arange(self._span)[:, None, None] < np.repeat(
            kernel_sizes, filters
        )
        n_features = len(kernel_sizes) * filters
        initial_weights = {
            "embedding": rng.normal(0, 0.5, (PADDING_ID + 1, depth)),
            "filters": rng.normal(0, 0.2, (self._span, depth, n_features)) * self._mask,
            "filter_bias": np.zeros(n_features),
            "output": rng.normal(0, 0.05, (n_features, n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of token ids."""
        padded = self._padded(windows)
        pooled = np.empty((len(windows), len(self.weights["filter_bias"])), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch_slice] = self._responses(padded[batch_slice]).max(axis=0)
        return self._classify(pooled)[1]

    def fit(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int, lr: float
    ) -> None:
        """Train on ``(windows, labels)`` batches with Adam, decaying ``lr`` linearly to zero."""
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (
                    gradient * gradient - second_moments[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Max pooling propagates gradients only through each filter's argmax position.
        """
        weights = self.weights
        padded = self._padded(windows)
        activations = self._responses(padded)
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ weights["output"].T) * (features > 0)

        # Axes: b = window in the batch, f = filter, w = kernel position, d = embedding dimension.
        positions = activations.argmax(axis=0)[:, :, None] + np.arange(self._span)
        argmax_tokens = padded[np.arange(len(padded))[:, None, None], positions]
        grad_filters = np.einsum(
            "bf,bfwd->wdf", grad_pooled, weights["embedding"].take(argmax_tokens, 0)
        )
        grad_tokens = np.einsum("bf,wdf->dbfw", grad_pooled, weights["filters"])
        grad_embedding = [
            np.bincount(argmax_tokens.ravel(), grad.ravel(), PADDING_ID + 1)
            for grad in grad_tokens
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": grad_filters * self._mask,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.pad(
            windows, ((0, 0), (0, self._span - 1)), constant_values=PADDING_ID
        )

    def _responses(self, padded: np.ndarray) -> np.ndarray:
        """Compute all convolutions as one matrix product. Output axes: position, window, filter."""
        kernel_size, depth, n_features = self.weights["filters"].shape
        embedded = (
            self.weights["embedding"].take(padded, axis=0).reshape(len(padded), -1)
        )
        patches = sliding_window_view(embedded, kernel_size * depth, axis=1)[
            :, ::depth
        ].swapaxes(0, 1)
        kernel = self.weights["filters"].reshape(kernel_size * depth, n_features)
        activations = (
            np.ascontiguousarray(patches).reshape(-1, kernel_size * depth) @ kernel
        )
        return activations.reshape(-1, len(padded), n_features)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
