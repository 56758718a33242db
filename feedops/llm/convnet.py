"""A small convolutional sequence classifier in NumPy (Kim, 2014).

The network embeds symbols, convolves them with filters of several widths, max-pools each filter's
activations, and classifies the result with a softmax layer.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedops.llm.batches import lengths_to_offsets, concat_ranges

PADDING = 0

# Windows convolved at a time, sized so that their activations fit in the CPU cache.
_WINDOWS_PER_CHUNK = 48


@dataclass(frozen=True)
class Windows:
    """Sequences split into fixed-length windows, with at least one window per sequence.

    `symbols` is indexed by window, position and feature; a position's embedding is the sum over its
    features. `firsts` holds the index of each sequence's first window, and `filled` holds each
    window's unpadded length.
    """

    symbols: np.ndarray
    firsts: np.ndarray
    filled: np.ndarray


class ConvNet:
    """A 1D convolutional network. Symbol 0 is padding, and its embedding stays zero."""

    def __init__(
        self,
        vocab_size: int,
        num_classes: int,
        filter_widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
        dimensions: int = 8,
        window: int = 64,
    ):
        def sample_normal(rows: int, columns: int) -> np.ndarray:
            return rng.standard_normal((rows, columns), np.float32)

        self.window = window
        self.span = max(filter_widths)
        # All filters share one matrix, with narrower filters zero-padded at the end.
        fan_in = np.repeat(filter_widths, filters_per_width) * dimensions
        self._taps = np.arange(self.span * dimensions)[:, None] < fan_in
        self.embedding = sample_normal(vocab_size, dimensions)
        self.embedding[PADDING] = 0
        self.filters = (
            sample_normal(*self._taps.shape)
            * self._taps
            / np.sqrt(fan_in, dtype=np.float32)
        )
        self.head = sample_normal(len(fan_in), num_classes) / len(fan_in)
        self.bias = np.zeros(num_classes, np.float32)

    def cut(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Windows:
        """Split the given spans of `symbols`, indexed by position and feature, into windows.

        Each window also includes the `span - 1` trailing positions that its last convolutions need.
        """
        counts = np.maximum(-((starts - ends) // self.window), 1)
        window_starts = (
            np.repeat(starts, counts) + concat_ranges(0, counts) * self.window
        )
        remaining = np.repeat(ends, counts) - window_starts
        input_length = self.window + self.span - 1
        if (pad_length := window_starts.max() + input_length - len(symbols)) > 0:
            symbols = np.pad(symbols, ((0, pad_length), (0, 0)))
        windows = sliding_window_view(symbols, (input_length, symbols.shape[1]))[
            window_starts, 0
        ]
        windows *= (np.arange(input_length) < remaining[:, None])[:, :, None]
        return Windows(
            windows, lengths_to_offsets(counts)[:-1], np.minimum(remaining, self.window)
        )

    def features(self, windows: Windows) -> np.ndarray:
        """Return each filter's max-pooled activation per window, after ReLU."""
        chunks = np.array_split(
            windows.symbols, -(-len(windows.symbols) // _WINDOWS_PER_CHUNK)
        )
        pooled = [self._responses(chunk).max(axis=0) for chunk in chunks]
        return np.maximum(np.concatenate(pooled), 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.head + self.bias

    def fit(
        self,
        batches: Iterable[tuple[Windows, np.ndarray]],
        steps: int,
        learning_rate: float,
        monotone: bool = False,
    ) -> None:
        """Minimise cross-entropy loss with Adam on batches of sequences and their labels.

        If `monotone` is set, no filter can favour class 0, so more input never makes it more likely.
        """
        weights = [self.embedding, self.filters, self.head, self.bias]
        moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
        for step, (windows, labels) in zip(range(1, steps + 1), batches):
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                learning_rate * bias_correction * min(1, 2 * (1 - step / (steps + 1)))
            )
            gradients = self.gradients(windows, labels)
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            if monotone:
                np.maximum(self.head - self.head[:, :1], 0, out=self.head)

    def gradients(self, windows: Windows, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean loss, pooling each sequence over all its windows."""
        features, argmax_symbols = self._peaks(windows)
        grad_logits = softmax(self.logits(features))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        # Max pooling backpropagates only to the symbols at each filter's argmax.
        grad_pooled = (grad_logits @ self.head.T * (features > 0))[:, :, None]
        patches = self._embedded(argmax_symbols).reshape(*features.shape, -1)
        grad_filters = (patches * grad_pooled).sum(axis=0).T * self._taps
        grad_embedding = np.zeros_like(self.embedding)
        dimensions = self.embedding.shape[1]
        flat_indices = argmax_symbols[..., None] * dimensions + np.arange(dimensions)
        grad_patches = (grad_pooled * self.filters.T).reshape(
            *argmax_symbols.shape[:-1], 1, dimensions
        )
        np.add.at(
            grad_embedding.ravel(),
            flat_indices.ravel(),
            np.broadcast_to(grad_patches, flat_indices.shape).ravel(),
        )
        grad_embedding[PADDING] = 0
        return [
            grad_embedding,
            grad_filters,
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _peaks(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled activation and the symbols at its argmax, per sequence and filter."""
        activations = self._responses(windows.symbols)
        window_max = activations.max(axis=0)
        pooled = np.maximum.reduceat(window_max, windows.firsts)
        is_max = window_max == np.repeat(
            pooled, np.diff(windows.firsts, append=len(window_max)), axis=0
        )
        window_indices = np.maximum.reduceat(
            is_max * np.arange(len(window_max))[:, None], windows.firsts
        )
        positions = activations[:, window_indices, np.arange(pooled.shape[1])].argmax(
            axis=0
        )
        argmax_symbols = windows.symbols[
            window_indices[:, :, None], positions[:, :, None] + np.arange(self.span)
        ]
        return np.maximum(pooled, 0), argmax_symbols

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the convolution as one matrix product, indexed by position, window and filter."""
        flat_embeddings = self._embedded(symbols).reshape(len(symbols), -1)
        patch_size = len(self.filters)
        dimensions = self.embedding.shape[1]
        patches = sliding_window_view(flat_embeddings, patch_size, axis=1)[
            :, ::dimensions
        ]
        patches = patches.transpose(1, 0, 2).reshape(-1, patch_size)
        return (patches @ self.filters).reshape(self.window, len(symbols), -1)

    def _embedded(self, symbols: np.ndarray) -> np.ndarray:
        first, *rest = (
            self.embedding.take(ids, axis=0) for ids in np.moveaxis(symbols, -1, 0)
        )
        return sum(rest, start=first)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
