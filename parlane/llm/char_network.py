"""A small character-level CNN that classifies a string together with its left and right context."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from parlane.llm import arrays
from parlane.llm.learning import sigmoid

Snippet = tuple[str, str, str]

# ASCII plus one code for all other characters. Each code has separate symbols before, inside and after the string.
_CODES = 129
_PADDING = 3 * _CODES
_WIDTH, _EMBEDDING, _FILTERS = 5, 12, 32
_POSITIONS_AT_ONCE = 1 << 15
_BATCH, _LEARNING_RATE = 32, 0.01


class _ActivationChunk(NamedTuple):
    """Activations for consecutive positions. ``present`` holds the snippet indices, ``firsts`` their start offsets."""

    symbols: np.ndarray
    shares: np.ndarray
    owner: np.ndarray
    present: np.ndarray
    firsts: np.ndarray
    inputs: np.ndarray
    active: np.ndarray


@dataclass(frozen=True)
class CharNetwork:
    """An embedding, one convolution with ReLU, max and mean pooling, and a linear output layer."""

    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    read_out: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNetwork:
        """Initialise a network with similar embeddings per character class and segment, to aid generalisation."""
        char_classes = [
            (
                0
                if char.islower()
                else 1 if char.isupper() else 2 if char.isdigit() else 3 + ord(char)
            )
            for char in map(chr, range(_CODES))
        ]
        class_embedding = rng.normal(size=(3, 3 + _CODES, _EMBEDDING))[
            :, char_classes
        ].reshape(-1, _EMBEDDING)
        embedding = np.pad(
            0.5 * class_embedding + rng.normal(0, 0.1, class_embedding.shape),
            ((0, 1), (0, 0)),
        )
        kernel = rng.normal(
            0, (_WIDTH * _EMBEDDING) ** -0.5, (_WIDTH * _EMBEDDING, _FILTERS)
        )
        params = (
            embedding,
            kernel,
            np.zeros(_FILTERS),
            rng.normal(0, 0.1, 2 * _FILTERS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def after_epoch(
        self, snippets: Sequence[Snippet], labels: np.ndarray, epoch: int, epochs: int
    ) -> CharNetwork:
        """Return a copy trained for one epoch with Adam on the logistic loss.

        The learning rate decays linearly to zero over ``epochs``.
        """
        network = self.with_weights(self.weights)
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
        ]
        order = np.random.default_rng(epoch).permutation(len(snippets))
        for step, start in enumerate(range(0, len(order), _BATCH), 1):
            batch, lr = order[start : start + _BATCH], _LEARNING_RATE * (
                1 - (epoch + start / len(order)) / epochs
            )
            gradients = network.gradients(
                [snippets[row] for row in batch], labels[batch]
            )
            for param, gradient, (first_moment, second_moment) in zip(
                network.parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
        return network

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.kernel, self.filter_bias, self.read_out, self.bias

    @property
    def weights(self) -> np.ndarray:
        """All ``parameters`` flattened into one vector."""
        return np.concatenate([param.ravel() for param in self.parameters])

    def with_weights(self, weights: np.ndarray) -> CharNetwork:
        flat_params = np.split(
            weights.astype(np.float32),
            np.cumsum([param.size for param in self.parameters]),
        )
        return CharNetwork(
            *(
                flat.reshape(param.shape)
                for flat, param in zip(flat_params, self.parameters)
            )
        )

    def margins(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the log odds for each snippet. Long strings are processed in bounded chunks, without truncation."""
        return (
            _max_mean_pool(self._stretches(*_build_windows(snippets)), len(snippets))
            @ self.read_out
            + self.bias
        )

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean loss gradient for each parameter. Activations of long inputs are recomputed, not cached."""
        windows, offsets, pool_weights = _build_windows(snippets)
        cached = (
            list(self._stretches(windows, offsets, pool_weights))
            if len(windows) <= _POSITIONS_AT_ONCE
            else None
        )

        def get_chunks() -> Iterable[_ActivationChunk]:
            return cached or self._stretches(windows, offsets, pool_weights)

        pooled = _max_mean_pool(get_chunks(), len(snippets)).astype(self.kernel.dtype)
        grad_logits = (
            (sigmoid(pooled @ self.read_out + self.bias) - labels) / len(labels)
        ).astype(pooled.dtype)
        maxima = pooled[:, :_FILTERS]
        ties = np.zeros_like(maxima)
        for chunk in get_chunks():
            ties[chunk.present] += np.add.reduceat(
                (chunk.active == maxima[chunk.owner]).astype(ties.dtype), chunk.firsts
            )

        w_max, w_mean = np.split(self.read_out, 2)
        grad_embedding, grad_kernel, grad_filter_bias = map(
            np.zeros_like, self.parameters[:3]
        )
        for chunk in get_chunks():
            max_pool_weights = (chunk.active == maxima[chunk.owner]) / ties[chunk.owner]
            grad_conv = (
                (max_pool_weights * w_max + chunk.shares * w_mean)
                * grad_logits[chunk.owner, None]
                * (chunk.active > 0)
            )
            grad_inputs = (grad_conv @ self.kernel.T).reshape(-1, _EMBEDDING)
            grad_embedding += np.column_stack(
                [
                    np.bincount(chunk.symbols, grad, len(grad_embedding))
                    for grad in grad_inputs.T
                ]
            )
            grad_kernel += chunk.inputs.T @ grad_conv
            grad_filter_bias += grad_conv.sum(axis=0)
        return (
            grad_embedding,
            grad_kernel,
            grad_filter_bias,
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _stretches(
        self, windows: np.ndarray, offsets: np.ndarray, pool_weights: np.ndarray
    ) -> Iterator[_ActivationChunk]:
        snippet_idx = arrays.parent_indices(offsets)
        for start in range(0, len(windows), _POSITIONS_AT_ONCE):
            span = slice(start, start + _POSITIONS_AT_ONCE)
            unique_idx, starts = np.unique(snippet_idx[span], return_index=True)
            yield _ActivationChunk(
                windows[span].ravel(),
                pool_weights[span],
                snippet_idx[span],
                unique_idx,
                starts,
                *self._convolve(windows[span]),
            )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return inputs, np.maximum(inputs @ self.kernel + self.filter_bias, 0)


def _max_mean_pool(chunks: Iterable[_ActivationChunk], n_snippets: int) -> np.ndarray:
    """Return each snippet's max-pooled activations followed by its mean-pooled activations."""
    maxima, means = np.zeros((2, n_snippets, _FILTERS))
    for chunk in chunks:
        maxima[chunk.present] = np.maximum(
            maxima[chunk.present], np.maximum.reduceat(chunk.active, chunk.firsts)
        )
        means[chunk.present] += np.add.reduceat(
            chunk.active * chunk.shares, chunk.firsts
        )
    return np.hstack([maxima, means])


def _build_windows(
    snippets: Sequence[Snippet],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sliding symbol windows, snippet offsets and mean-pooling weights (zero outside the string)."""
    padding = "\0" * (_WIDTH // 2)
    segments = [
        segment for snippet in snippets for segment in (padding, *snippet, padding)
    ]
    lengths = np.fromiter(map(len, segments), np.int64).reshape(-1, 5)
    codes = np.minimum(
        np.frombuffer("".join(segments).encode("utf-32-le"), "<u4"), _CODES - 1
    ).astype(np.int16)
    segment_ids = np.repeat(
        np.tile(np.int16([3, 0, 1, 2, 3]), len(snippets)), lengths.ravel()
    )
    symbols = np.pad(
        segment_ids * _CODES + codes,
        (len(padding), len(padding) + 1),
        constant_values=_PADDING,
    )
    pool_weights = (segment_ids == 1) * np.repeat(
        1 / np.maximum(lengths[:, 2], 1).astype(np.float32), lengths.sum(axis=1)
    )
    windows = np.lib.stride_tricks.sliding_window_view(symbols, _WIDTH)[:-1]
    return (
        windows,
        arrays.lengths_to_offsets(lengths.sum(axis=1)),
        pool_weights[:, None],
    )
