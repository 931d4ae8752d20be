"""A small character-level CNN that scores a candidate string in its context.

Characters are embedded by value and region (before, within or after the candidate) and passed
through one convolutional layer. The activations are max- and mean-pooled per region and fed to a
hidden layer, which produces a single logit. Examples are concatenated into a flat array, so they
need no padding or truncation to a fixed length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from loadwright.llm.batches import lengths_to_offsets, lengths_to_segment_ids

EMBEDDING_DIM = 12
KERNEL_SIZE = 5
NUM_FILTERS = 32
HIDDEN_DIM = 32

CHARS_PER_PIECE = 50_000

_NUM_REGIONS = 3
# ASCII only; all other characters are clipped to the last ASCII code point.
_ALPHABET_SIZE = 128
# Appended to each example so that no convolution window spans two examples.
_PADDING = "\0" * (KERNEL_SIZE - 1)


class Example(NamedTuple):
    """A non-empty candidate string with its left and right context."""

    before: str
    candidate: str
    after: str


@dataclass(frozen=True)
class CharCNN:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        labels: np.ndarray,
        steps: int = 700,
        batch_size: int = 48,
        seed: int = 0,
    ) -> Self:
        """Train on the logistic loss using AdamW, with the learning rate decaying linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls._untrained(rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(examples), size=batch_size)
            gradients = network.gradients(
                [examples[i] for i in batch_idx], labels[batch_idx]
            )
            learning_rate = 0.015 * (1 - step / (steps + 1))
            for weight, gradient, m, v in zip(
                weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                weight -= learning_rate * (update + 0.05 * weight)
        return network

    def scores(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the logit of each example, convolving in chunks to bound memory on long candidates."""
        symbols, lengths = _encode_examples(examples)
        region_ids = lengths_to_segment_ids(lengths)
        max_pool, total = np.zeros((2, len(lengths), NUM_FILTERS), self.filters.dtype)
        for start in range(0, len(region_ids), CHARS_PER_PIECE):
            _, activations = self._convolve(
                symbols[start : start + CHARS_PER_PIECE + KERNEL_SIZE - 1]
            )
            regions, offsets = np.unique(
                region_ids[start : start + CHARS_PER_PIECE], return_index=True
            )
            max_pool[regions] = np.maximum(
                max_pool[regions], np.maximum.reduceat(activations, offsets, axis=1).T
            )
            total[regions] += np.add.reduceat(activations, offsets, axis=1).T
        return self._head(max_pool, total, lengths)[-1]

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each parameter array."""
        symbols, lengths = _encode_examples(examples)
        offsets = lengths_to_offsets(lengths)[:-1]
        windows, activations = self._convolve(symbols)
        max_pool = np.maximum.reduceat(activations, offsets, axis=1)
        pooled, hidden, logits = self._head(
            max_pool.T, np.add.reduceat(activations, offsets, axis=1).T, lengths
        )

        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_max, grad_mean = np.split(
            (grad_hidden @ self.hidden.T).reshape(len(lengths), -1).T, 2
        )
        is_max = activations == np.repeat(max_pool, lengths, axis=1)
        grad_max = grad_max / np.add.reduceat(
            is_max, offsets, axis=1, dtype=logits.dtype
        )
        grad_mean = grad_mean / lengths.astype(logits.dtype)
        grad_conv = is_max * np.repeat(grad_max, lengths, axis=1) + np.repeat(
            grad_mean, lengths, axis=1
        )
        grad_conv *= activations > 0

        grad_embedded = np.zeros((EMBEDDING_DIM, len(symbols)), logits.dtype)
        for shift, grad_slice in enumerate(
            np.split(self.filters.T @ grad_conv, KERNEL_SIZE)
        ):
            grad_embedded[:, shift : shift + activations.shape[1]] += grad_slice
        return [
            np.stack(
                [
                    np.bincount(symbols, row, _NUM_REGIONS * _ALPHABET_SIZE)
                    for row in grad_embedded
                ]
            ),
            grad_conv @ windows.T,
            grad_conv.sum(axis=1),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
        ]

    @classmethod
    def _untrained(cls, rng: np.random.Generator) -> Self:
        def init_weights(shape: tuple[int, ...], fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        num_features = _NUM_REGIONS * 2 * NUM_FILTERS
        return cls(
            init_weights((EMBEDDING_DIM, _NUM_REGIONS * _ALPHABET_SIZE), EMBEDDING_DIM),
            init_weights(
                (NUM_FILTERS, KERNEL_SIZE * EMBEDDING_DIM), KERNEL_SIZE * EMBEDDING_DIM
            ),
            np.zeros(NUM_FILTERS, np.float32),
            init_weights((num_features, HIDDEN_DIM), num_features),
            np.zeros(HIDDEN_DIM, np.float32),
            init_weights((HIDDEN_DIM,), HIDDEN_DIM),
        )

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and their ReLU activations, with one column per window."""
        embedded = self.embedding.take(symbols, axis=1)
        num_windows = len(symbols) - KERNEL_SIZE + 1
        windows = np.concatenate(
            [embedded[:, shift : shift + num_windows] for shift in range(KERNEL_SIZE)]
        )
        return windows, np.maximum(
            self.filters @ windows + self.filter_bias[:, None], 0
        )

    def _head(
        self, max_pool: np.ndarray, total: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        mean_pool = total / lengths[:, None].astype(total.dtype)
        pooled = np.hstack([max_pool, mean_pool]).reshape(-1, len(self.hidden))
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _encode_examples(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbol ids of all examples, with leading padding, and each region's length."""
    regions = [
        part
        for before, candidate, after in examples
        for part in ("\0" + before, candidate, after + _PADDING)
    ]
    lengths = np.fromiter(map(len, regions), np.int64, len(regions))
    code_points = np.frombuffer(
        "".join([_PADDING, *regions]).encode("utf-32-le"), np.uint32
    )
    region_types = np.concatenate(
        [
            np.full(len(_PADDING), _NUM_REGIONS - 1),
            lengths_to_segment_ids(lengths) % _NUM_REGIONS,
        ]
    )
    return (
        region_types * _ALPHABET_SIZE + np.minimum(code_points, _ALPHABET_SIZE - 1),
        lengths,
    )
