"""A NumPy convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the mean of several embedding table rows, selected by hashing the word and its
prefixes, so inflected forms share most of their rows. Filters of several widths are convolved over
the whole text, and their max-pooled activations feed a linear output layer.

Max pooling propagates the gradient to only one position per filter, so with random initialisation
a long text provides little training signal. One embedding channel is therefore initialised with
each row's naive Bayes log-count ratio, as suggested by Li et al. (2017).

Max pooling also ignores match counts, although several indicative words are much stronger evidence
than one. To compensate, each word's embedding is circularly shifted by its hash, and each filter is
initialised to respond to one channel. Different words then activate different filters, whose pooled
activations are summed.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from chaffline.llm.batches import lengths_to_offsets, run_indices_and_positions
from chaffline.llm.examples import sigmoid
from chaffline.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    WHITE_SPACE,
    mix64,
    split_words,
)

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
WORD_HASHES = 2
PREFIX_BYTES = (4, 5, 6, 7, 8)

PLACES_AT_ONCE = 32_768
PRIOR_WORDS = 16
CENTRING_TEXTS = 256

DENSE_WEIGHTS = ("filters", "filter_bias", "output", "output_bias")

# Any long text has a word with this log-count ratio by chance; the initial filter bias cancels it.
CHANCE_EVIDENCE = 0.3


@dataclass(frozen=True)
class CnnConfig:
    """Network architecture and training hyperparameters."""

    table_bits: int = 19
    channels: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 2
    batch_texts: int = 32
    step_size: float = 0.05
    table_step_size: float = 0.05
    seed: int = 42


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: text ``t`` has the word ids ``words[bounds[t]:bounds[t + 1]]``.

    ``rows`` has one column per distinct word, holding that word's embedding table row indices.
    """

    words: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    @classmethod
    def parse(cls, texts: pa.Array, table_bits: int) -> TokenizedTexts:
        """Lowercase the texts, split them on whitespace and punctuation, and hash the words."""
        tokens = split_words(pc.utf8_lower(texts), SEPARATORS)
        encoded = pa.array(tokens.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        prefixes = np.empty_like(hashes)
        prefixes[word_ids] = tokens.heads()
        keys = np.stack(
            [hashes] * WORD_HASHES
            + [prefixes & LOW_BYTE_MASKS[n] for n in PREFIX_BYTES]
        )
        keys += GOLDEN_RATIO_64 * np.arange(len(keys), dtype=np.uint64)[:, None]
        return cls(
            word_ids, tokens.bounds, (mix64(keys) >> (64 - table_bits)).astype(np.int32)
        )

    def take(self, indices: np.ndarray) -> TokenizedTexts:
        """Select texts by index, restricting the vocabulary to the words they contain."""
        lengths = np.diff(self.bounds)[indices]
        text_idx, positions = run_indices_and_positions(lengths)
        encoded = pa.array(
            self.words[self.bounds[indices][text_idx] + positions]
        ).dictionary_encode()
        rows = self.rows.take(encoded.dictionary.to_numpy(), axis=1)
        return TokenizedTexts(
            encoded.indices.to_numpy(), lengths_to_offsets(lengths), rows
        )


class TextCnn:
    """CNN weights with forward and backward passes. Filters are zero-padded to a common width."""

    def __init__(self, config: CnnConfig, log_ratios: np.ndarray) -> None:
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.shape = config
        self.reach = max(config.widths)
        self.table = np.zeros((len(log_ratios), config.channels), np.float32)
        self.table[:, 0] = log_ratios
        self.in_use = np.repeat(
            np.arange(self.reach) < widths[:, None], config.channels, axis=1
        )
        filter_idx, weight_idx = np.indices(self.in_use.shape)
        channel_mask = filter_idx % config.channels == weight_idx % config.channels
        filters = rng.normal(0, 0.1, self.in_use.shape) + channel_mask / widths[:, None]
        self.filters = (filters * self.in_use).astype(np.float32)
        self.filter_bias = np.full(len(widths), -CHANCE_EVIDENCE, np.float32)
        self.output = np.full(len(widths), config.channels / len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @classmethod
    def fit(
        cls, texts: TokenizedTexts, labels: np.ndarray, config: CnnConfig
    ) -> TextCnn:
        """Train on in-memory texts. See :mod:`cnn_training` for distributed training."""
        trainer = AdaGradTrainer.start(
            config, log_count_ratios(count_row_usage(texts, labels, config))
        )
        if len(labels):
            trainer.centre(texts, labels.sum(), len(labels))
        rng = np.random.default_rng(config.seed)
        for _ in range(config.epochs):
            trainer.learn(texts, labels, rng.permutation(len(labels)))
        return trainer.network

    def margins(self, texts: TokenizedTexts) -> np.ndarray:
        """Return each text's raw margin. A text with no words is treated as one padding token."""
        _, _, pooled, _ = self._forward(texts, locate=False)
        return (pooled * self.output).sum(axis=1) + self.output_bias

    def gradients(self, texts: TokenizedTexts, labels: np.ndarray) -> tuple:
        """Return mean log loss gradients as ``(dense gradients, table rows, row gradients)``."""
        word_ids, windows, pooled, max_positions = self._forward(texts, locate=True)
        grad_margin = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )
        grad_conv = grad_margin[:, None] * self.output * (pooled > 0)
        grad_filters = (
            np.einsum("tf,tfw->fw", grad_conv, windows[max_positions]) * self.in_use
        )
        dense_grads = (
            grad_filters,
            grad_conv.sum(0),
            grad_margin @ pooled,
            grad_margin.sum(keepdims=True),
        )

        window_words = word_ids[
            max_positions[:, :, None] + np.arange(self.reach)
        ].ravel()
        grad_words = (grad_conv[:, :, None] * self.filters).reshape(
            len(window_words), -1
        )
        has_grad = (window_words >= 0) & grad_words.any(axis=1)
        word_rows = texts.rows[:, window_words[has_grad]]
        rows, inverse = np.unique(word_rows, return_inverse=True)
        grad_mean = _rotate_channels(grad_words[has_grad], -word_rows[0])
        contributions = np.tile(grad_mean / len(word_rows), (len(word_rows), 1))
        grad_rows = [
            np.bincount(inverse.ravel(), channel, len(rows))
            for channel in contributions.T
        ]
        return dense_grads, rows, np.stack(grad_rows, axis=1)

    def _forward(self, texts: TokenizedTexts, locate: bool) -> tuple:
        """Return padded word ids, windows, pooled activations and argmax positions.

        The argmax positions are computed only if ``locate`` is true.
        """
        # Pad each text so no window spans two texts. Padding has id -1 and a zero embedding.
        word_ids = np.insert(texts.words, np.repeat(texts.bounds, self.reach), -1)[1:]
        starts = texts.bounds[:-1] + self.reach * np.arange(len(texts.bounds) - 1)
        embeddings = sum(self.table.take(rows, axis=0) for rows in texts.rows)
        embeddings = _rotate_channels(embeddings / len(texts.rows), texts.rows[0])
        flat = np.pad(embeddings, ((0, 1), (0, 0))).take(word_ids, axis=0).ravel()
        windows = sliding_window_view(flat, self.filters.shape[1])[
            :: self.shape.channels
        ]

        pooled = np.full((len(starts), len(self.filters)), -np.inf, np.float32)
        max_positions = np.zeros(pooled.shape, np.int64)
        for low in range(0, len(windows), PLACES_AT_ONCE):
            high = min(low + PLACES_AT_ONCE, len(windows))
            conv = self.filters @ windows[low:high].copy().T
            text_idx = np.arange(
                starts.searchsorted(low, "right") - 1, starts.searchsorted(high)
            )
            offsets = np.maximum(starts[text_idx] - low, 0)
            chunk_max = np.maximum.reduceat(conv, offsets, axis=1).T
            if locate:
                positions = [
                    low + a + conv[:, a:b].argmax(1)
                    for a, b in pairwise([*offsets, None])
                ]
                max_positions[text_idx] = np.where(
                    chunk_max > pooled[text_idx], positions, max_positions[text_idx]
                )
            pooled[text_idx] = np.maximum(pooled[text_idx], chunk_max)
        return (
            word_ids,
            windows,
            np.maximum(pooled + self.filter_bias, 0),
            max_positions,
        )


class AdaGradTrainer:
    """Trains a :class:`TextCnn` by minimising log loss with AdaGrad.

    The weights and squared-gradient accumulators are all views into the flat ``state`` vector, so
    trainers can be copied, compared and averaged as vectors.
    """

    def __init__(self, config: CnnConfig, state: np.ndarray) -> None:
        self.state = state
        self.network = TextCnn(config, np.zeros(0))
        n_rows = 1 << config.table_bits
        dense_shapes = [getattr(self.network, name).shape for name in DENSE_WEIGHTS]
        shapes = [(n_rows, config.channels), *dense_shapes, *dense_shapes, (n_rows,)]
        ranges = pairwise(lengths_to_offsets([math.prod(shape) for shape in shapes]))
        views = (
            state[low:high].reshape(shape) for (low, high), shape in zip(ranges, shapes)
        )
        for name in ("table", *DENSE_WEIGHTS):
            setattr(self.network, name, next(views))
        *self.squares, self.table_squares = views

    @classmethod
    def start(cls, config: CnnConfig, log_ratios: np.ndarray) -> AdaGradTrainer:
        """Create a trainer with newly initialised weights and accumulators."""
        network = TextCnn(config, log_ratios)
        dense_weights = [getattr(network, name).ravel() for name in DENSE_WEIGHTS]
        accumulators = np.full(
            sum(map(len, dense_weights)) + len(log_ratios), 1e-6, np.float32
        )
        return cls(
            config,
            np.concatenate([network.table.ravel(), *dense_weights, accumulators]),
        )

    def centre(self, texts: TokenizedTexts, n_positive: int, n_texts: int) -> None:
        """Shift the output bias so the mean margin of the first texts equals the prior log odds."""
        prior = np.log((n_positive + 1) / (n_texts - n_positive + 1))
        first_texts = texts.take(np.arange(len(texts.bounds) - 1)[:CENTRING_TEXTS])
        self.network.output_bias += prior - self.network.margins(first_texts).mean()

    def learn(
        self, texts: TokenizedTexts, labels: np.ndarray, indices: np.ndarray
    ) -> None:
        """Run mini-batch updates over the texts at ``indices``.

        Output weights are clipped at zero, so benign words can never offset the rest of a text.
        """
        if not len(indices):
            return
        network, config = self.network, self.network.shape
        dense_weights = [getattr(network, name) for name in DENSE_WEIGHTS]
        for batch in np.array_split(indices, -(-len(indices) // config.batch_texts)):
            gradients, rows, row_gradients = network.gradients(
                texts.take(batch), labels[batch]
            )
            for weights, accumulator, gradient in zip(
                dense_weights, self.squares, gradients
            ):
                accumulator += gradient**2
                weights -= config.step_size * gradient / np.sqrt(accumulator)
            np.maximum(network.output, 0, out=network.output)
            self.table_squares[rows] += (row_gradients**2).mean(axis=1)
            step_sizes = config.table_step_size / np.sqrt(self.table_squares[rows])
            network.table[rows] -= step_sizes[:, None] * row_gradients


def count_row_usage(
    texts: TokenizedTexts,
    labels: np.ndarray,
    config: CnnConfig,
    running_counts: np.ndarray | None = None,
) -> np.ndarray:
    """Count each embedding row's usage: negative total, positive total and max per positive text.

    A row is counted once per distinct word in a text that maps to it, so a stem accumulates counts
    from all its inflections. If given, ``running_counts`` is updated in place.
    """
    counts = (
        np.zeros((3, 1 << config.table_bits), np.int32)
        if running_counts is None
        else running_counts
    )
    for label, (start, stop) in zip(labels.astype(int), pairwise(texts.bounds)):
        distinct_words = np.unique(texts.words[start:stop])
        rows, row_counts = np.unique(texts.rows[:, distinct_words], return_counts=True)
        counts[label, rows] += row_counts
        if label:
            counts[2, rows] = np.maximum(counts[2, rows], row_counts)
    return counts


def merged_uses(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two :func:`count_row_usage` results, or two stacked arrays of such results."""
    total = left + right
    total[..., 2, :] = np.maximum(left[..., 2, :], right[..., 2, :])
    return total


def log_count_ratios(row_usage: np.ndarray) -> np.ndarray:
    """Compute each row's smoothed log-count ratio from :func:`count_row_usage`, clipped at zero.

    The positive text that uses a row most is excluded, to avoid memorising the training examples.
    """
    counts = row_usage[:2].astype(np.float64)
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    counts[1] -= row_usage[2]
    log_negative, log_positive = np.log1p(counts / (PRIOR_WORDS * class_priors))
    return np.maximum(log_positive - log_negative, 0)


def _rotate_channels(vectors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Circularly shift each vector's channels by the corresponding entry of ``shifts``."""
    n_channels = vectors.shape[1]
    rotations = sliding_window_view(np.hstack((vectors, vectors)), n_channels, axis=1)
    return rotations[np.arange(len(vectors)), -shifts % n_channels]
