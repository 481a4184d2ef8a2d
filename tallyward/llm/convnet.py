"""A small convolutional text classifier: hashed word embeddings, filters of several widths, and max pooling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyward.llm.arrays import sizes_to_offsets, ranges
from tallyward.llm.words import DROP_PUNCTUATION, TokenizedTexts, iter_slices

# Long texts are convolved this many words at a time.
_BLOCK_WORDS = 1 << 13
# Embedding row for padding and out-of-vocabulary words; always zero.
_PADDING_BUCKET = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    n_buckets: int = 1 << 17
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 4
    min_steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    seed: int = 0


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), DROP_PUNCTUATION)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets - 1)).view(np.int64) + 1


@dataclass
class ConvNet:
    """Model weights. ``tenants`` holds the full hash of the word that each embedding bucket was trained for.

    The full hash is used to detect bucket collisions. A single word can determine the max-pooled value, so without this
    check a long text would eventually be flagged because a harmless word shares a bucket with a toxic one.
    """

    tenants: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        """The maximum filter width. Narrower filters are zero-padded to this width."""
        return self.filters.shape[1] // self.embeddings.shape[1]

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the embedding row index for each word hash."""
        buckets = _hash_to_buckets(hashes, len(self.tenants))
        return np.where(self.tenants[buckets] == hashes, buckets, _PADDING_BUCKET)

    def windows(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows and per-text offsets for texts of ``counts`` words. Padding separates the texts."""
        offsets = sizes_to_offsets(counts + self.width)
        padded = np.full(offsets[-1] + self.width, _PADDING_BUCKET)
        padded[ranges(offsets[:-1] + self.width, counts)] = rows
        return sliding_window_view(padded, self.width)[:-1], offsets

    def embed(self, windows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(windows, axis=0).reshape(
            *windows.shape[:-1], self.filters.shape[1]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        words = _words(texts)
        windows, offsets = self.windows(self.rows_of(words.hashes), words.counts)
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, len(windows), _BLOCK_WORDS):
            activations = (
                self.filters @ self.embed(windows[start : start + _BLOCK_WORDS]).T
            )
            first_text = np.searchsorted(offsets, start, "right") - 1
            block_texts = slice(
                first_text, np.searchsorted(offsets[:-1], start + _BLOCK_WORDS)
            )
            block_max = np.maximum.reduceat(
                activations, np.maximum(offsets[block_texts] - start, 0), axis=1
            )
            pooled[:, block_texts] = np.maximum(pooled[:, block_texts], block_max)
        hidden = np.maximum(pooled.T.astype(np.float64) + self.filter_bias, 0)
        return _sigmoid(hidden @ self.output + self.output_bias)

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute gradients of the mean log loss for texts given as embedding row indices.

        Returns the dense gradients (filters, filter bias, output and output bias), the embedding rows selected by max
        pooling, and the gradients of those rows.
        """
        windows, offsets = self.windows(
            np.concatenate(texts), np.array([len(text) for text in texts])
        )
        spans = zip(offsets, offsets[1:])
        max_indices = [
            start + (self.filters @ self.embed(windows[start:end]).T).argmax(axis=1)
            for start, end in spans
        ]
        max_windows = windows[np.array(max_indices)]
        inputs = self.embed(max_windows)
        hidden = np.maximum((inputs * self.filters).sum(axis=2) + self.filter_bias, 0)
        logit_grad = (_sigmoid(hidden @ self.output + self.output_bias) - labels) / len(
            labels
        )
        activation_grad = np.outer(logit_grad, self.output) * (hidden > 0)
        filter_grad = (activation_grad[..., None] * inputs).sum(axis=0)
        dense_grads = [
            filter_grad,
            activation_grad.sum(axis=0),
            logit_grad @ hidden,
            logit_grad.sum(keepdims=True),
        ]
        return (
            dense_grads,
            max_windows.ravel(),
            (activation_grad[..., None] * self.filters).reshape(max_windows.size, -1),
        )


def _rank_discriminative_words(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return words found in at least two texts and a conservative score of association with label 1, highest first."""
    distinct_words = [np.sort(text) for text in texts]
    distinct_words = [
        np.delete(text, np.flatnonzero(text[1:] == text[:-1]))
        for text in distinct_words
    ]
    vocabulary, doc_freq = np.unique(np.concatenate(distinct_words), return_counts=True)
    vocabulary = vocabulary[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    positive_words = np.sort(
        np.concatenate([text for text, label in zip(distinct_words, labels) if label])
    )
    positive_rate = (
        np.searchsorted(positive_words, vocabulary, "right")
        - np.searchsorted(positive_words, vocabulary)
    ) / doc_freq
    # Lower bound of the Wilson score interval with z = 3.
    z2_over_n = 9 / doc_freq
    lower_bound = (
        positive_rate
        + z2_over_n / 2
        - np.sqrt(z2_over_n * positive_rate * (1 - positive_rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)
    base_rate = min(len(positive_words) / max(sum(map(len, distinct_words)), 1), 0.99)
    scores = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate) * positive_rate**2
    order = np.lexsort([-doc_freq, -scores])
    return vocabulary[order], scores[order]


def _init_network(config: TrainingConfig, rng: np.random.Generator) -> ConvNet:
    widths = np.repeat(config.widths, config.filters_per_width)
    filter_mask = np.arange(widths.max())[None, :, None] < widths[:, None, None]
    filters = rng.normal(0, 0.1, (len(widths), widths.max(), config.dimensions))
    filters[:, :, 0] += 1
    return ConvNet(
        tenants=np.zeros(config.n_buckets, np.uint64),
        embeddings=np.zeros((config.n_buckets, config.dimensions), np.float32),
        filters=(filters * filter_mask).reshape(len(widths), -1).astype(np.float32),
        filter_bias=np.zeros(len(widths)),
        output=np.full(len(widths), 0.1),
        output_bias=np.zeros(1),
    )


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ConvNet:
    """Train on binary labels. Unless both classes occur, the model predicts the smoothed positive rate for every text.

    Max pooling propagates gradients only to the words it selects, so a rare toxic word in long texts would be learned
    slowly. The first dimension of each embedding is therefore initialised to the word's association score, and every
    filter starts with a positive weight on it. After training, the prior log odds are subtracted from the bias so that
    scores are comparable regardless of class imbalance.
    """
    rng = np.random.default_rng(config.seed)
    net = _init_network(config, rng)
    log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    net.output_bias += log_odds
    if labels.all() or not labels.any():
        return net

    hashed_texts = [
        text
        for words in map(_words, iter_slices(texts))
        for text in np.split(words.hashes, words.bounds[1:-1])
    ]
    vocabulary, scores = _rank_discriminative_words(hashed_texts, labels)
    buckets, word_indices = np.unique(
        _hash_to_buckets(vocabulary, config.n_buckets), return_index=True
    )
    net.tenants[buckets] = vocabulary[word_indices]
    net.embeddings[buckets] = rng.normal(0, 0.01, (len(buckets), config.dimensions))
    net.embeddings[buckets, 0] = scores[word_indices]
    _run_gradient_descent(
        net,
        [net.rows_of(text).astype(np.int32) for text in hashed_texts],
        labels,
        config,
        rng,
    )
    net.output_bias -= log_odds
    return net


def _run_gradient_descent(
    net: ConvNet,
    texts: list[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
):
    """Optimise filters and output with Adam and embeddings with plain SGD, decaying the learning rate to zero."""
    weights = [net.filters, net.filter_bias, net.output, net.output_bias]
    filter_mask = net.filters != 0
    first_moments, second_moments = (
        [np.zeros(weight.shape) for weight in weights] for _ in range(2)
    )
    n_steps = max(config.min_steps, config.epochs * len(texts) // config.batch_size)
    for step in range(1, n_steps + 1):
        batch = rng.choice(
            len(texts), min(config.batch_size, len(texts)), replace=False
        )
        grads, rows, row_grads = net.gradients(
            [texts[index] for index in batch], labels[batch]
        )
        grads[0] *= filter_mask
        lr = config.learning_rate * min(1, 2 * (1 - step / n_steps))
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= (
                lr
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-4)
            )
        np.subtract.at(net.embeddings, rows, (lr * row_grads).astype(np.float32))
        net.embeddings[_PADDING_BUCKET] = 0
