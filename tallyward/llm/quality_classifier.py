"""Score document quality with regularised quadratic discriminant analysis (QDA) over text statistics.

Each class is a Gaussian with its own covariance. This suits the task because good prose forms one tight cluster, while
low-quality text deviates from it in many directions. Spark aggregates the moments of all labelled documents, and only
those aggregates are collected to the driver.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from tallyward.llm.arrays import count_per_segment
from tallyward.llm.words import TokenizedTexts, build_byte_class_table, apply_text_udf

ACCEPT_THRESHOLD = 0.7
FEATURES = (
    "length",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "stops",
    "repeats",
    "stutters",
)
# Smooth ratios with this many extra plain words per text, so that one unusual word does not dominate a short text.
_PADDING_WORDS = 10
_PUNCTUATION_CHARS = ".,;:?"
_FEATURE_BYTE_CLASSES = {
    "symbols": build_byte_class_table(
        0, {string.punctuation: 1, _PUNCTUATION_CHARS + "'\"-()": 0}
    ),
    "capitals": build_byte_class_table(0, {string.ascii_uppercase: 1}),
    "digits": build_byte_class_table(0, {string.digits: 1}),
    "stops": build_byte_class_table(0, {_PUNCTUATION_CHARS: 1}),
}


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text.

    Lengths are log-transformed and ratios are arcsine-square-root-transformed to bring them closer to normal.
    """
    words = TokenizedTexts(texts)
    n_words = words.counts + _PADDING_WORDS
    n_bytes = np.diff(words.byte_bounds) + 6 * _PADDING_WORDS
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    ratios = {
        **{
            name: words.count_bytes(table) / n_bytes
            for name, table in _FEATURE_BYTE_CLASSES.items()
        },
        "repeats": words.count_repeated(3) / n_words,
        "stutters": count_per_segment(is_adjacent_repeat, words.bounds) / n_words,
    }
    features = {"length": np.log(n_words), "word_length": np.log(n_bytes / n_words)}
    features |= {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()}
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: its prior, its mean, and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor).T

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self._whitening).sum(axis=1)
        return np.log(self.prior) - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A two-class QDA model. Features are clipped to their training range because a quadratic extrapolates poorly."""

    poor: Gaussian
    good: Gaussian
    lowest: np.ndarray
    highest: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        features = np.clip(features, self.lowest, self.highest)
        return (
            1
            + np.tanh(
                (self.good.log_weight(features) - self.poor.log_weight(features)) / 2
            )
        ) / 2


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())


def feature_column() -> Column:
    """Return a ``features`` array column with the ``FEATURES`` of the ``text`` column."""
    return apply_text_udf(_extract_feature_lists, "array<double>").alias("features")


def _compute_class_moments(labelled: DataFrame) -> dict[int, Row]:
    valid_df = labelled.filter(col("label").isin(0, 1))
    features = valid_df.select(
        "label", feature_column() if "text" in labelled.columns else "features"
    )
    x = [col("features")[index] for index in range(len(FEATURES))]
    moments = features.groupBy("label").agg(
        count("*").alias("n"),
        array(*map(F.sum, x)).alias("sums"),
        array(*[array(*[F.sum(left * right) for right in x]) for left in x]).alias(
            "products"
        ),
        array(*map(F.min, x)).alias("lowest"),
        array(*map(F.max, x)).alias("highest"),
    )
    return {row.label: row for row in moments.collect()}


def fit_discriminant(
    labelled: DataFrame, pooling: float = 0.5, shrinkage: float = 0.02
) -> Discriminant:
    """Fit a QDA model on ``label`` (1: good, 0: poor; others are ignored) and ``text``, or ``features`` if absent.

    Each class covariance is blended with the mean of both by ``pooling``, then shrunk towards the features' overall
    variances by ``shrinkage``. This keeps it invertible with few documents or a constant feature. If either class has
    no documents, the features are ignored and every text is scored with the smoothed prior of the good class.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(labelled)
    class_counts = np.array(
        [moments[label].n if label in moments else 0 for label in (0, 1)]
    )
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        origin = np.zeros(len(FEATURES))
        return Discriminant(
            *[Gaussian(prior, origin, np.eye(len(FEATURES))) for prior in priors],
            origin,
            origin,
        )

    classes = [moments[0], moments[1]]
    means = [np.array(row.sums) / row.n for row in classes]
    covariances = [
        np.array(row.products) / row.n - np.outer(mean, mean)
        for row, mean in zip(classes, means)
    ]
    pooled = sum(covariances) / 2
    overall = np.diag(
        np.maximum(np.diag(pooled) + np.square(means[1] - means[0]) / 4, 1e-4)
    )
    regularised = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled) + shrinkage * overall
        for cov in covariances
    ]
    poor, good = map(Gaussian, priors, means, map(np.linalg.cholesky, regularised))
    feature_min = np.minimum(*[row.lowest for row in classes])
    feature_max = np.maximum(*[row.highest for row in classes])
    return Discriminant(poor, good, feature_min, feature_max)


def score_quality(
    docs: DataFrame, model: Discriminant, accept_at: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted``, 1 if ``score >= accept_at``.

    Reads only ``text`` and does not shuffle. Texts are never truncated, but the length feature is clipped to the
    maximum seen in training. Null texts score the same as empty ones, and duplicate rows get identical scores. Existing
    columns with these names are overwritten and all others pass through. Empty input produces empty output.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )
    return docs.withColumns(
        {"score": score, "predicted": (score >= accept_at).cast("int")}
    )
