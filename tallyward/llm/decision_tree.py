"""A decision tree that is trained on a small table and evaluated in Spark as a nested CASE expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node that compares one feature to a threshold. Each child is another split or a boolean leaf."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the lowest Gini impurity achievable by splitting on one feature, and the corresponding threshold."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_left = np.flatnonzero(np.diff(values)) + 1
    n_left = n_left[(n_left >= min_leaf) & (len(values) - n_left >= min_leaf)]
    if not len(n_left):
        return np.inf, 0.0
    left_positives = cum_positives[n_left - 1]
    right_positives = cum_positives[-1] - cum_positives[n_left - 1]
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / (len(values) - n_left)
    )
    split_index = n_left[impurity.argmin()]
    return impurity.min(), float(values[split_index - 1] + values[split_index]) / 2


def grow(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Split | bool:
    """Fit a tree to boolean labels. Tied splits use the earlier feature; a tied or empty leaf predicts ``True``."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    splits = {
        name: _find_best_split(values, labels, min_leaf)
        for name, values in features.items()
    }
    feature = min(splits, key=lambda name: splits[name][0])
    impurity, threshold = splits[feature]
    if impurity == np.inf:
        return majority
    is_left = features[feature] <= threshold
    left, right = (
        grow(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_leaf,
        )
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(feature, threshold, left, right)


def verdict(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a column expression."""
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, verdict(tree.at_most, features)).otherwise(
        verdict(tree.above, features)
    )
