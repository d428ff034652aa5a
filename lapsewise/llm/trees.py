"""Gradient-boosted trees trained with Spark ML and exported to score items nested within a row.

A page has many nodes and a text has many candidate spans. Scoring them in place, as a SQL expression or on a feature
array, avoids exploding them into rows and shuffling to regroup them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from lapsewise.sources.scratch import materialize

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# The training set is bounded and every level of every tree runs a Spark job, so fewer tasks are faster.
_FIT_TASKS = 4


class Split(NamedTuple):
    """A node that routes ``left`` if the feature is at most the threshold. Leaves are log-odds contributions."""

    feature: int
    threshold: float
    left: Split | float
    right: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def of(cls, model: GBTClassificationModel) -> BoostedTrees:
        """Extract the trees from a fitted model, doubling the weights because its margin is half the log odds."""
        weighted = zip(model.trees, model.treeWeights, strict=True)
        return cls(
            tuple(
                _parse_tree(_NODE.finditer(tree.toDebugString), 2 * weight)
                for tree, weight in weighted
            )
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Score a matrix of shape ``(num_features, num_items)``."""
        return sum(
            (_evaluate_tree(tree, features) for tree in self.trees),
            np.zeros(features.shape[1]),
        )

    def as_sql(self, feature_sql: Callable[[int], str]) -> str:
        """Return the log odds as a SQL expression. ``feature_sql`` maps a feature index to its expression."""
        return " + ".join(_tree_to_sql(tree, feature_sql) for tree in self.trees)


def fit_trees(
    examples: DataFrame, rounds: int, depth: int, rate: float, seed: int = 0
) -> BoostedTrees:
    """Fit boosted trees on a bounded DataFrame with a numeric ``features`` array and a ``label`` of 0 or 1."""
    train_df = materialize(
        examples.select(
            array_to_vector(examples["features"]).alias("features"), "label"
        )
    )
    if train_df.isEmpty():
        return BoostedTrees((0.0,))
    booster = GBTClassifier(
        maxIter=rounds, maxDepth=depth, stepSize=rate, minInstancesPerNode=5, seed=seed
    )
    return BoostedTrees.of(booster.fit(train_df.coalesce(_FIT_TASKS)))


def _parse_tree(nodes: Iterator[re.Match], scale: float) -> Split | float:
    feature, threshold, leaf = next(nodes).groups()
    if leaf:
        return scale * float(leaf)
    return Split(
        int(feature),
        float(threshold),
        _parse_tree(nodes, scale),
        _parse_tree(nodes, scale),
    )


def _evaluate_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(node, float):
        return np.float32(node)
    return np.where(
        features[node.feature] <= node.threshold,
        _evaluate_tree(node.left, features),
        _evaluate_tree(node.right, features),
    )


def _tree_to_sql(node: Split | float, feature_sql: Callable[[int], str]) -> str:
    if isinstance(node, float):
        return f"{node!r}D"
    left = _tree_to_sql(node.left, feature_sql)
    right = _tree_to_sql(node.right, feature_sql)
    return f"IF({feature_sql(node.feature)} <= {node.threshold!r}D, {left}, {right})"
