"""Tests for binning assembled feature vectors and finding leaf indices."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lapsewise.ml.binning import (
    BINS,
    build_binned_blocks,
    to_feature_major_matrix,
    find_leaf_indices,
    features_as_struct,
)

VECTORS = [
    Vectors.sparse(4, {2: 5.0}),
    Vectors.dense(1, 0, -3, 4),
    Vectors.sparse(4, {}),
    Vectors.dense(2, 2, 2, 2),
]


@pytest.mark.parametrize("vectors", [VECTORS, VECTORS[::-1], VECTORS[2:3]])
def test_vectors_are_binned_without_upfront_densification(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), ["key", "features"])
    matrix = np.array([vector.toArray() for vector in vectors]).T
    edges = [[0.5, 1.0], [], [-1.0, 2.0, 3.0], [4.0]]
    arrow_features = (
        df.select(features_as_struct()).toArrow()["inputs"].combine_chunks()
    )
    assert len(arrow_features.field("values").flatten()) < matrix.size
    assert to_feature_major_matrix(arrow_features).tolist() == matrix.tolist()
    ((_, _, bins),) = build_binned_blocks(
        df, len(vectors), F.col("key"), F.lit(0), edges
    ).collect()
    assert bins.tolist() == [
        np.searchsorted(*pair).tolist() for pair in zip(edges, matrix, strict=True)
    ]


@pytest.mark.parametrize("kind", [np.uint8, float])
def test_find_leaf_indices_handles_unbalanced_tree(kind):
    split_features = np.array([0, *[-1, 0] * 22, -1, -1])
    thresholds = (np.arange(len(split_features)) // 2).astype(kind)
    leaves = find_leaf_indices(
        np.arange(BINS, dtype=kind)[None], split_features, thresholds
    )
    assert leaves.tolist() == [
        min(2 * value + 1, len(split_features) - 1) for value in range(BINS)
    ]
