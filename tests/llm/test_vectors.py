"""Tests for the cosine join and top-k search against brute-force implementations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.llm.cosine import cosine_join
from lapsewise.llm.search import quantize, top_k_search
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.made_up import find_connected_components, add_conflicting_columns
from tests.side_by_side import run_all

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<double>"
        ).coalesce(3)
    )


def generate_vectors(dimensions):
    """Generate random points, clusters that straddle the similarity threshold, near duplicates and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(60, dimensions))
    clusters = np.repeat(centres, 8, axis=0) + 0.33 * rng.normal(size=(480, dimensions))
    near_duplicates = centres[0] + 1e-7 * rng.normal(size=(300, dimensions))
    return rng.permutation(
        np.vstack(
            [
                rng.normal(size=(200, dimensions)),
                clusters,
                near_duplicates,
                *[centres[1]] * 50,
            ]
        )
    )


JOIN_CASES = {
    "one cell": (40, {}),
    "many cells": (24, {"cell_rows": 130, "block_dimensions": 5}),
    "more cells than the sample supports": (
        6,
        {"cell_rows": 200, "sample_components": 800, "block_dimensions": 3},
    ),
}
EDGE_CASE_VECTORS = [
    *enumerate(
        [
            *INVALID_VECTORS,
            None,
            [],
            [0.0, 0.0],
            [0.0, 0.0],
            [3.0, 4.0],
            [3e200, 4e200],
            [3e-200, 4e-200],
            [3.0, 4.0, 0.0],
        ]
    ),
    (8, [3.0, 4.0]),
    (8, [-1.0, 0.0]),
    (None, [3.0, 4.0]),
]


@pytest.fixture(scope="module")
def joined(spark):
    inputs = {
        name: (enumerate(generate_vectors(dimensions).tolist()), options)
        for name, (dimensions, options) in JOIN_CASES.items()
    }
    inputs |= {"odd": (EDGE_CASE_VECTORS, {}), "empty": ([], {})}
    return run_all(
        lambda name: cosine_join(
            make_embeddings_df(spark, inputs[name][0]), **inputs[name][1]
        ).collect(),
        inputs,
    )


@pytest.mark.parametrize("name", JOIN_CASES)
def test_cosine_join_finds_each_similar_pair_once(joined, name):
    vectors = generate_vectors(JOIN_CASES[name][0])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert_rows_equal(
        joined[name].result(),
        [
            (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_cosine_join_leaves_invalid_vectors_unmatched_and_ignores_magnitude(joined):
    expected = [
        (
            (vec_id, 2, 8, vec_id == 8)
            if vec_id in (8, 9, 10)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id in range(12)
    ]
    assert_rows_equal(joined["odd"].result(), expected)
    assert joined["empty"].result() == []


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(
                a * b for a, b in zip(vectors[query_id], vectors[vec_id], strict=False)
            )
            for vec_id in vectors
        }
        scores = {
            vec_id: max(min(score, 2**63 - 1), -(2**63))
            for vec_id, score in scores.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], start=1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


RNG = np.random.default_rng(9)
SEARCH_DATASETS = {
    "dense": RNG.normal(size=(150, 12)).tolist(),
    "sparse and full of ties": (
        RNG.integers(-2, 3, size=(150, 30)) * (RNG.random((150, 30)) < 0.1) / 256
    ).tolist(),
    "a third equal": [[1.0, -1.0]] * 50 + RNG.normal(size=(100, 2)).tolist(),
    "beyond 32 and 64 bits": (
        RNG.normal(size=(60, 3)) * 10.0 ** RNG.integers(0, 12, size=(60, 1))
    ).tolist(),
    "few and odd": [[0.5], *INVALID_VECTORS, [], [0.0, 0.0], [1.0, 2.0, 3.0]],
    "empty": [],
}


@pytest.mark.parametrize("name", SEARCH_DATASETS)
def test_top_k_search_matches_brute_force_across_blocks(spark, name):
    rows = list(enumerate(SEARCH_DATASETS[name]))
    rows_with_duplicates = [
        *rows,
        *rows[:2],
        *((None, vector) for _, vector in rows[:1]),
    ]
    vectors_df = make_embeddings_df(spark, rows_with_duplicates).withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    actual_df = top_k_search(
        vectors_df.where("vec_id % 2 = 0"),
        vectors_df,
        k=5,
        skip_own_id=True,
        block_rows=70,
    )
    valid_vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if vector not in INVALID_VECTORS
    }
    assert_rows_equal(
        actual_df,
        brute_force_top_k(
            valid_vectors, [vec_id for vec_id in valid_vectors if vec_id % 2 == 0], 5
        ),
    )
