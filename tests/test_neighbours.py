"""Tests for the k-nearest-neighbour join against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import GroupedData

from lapsewise.ml.knn import as_points, knn_classify
from lapsewise.operators.neighbours import (
    approximate_neighbours,
    nearest_neighbours,
    nearest_other_points,
)
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.side_by_side import run_all

RNG = np.random.default_rng(2)
POINT_DATASETS = {
    "scattered": RNG.normal(size=(700, 4)) * [100, 10, 1, 0.1],
    "on a grid, full of ties": RNG.integers(0, 5, size=(700, 3)).astype(float),
    "a third identical": np.r_[np.zeros((250, 2)), RNG.normal(size=(450, 2))],
    "close together, far from the origin": 1e9 + RNG.integers(0, 40, size=(700, 2)),
    "with isolated points": np.r_[
        RNG.normal(size=(690, 3)), RNG.normal(size=(10, 3)) * 1e7
    ],
}


def points(spark, matrix):
    return create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, point array<double>"
    )


def brute_force_knn(queries, candidates, k, skip_self=False):
    for query_id, point in enumerate(queries):
        distances = np.sqrt(np.square(candidates - point).sum(axis=1))
        ranked_ids = [
            int(idx)
            for idx in np.argsort(distances, kind="stable")
            if not (skip_self and idx == query_id)
        ]
        yield from (
            (query_id, idx, float(distances[idx]), rank)
            for rank, idx in enumerate(ranked_ids[:k], start=1)
        )


@pytest.fixture(scope="module")
def searched(spark):
    def run_search(dataset_name):
        shuffled = np.random.default_rng(0).permutation(POINT_DATASETS[dataset_name])
        queries = shuffled[:200]
        candidates = shuffled[200:]
        neighbours = nearest_neighbours(
            points(spark, queries),
            points(spark, candidates),
            5,
            cell_rows=8,
            block_rows=20,
        )
        return neighbours.collect(), brute_force_knn(queries, candidates, 5)

    return run_all(run_search, POINT_DATASETS)


@pytest.mark.parametrize("cloud", POINT_DATASETS)
def test_blocked_join_is_exact_with_two_pivot_levels(searched, cloud):
    assert_rows_equal(*searched[cloud].result())


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    queries = POINT_DATASETS["scattered"][:4]
    candidates = POINT_DATASETS["scattered"][4 : 4 + count]
    neighbours = nearest_neighbours(
        points(spark, queries), points(spark, candidates), 5
    )
    assert_rows_equal(neighbours, brute_force_knn(queries, candidates, 5))


def test_excludes_self_matches_even_with_duplicate_points(spark):
    dataset = POINT_DATASETS["a third identical"][230:300]
    assert_rows_equal(
        nearest_other_points(points(spark, dataset), 3),
        brute_force_knn(dataset, dataset, 3, skip_self=True),
    )


def test_default_probes_give_high_recall_on_member_features(design):
    train, test = (
        as_points(design.cohort(name), design.features) for name in ("train", "test")
    )
    candidates = np.array([row.point for row in train.collect()])
    kth_distances = {
        row.id: np.sort(np.linalg.norm(candidates - row.point, axis=1))[4]
        for row in test.collect()
    }
    neighbours = approximate_neighbours(test, train, 5).collect()
    assert len(neighbours) == 5 * len(kth_distances)
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in neighbours])
        > 0.95
    )


def test_probe_count_increases_when_recall_is_low(spark):
    queries, candidates = np.random.default_rng(3).normal(size=(2, 3000, 18))
    kth_distances = [
        np.sort(np.linalg.norm(candidates - point, axis=1))[4] for point in queries
    ]
    neighbours = approximate_neighbours(
        points(spark, queries), points(spark, candidates), 5
    ).collect()
    assert (
        len({(row.id, row.neighbour_id) for row in neighbours})
        == len(neighbours)
        == 5 * len(queries)
    )
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in neighbours])
        >= 0.9
    )


@pytest.fixture
def queries_sent(monkeypatch):
    """Record the number of query rows, including replicas, shuffled each time an index level is searched."""
    counts, original_cogroup = [], GroupedData.cogroup

    def spy_cogroup(grouped_queries, grouped_candidates):
        counts.append(sum(row["count"] for row in grouped_queries.count().collect()))
        return original_cogroup(grouped_queries, grouped_candidates)

    monkeypatch.setattr(GroupedData, "cogroup", spy_cogroup)
    return counts


@pytest.mark.parametrize("search", [approximate_neighbours, nearest_neighbours])
def test_query_is_shuffled_once_per_region_not_per_cell(spark, queries_sent, search):
    queries = POINT_DATASETS["scattered"][:100]
    candidates = POINT_DATASETS["scattered"][100:300]
    assert search(
        points(spark, queries), points(spark, candidates), 5, cell_rows=8
    ).count() == 5 * len(queries)
    indexing_count, *search_counts = queries_sent
    assert (indexing_count, max(search_counts)) == (len(candidates), len(queries))


def test_join_is_exact_across_regions_with_three_pivot_levels(spark):
    queries, candidates = np.split(
        np.random.default_rng(5).normal(size=(1200, 3)), [60]
    )
    neighbours = nearest_neighbours(
        points(spark, queries), points(spark, candidates), 2, cell_rows=1, block_rows=50
    )
    assert_rows_equal(neighbours, brute_force_knn(queries, candidates, 2))


@pytest.mark.parametrize(("asking", "offered"), [(0, 3), (4, 0), (1, 3)])
def test_approximate_search_handles_empty_and_tiny_inputs(spark, asking, offered):
    queries = POINT_DATASETS["scattered"][:asking]
    candidates = POINT_DATASETS["scattered"][4 : 4 + offered]
    neighbours = approximate_neighbours(
        points(spark, queries), points(spark, candidates), 5
    )
    assert_rows_equal(neighbours, brute_force_knn(queries, candidates, 5))


def test_approximate_search_returns_k_neighbours_for_isolated_points(spark):
    df = points(spark, POINT_DATASETS["with isolated points"][660:])
    assert approximate_neighbours(df, df, 5, probes=1, cell_rows=1).count() == 5 * 40


@pytest.mark.parametrize(
    ("weights", "expected"), [("uniform", [0.5, 0.5]), ("distance", [0.25, 1.0])]
)
def test_knn_classify_supports_uniform_and_distance_weights(spark, weights, expected):
    schema = "new_id bigint, is_churn int, x double"
    train = create_small_dataframe(
        spark, [(0, 0, 0.0), (1, 1, 4.0), (2, 1, 50.0)], schema
    )
    test = create_small_dataframe(spark, [(7, None, 1.0), (8, None, 4.0)], schema)
    scored = knn_classify(train, test, ["x"], k=2, weights=weights).select(
        "new_id", "probability", "farthest_distance"
    )
    assert_rows_equal(scored, zip([7, 8], expected, [3.0, 4.0], strict=True))
