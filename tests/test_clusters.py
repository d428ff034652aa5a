"""Tests for listening segmentation against a NumPy k-means reference implementation."""

import numpy as np
import pytest

from lapsewise.jobs.feature_tables import ListeningSummary, centres_path
from lapsewise.jobs.segmentation import profile_segments
from lapsewise.ml.clusters import Centroids, cluster_usage
from lapsewise.plans.segments import usage_cluster_sweep
from lapsewise.plans.study import Study
from lapsewise.snapshots import TRAIN_SNAPSHOT, months_ending
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal


def squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def converged_cost(points, k, rng):
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < k:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.r_[
            centroids, points[rng.choice(len(points), 1, p=weights / weights.sum())]
        ]
    for _ in range(100):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[nearest == cluster_id].mean(axis=0)
                for cluster_id in np.unique(nearest)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.fixture(scope="module")
def segments(spark, medium_dir, tmp_path_factory):
    study = Study(spark, medium_dir)
    output_dir = str(tmp_path_factory.mktemp("segments"))
    listening = ListeningSummary.of(study.rekeyed_logs(TRAIN_SNAPSHOT), TRAIN_SNAPSHOT)
    profile = profile_segments(
        listening, study.id_map, study.table("train_v2"), output_dir
    ).collect()
    return (
        spark.read.parquet(f"{output_dir}/assignments").toPandas(),
        Centroids.load(spark, centres_path(output_dir)),
        profile,
    )


def test_members_are_assigned_to_nearest_saved_centroid(segments):
    members, centroids, _ = segments
    distances = squared_distances(np.stack(members.series), np.array(centroids.points))
    assert members.cluster9.tolist() == distances.argmin(axis=1).tolist()
    assert members.squared_distance.tolist() == pytest.approx(
        distances.min(axis=1).tolist()
    )


def test_clustering_cost_is_close_to_best_of_ten_reference_runs(segments):
    members = segments[0]
    rng = np.random.default_rng(0)
    points = np.stack(members.series)
    means = np.array(
        [points[members.cluster9 == cluster_id].mean(axis=0) for cluster_id in range(9)]
    )
    assert (
        squared_distances(points, means).argmin(axis=1) == members.cluster9
    ).mean() > 0.97
    assert members.squared_distance.sum() < 1.08 * min(
        converged_cost(points, 9, rng) for _ in range(10)
    )


def test_segment_profile_matches_saved_assignments(segments):
    members, _, profile = segments
    expected = []
    for cluster_id, group in members.groupby("cluster9"):
        cluster_stats = len(group), int(group.is_churn.count()), group.is_churn.mean()
        for month, values in zip(
            months_ending(TRAIN_SNAPSHOT, 26), np.stack(group.series).T, strict=True
        ):
            expected.append(
                (
                    cluster_id,
                    month,
                    *cluster_stats,
                    values.mean(),
                    *np.quantile(values, [0.25, 0.75]),
                )
            )
    assert_rows_equal(profile, expected)


def test_cluster_usage_handles_fewer_distinct_series_than_clusters(spark):
    series_df = create_small_dataframe(
        spark,
        [(i, [float(i % 2), 0.0]) for i in range(6)],
        "new_id bigint, series array<double>",
    )
    assigned = (
        cluster_usage(series_df, "new_id")
        .assign(series_df)
        .select("new_id", "cluster9", "squared_distance")
    )
    assert_rows_equal(assigned, [(i, i % 2, 0.0) for i in range(6)])


def test_cluster_sweep_covers_all_listeners_for_every_k(spark, small_dir):
    clusters = usage_cluster_sweep(spark, small_dir).toPandas()
    totals = clusters.groupby("k").agg(
        {"members": "sum", "within_ss": "sum", "cluster_no": "max"}
    )
    assert list(totals.index) == list(range(3, 10))
    assert totals.members.nunique() == 1 and (totals.cluster_no < totals.index).all()
    assert totals.within_ss[9] < totals.within_ss[3]
