"""Segment members by listening behaviour and profile the resulting clusters."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.features.listening import CLUSTERS, CURVE_MONTHS
from lapsewise.features.monthly import (
    SECONDS_ONLY,
    monthly_series,
    monthly_usage,
    months_present,
)
from lapsewise.jobs.feature_tables import ListeningSummary, write_centres
from lapsewise.ml.clusters import cluster_profile, fit_centres, segment_size_aggregates
from lapsewise.operators.joins import assemble_features
from lapsewise.operators.rows import union_with_source
from lapsewise.snapshots import months_ending
from lapsewise.sources.files import join_path
from lapsewise.sources.outputs import write_table
from lapsewise.sources.scratch import materialize

log = logging.getLogger(__name__)

SWEEP_SIZES = range(3, CLUSTERS + 1)


def assign_segments(
    summary: ListeningSummary, id_map: DataFrame, folder: str
) -> DataFrame:
    """Fit and save the centroids, and return each listener's keys, ``series`` and nearest centroid."""
    return write_centres(summary, folder).assign(summary.curves).join(id_map, "new_id")


def profile_segments(
    summary: ListeningSummary, id_map: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Write each listener's segment to ``assignments`` and return monthly segment profiles built from that table."""
    labelled_df = assemble_features(
        assign_segments(summary, id_map, folder), labels, key="msno"
    )
    assignments = write_table(labelled_df, join_path(folder, "assignments"), force=True)
    return cluster_profile(assignments, months_ending(summary.snapshot, CURVE_MONTHS))


def sweep_segment_counts(
    repaired_logs: DataFrame,
    labels: DataFrame,
    key: str,
    k_values: Sequence[int] = SWEEP_SIZES,
) -> DataFrame:
    """Cluster members by monthly median seconds for each ``k``; return sizes and within-cluster sums of squares."""
    monthly_seconds = materialize(monthly_usage(repaired_logs, key, SECONDS_ONLY))
    series_df = monthly_series(
        monthly_seconds, key, "secs_median", months_present(monthly_seconds), empty=0.0
    )
    members = materialize(
        assemble_features(series_df, labels.select(key, "is_churn"), key=key)
    )
    assignments_by_k = {}
    for k, centroids in zip(k_values, fit_centres(members, key, k_values), strict=True):
        log.info("centres for k = %d: %s", k, centroids.points)
        assignments_by_k[k] = centroids.assign(members, "cluster_no")
    clusters = union_with_source(assignments_by_k, "k").groupBy("k", "cluster_no")
    return clusters.agg(
        *segment_size_aggregates(), F.sum("squared_distance").alias("within_ss")
    )
