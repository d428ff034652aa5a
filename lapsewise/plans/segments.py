"""Queries that cluster listeners by their monthly listening patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.jobs.segmentation import (
    assign_segments,
    profile_segments,
    sweep_segment_counts,
)
from lapsewise.plans.study import ALL_DATES, Study
from lapsewise.snapshots import TRAIN_SNAPSHOT
from lapsewise.sources.scratch import new_scratch_path


def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's cluster at the training snapshot and the squared distance to its centroid."""
    study = Study(spark, data_dir)
    listening = study.listening(TRAIN_SNAPSHOT)
    assignments = assign_segments(
        listening, study.id_map, new_scratch_path(spark, "segments")
    )
    return assignments.select("msno", "cluster9", "squared_distance")


def usage_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, churn rate, and the mean and quartiles of log listening seconds per cluster and month."""
    study = Study(spark, data_dir)
    listening = study.listening(TRAIN_SNAPSHOT)
    return profile_segments(
        listening,
        study.id_map,
        study.table("train_v2"),
        new_scratch_path(spark, "segments"),
    )


def usage_cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster sizes, churn rates and compactness for k from 3 to 9."""
    study = Study(spark, data_dir)
    return sweep_segment_counts(
        study.repaired_logs(ALL_DATES), study.train.rows, "new_id"
    )
