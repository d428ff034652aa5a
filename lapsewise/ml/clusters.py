"""Listening segmentation: k-means clustering of members' monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.listening import CLUSTERS
from lapsewise.ml.training import checkpoint_deterministically
from lapsewise.operators.quantiles import quantile_table
from lapsewise.parallel import map_concurrently
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.outputs import write_parquet

SEED = 0
MAX_ITERATIONS = 300
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Centroids:
    """Fitted centroids, numbered in ascending order of listening activity."""

    points: list[list[float]]

    def assign(self, df: DataFrame, output_col: str = "cluster9") -> DataFrame:
        """Add the index of the centroid nearest to each ``series``, and the ``squared_distance`` to it.

        Both are null if the series contains a null or its length differs from that of the centroids.
        """
        centroids = np.array(self.points) if self.points else np.zeros((0, 0))

        def squared_distances(series: pa.Array) -> pa.Array:
            is_valid = series.is_valid().to_numpy(zero_copy_only=False)
            values = (
                series.flatten().to_numpy().reshape(is_valid.sum(), centroids.shape[1])
            )
            totals = np.zeros((len(values), len(centroids)))
            for sample_coords, centroid_coords in zip(
                values.T, centroids.T, strict=True
            ):
                totals += np.square(sample_coords[:, None] - centroid_coords)
            return pa.ListArray.from_arrays(
                np.append(0, is_valid.cumsum()) * len(centroids), totals.ravel()
            )

        is_complete = (F.size("series") == centroids.shape[1]) & F.isnotnull(
            F.get(F.sort_array("series"), 0)
        )
        valid_series = F.when(is_complete, F.col("series").cast("array<double>"))
        distances = F.arrow_udf(squared_distances, "array<double>")(valid_series)
        min_dist = F.array_min("_distances")
        columns = {
            output_col: (F.array_position("_distances", min_dist) - 1).cast("int"),
            "squared_distance": min_dist,
        }
        return (
            df.withColumn("_distances", distances)
            .withColumns(columns)
            .drop("_distances")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids to a small Parquet table, so that later snapshots can be assigned to them."""
        write_parquet(
            create_small_dataframe(
                spark, enumerate(self.points), "cluster_no int, centre array<double>"
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centroids:
        """Load centroids written by ``save``."""
        return cls(
            [centroid for _, centroid in sorted(spark.read.parquet(path).collect())]
        )


def fit_centres(
    df: DataFrame,
    key: str,
    k_values: Sequence[int],
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> list[Centroids]:
    """Run k-means on the unscaled ``series`` column of a materialized table, once for each of ``k_values``.

    A run has converged when no centroid moves further than ``tolerance``.
    """
    if not (num_rows := df.count()):
        return [Centroids([]) for _ in k_values]
    points = checkpoint_deterministically(
        df.select(key, array_to_vector("series").alias("features")), [key], num_rows
    )

    def fit_kmeans(k: int) -> Centroids:
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=tolerance).fit(
            points
        )
        return Centroids(
            sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)
        )

    return map_concurrently(df.sparkSession, fit_kmeans, k_values)


def cluster_usage(
    curves: DataFrame, key: str, k: int = CLUSTERS, seed: int = SEED
) -> Centroids:
    """Fit listening segment centroids on a materialized ``listening_curves`` table."""
    return fit_centres(curves, key, [k], seed)[0]


def segment_size_aggregates() -> list[Column]:
    """Return aggregates for the member count, labelled count and churn rate. ``is_churn`` may be null."""
    return [
        F.count("*").alias("members"),
        F.count("is_churn").alias("labelled"),
        F.avg("is_churn").alias("churn_rate"),
    ]


def cluster_profile(assignments: DataFrame, months: Sequence[int]) -> DataFrame:
    """Compute the size, churn rate, and mean and exact quartiles of ``logsecs`` for each cluster and month.

    ``assignments`` has one row per member, with ``series``, ``cluster9`` and a nullable ``is_churn``.
    """
    keys = ["cluster9", "year_month"]
    monthly_values = F.arrays_zip(
        F.lit(list(months)).alias("year_month"), F.col("series").alias("logsecs")
    )
    monthly_df = assignments.select("cluster9", "is_churn", F.inline(monthly_values))
    quartiles = quantile_table(
        monthly_df, keys, {"q1": ("logsecs", 0.25), "q3": ("logsecs", 0.75)}
    )
    return (
        monthly_df.groupBy(*keys)
        .agg(*segment_size_aggregates(), F.avg("logsecs").alias("mean_logsecs"))
        .join(quartiles, keys)
    )
