"""K-nearest-neighbour search and classification against labelled members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import join_lookup
from lapsewise.operators.neighbours import approximate_neighbours, nearest_neighbours

NEIGHBOURS = 5


def as_points(
    df: DataFrame, feature_cols: Sequence[str], id_col: str = "new_id"
) -> DataFrame:
    """Convert a design matrix to the ``(id, point)`` schema of the neighbour join. Features are not scaled."""
    return df.select(F.col(id_col).alias("id"), F.array(*feature_cols).alias("point"))


def find_similar_members(
    train_df: DataFrame,
    query_df: DataFrame,
    feature_cols: Sequence[str],
    detail_cols: Sequence[str],
    k: int = NEIGHBOURS,
    exact: bool = True,
    train_id: str = "new_id",
) -> DataFrame:
    """Return the ``k`` nearest training rows per query ``new_id``, with ``detail_cols`` as ``neighbour_<column>``.

    ``train_id`` uniquely identifies the training rows and breaks ties.
    """
    search_fn = nearest_neighbours if exact else approximate_neighbours
    pairs_df = search_fn(
        as_points(query_df, feature_cols),
        as_points(train_df, feature_cols, train_id),
        k,
    )
    details = (F.col(name).alias(f"neighbour_{name}") for name in detail_cols)
    enriched_df = join_lookup(
        pairs_df,
        train_df.select(F.col(train_id).alias("neighbour_id"), *details),
        "neighbour_id",
    )
    return enriched_df.withColumnRenamed("id", "new_id")


def knn_classify(
    train_df: DataFrame,
    query_df: DataFrame,
    feature_cols: Sequence[str],
    k: int = NEIGHBOURS,
    weights: str = "uniform",
    train_id: str = "new_id",
) -> DataFrame:
    """Add ``probability`` (the churn rate of each row's ``k`` nearest training rows) and ``farthest_distance``.

    ``weights="distance"`` uses inverse distance weighting. If a row has exact matches, only those then contribute.
    """
    label = F.col("neighbour_is_churn")
    distance = F.col("distance")
    weight = F.try_divide(F.lit(1), distance)
    vote_exprs = {
        "uniform": F.avg(label),
        "distance": F.coalesce(
            F.avg(F.when(distance == 0, label)), F.sum(label * weight) / F.sum(weight)
        ),
    }
    if weights not in vote_exprs:
        raise ValueError(f"weights must be one of {list(vote_exprs)}")
    neighbours = find_similar_members(
        train_df, query_df, feature_cols, ["is_churn"], k, train_id=train_id
    ).groupBy("new_id")
    predictions_df = neighbours.agg(
        vote_exprs[weights].alias("probability"),
        F.max(distance).alias("farthest_distance"),
    )
    return query_df.join(predictions_df, "new_id")
