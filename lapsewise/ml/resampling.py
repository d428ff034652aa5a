"""Resampling for class imbalance. Apply it only to the training split to avoid leaking holdout data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction, random_index
from lapsewise.ml.knn import NEIGHBOURS
from lapsewise.ml.splits import SEED
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.neighbours import nearest_other_points
from lapsewise.operators.numbering import number_rows
from lapsewise.sources.literals import create_small_dataframe

_SYNTHETIC_SCHEMA = "synthetic_id bigint, is_churn int, base_msno string, neighbour_msno string, step double, features array<double>"


@dataclass(frozen=True)
class ClassBalance:
    """The minority label (1 on a tie) and the row counts of the minority and majority classes."""

    rare_label: int
    minority: int
    majority: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassBalance:
        """Count the rows in each class."""
        negatives, positives = labelled_df.agg(
            *(F.count_if(F.col("is_churn") == label) for label in (0, 1))
        ).first()
        return (
            cls(1, positives, negatives)
            if positives <= negatives
            else cls(0, negatives, positives)
        )


def undersample(
    labelled_df: DataFrame, seed: int = SEED, key: str = "msno"
) -> DataFrame:
    """Add ``copies``, the number of times each member appears in a balanced sample.

    The sample contains every minority member once, plus an equal number of majority rows sampled uniformly with
    replacement.
    """
    balance = ClassBalance.of(labelled_df)
    is_minority = F.col("is_churn") == balance.rare_label
    majority_df = number_rows(
        labelled_df.where(~is_minority).select(key), [key], "place"
    )
    draws_df = labelled_df.sparkSession.range(balance.minority)
    counts_df = draws_df.groupBy(
        random_index("id", balance.majority, seed, "undersample").alias("place")
    ).count()
    joined_df = labelled_df.join(majority_df.join(counts_df, "place"), key, "left")
    return joined_df.select(
        *labelled_df.columns,
        F.coalesce("count", is_minority.cast("bigint")).alias("copies"),
    )


def smote(
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    k: int = NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate the synthetic minority rows needed to balance a design matrix (SMOTE; Chawla et al., 2002).

    Each row interpolates, by a uniform random ``step``, between a random minority member and one of its ``k``
    nearest minority neighbours. ``features`` follows the order of ``feature_cols``. The result is empty if the
    minority class has fewer than two members.
    """
    spark = labelled_df.sparkSession
    balance = ClassBalance.of(labelled_df)
    if balance.minority < 2:
        return create_small_dataframe(spark, [], _SYNTHETIC_SCHEMA)
    minority_df = labelled_df.where(F.col("is_churn") == balance.rare_label)
    points_df = number_rows(
        minority_df.select("new_id", "msno", F.array(*feature_cols).alias("point")),
        ["new_id"],
        "id",
    )
    draws_df = spark.range(balance.majority - balance.minority).select(
        F.col("id").alias("synthetic_id"),
        random_index("id", balance.minority, seed, "base").alias("id"),
        (random_index("id", min(k, balance.minority - 1), seed, "neighbour") + 1).alias(
            "neighbour_no"
        ),
        random_fraction("id", seed, "step").alias("step"),
    )
    pairs_df = draws_df.join(
        nearest_other_points(points_df, k), ["id", "neighbour_no"]
    ).join(points_df, "id")
    neighbours_df = points_df.select(
        *(F.col(name).alias(f"neighbour_{name}") for name in ("id", "msno", "point"))
    )
    interpolated = F.zip_with(
        "point",
        "neighbour_point",
        lambda base, other: base + F.col("step") * (other - base),
    )
    return join_lookup(pairs_df, neighbours_df, "neighbour_id").select(
        "synthetic_id",
        F.lit(balance.rare_label).alias("is_churn"),
        F.col("msno").alias("base_msno"),
        "neighbour_msno",
        "step",
        interpolated.alias("features"),
    )
