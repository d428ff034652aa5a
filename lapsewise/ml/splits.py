"""Holdout splits and folds that depend only on the seed and the members, not on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction, random_order
from lapsewise.operators.numbering import number_rows

SEED = 27


def split(
    df: DataFrame,
    share: float = 0.2,
    seed: int = SEED,
    name: str = "holdout",
    key: str = "msno",
) -> DataFrame:
    """Add ``split``, assigning each member to ``name`` with probability ``share`` and to ``train`` otherwise."""
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")
    return df.withColumn(
        "split",
        F.when(random_fraction(key, seed, name) < share, name).otherwise("train"),
    )


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows that ``split`` assigned to the training set."""
    return df.where(F.col("split") == "train")


def assign_stratified_folds(
    df: DataFrame, num_folds: int, seed: int = SEED, key: str = "msno"
) -> DataFrame:
    """Add a 0-based ``fold``, assigned round-robin in random order so each class's fold counts differ by at most 1."""
    numbered_df = number_rows(
        df, ["is_churn", random_order(key, seed, "folds"), key], "fold"
    )
    return numbered_df.withColumn("fold", (F.col("fold") % num_folds).cast("int"))
