"""Shared helpers for embedding operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_vectors(df: DataFrame, id_col: str, vector: Column) -> DataFrame:
    """Return one ``vector`` per ``id``, keeping the maximum among duplicates and dropping null ids."""
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector")
    ).dropna(subset="id")
    return vectors_df.groupBy("id").agg(F.max("vector").alias("vector"))


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )
