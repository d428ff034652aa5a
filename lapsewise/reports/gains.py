"""Cumulative gains and lift analysis for campaigns that target the highest-scoring members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.numbering import number_rows

DECILES = 10


def add_deciles(scored_df: DataFrame, key: str) -> DataFrame:
    """Add a ``decile`` column, where 1 is the top 10% of members by ``probability``. Ties are broken by key."""
    ranked_df = number_rows(scored_df, [F.desc("probability"), key], "decile")
    return ranked_df.withColumn(
        "decile",
        F.expr(f"CAST({DECILES} * decile DIV {max(scored_df.count(), 1)} + 1 AS INT)"),
    )


def gains_table(deciles_df: DataFrame) -> DataFrame:
    """Compute each decile's score statistics, churn rate, lift and cumulative share of churners captured."""
    decile_stats = deciles_df.groupBy("decile").agg(
        F.count("*").alias("members"),
        F.sum("is_churn").alias("churners"),
        F.min("probability").alias("min_probability"),
        F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"),
        F.avg("is_churn").alias("churn_rate"),
    )
    total_members, total_churners = (
        F.sum(name).over(Window.partitionBy()) for name in ("members", "churners")
    )
    return decile_stats.select(
        "*",
        F.try_divide("churn_rate", total_churners / total_members).alias("lift"),
        F.try_divide(
            F.sum("churners").over(Window.orderBy("decile")), total_churners
        ).alias("captured_share"),
    )
