"""Operators to union, filter, replicate and sample rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_order
from lapsewise.operators.skew import shuffle_partitions

_COPIES_PER_CHUNK = 50_000


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_with_source(
    batches: Mapping[str | int | date, DataFrame], source_column: str
) -> DataFrame:
    """Union batches, prepending ``source_column`` to identify the batch each row came from."""
    return union_batches(
        *(
            batch.select(F.lit(name).alias(source_column), "*")
            for name, batch in batches.items()
        )
    )


def as_of(df: DataFrame, date_column: str, snapshot: date) -> DataFrame:
    """Return rows dated on or before the snapshot date. Rows with a null date are dropped."""
    return df.where(F.col(date_column) <= F.lit(snapshot))


def repeat_rows(
    df: DataFrame, count_column: str, index_column: str = "copy_no"
) -> DataFrame:
    """Repeat each row ``count_column`` times, replacing that column with a zero-based ``index_column``.

    Large repeat counts are split into chunks and repartitioned to spread the work across tasks.
    """
    last_index = F.col(count_column).cast("bigint") - 1
    chunks = df.where(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_CHUNK)))
    )
    partitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (_COPIES_PER_CHUNK - 1), last_index)
    )
    return partitioned.withColumn(index_column, F.explode(indices)).drop(
        count_column, "_first"
    )


def preview(
    df: DataFrame,
    order_by: list[Column | str],
    n: int = 5,
    row_number_column: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1. Each task keeps only its local top ``n``."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_column), "*"
    )


def sample_members(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` distinct members uniformly, regardless of their row counts, and return ``(draw_no, key)``."""
    return preview(
        df.select(key).distinct(),
        [random_order(key, seed, "members"), key],
        n,
        "draw_no",
    )
