"""Skew-tolerant row numbers and lagged values per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.operators.rows import repeat_rows
from lapsewise.operators.skew import detect_hot_keys
from lapsewise.sources.scratch import materialize

Order = Sequence[Column | str]


def order_history(
    df: DataFrame,
    key: str,
    order_by: Order,
    position_col: str,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per key as ``position_col``, and ``previous_<column>`` for each column in ``previous``.

    Equivalent to ``row_number`` and ``lag`` over a window, except that hot keys are spread across tasks.
    ``order_by`` lists ascending sort keys on which only identical rows may tie.
    """
    is_hot = detect_hot_keys(df, [key])
    if is_hot is None:
        return _order_in_one_window(df, key, order_by, position_col, previous)
    non_hot_df = _order_in_one_window(
        df.where(~is_hot), key, order_by, position_col, previous
    )
    return non_hot_df.unionByName(
        _order_in_range_partitions(
            df.where(is_hot), key, order_by, position_col, previous
        )
    )


def _order_in_one_window(
    df: DataFrame, key: str, order_by: Order, position_col: str, previous: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order_by)
    return df.select(
        "*",
        F.row_number().over(window).cast("bigint").alias(position_col),
        *(F.lag(name).over(window).alias(f"previous_{name}") for name in previous),
    )


def _order_in_range_partitions(
    df: DataFrame, key: str, order_by: Order, position_col: str, previous: Sequence[str]
) -> DataFrame:
    """Deduplicate and range-partition the rows, apply the window per partition, then restore the duplicates.

    Each partition needs only the row count and last row of the preceding partitions for the same key. This
    boundary table has at most one row per hot key plus one per partition.
    """
    deduped_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_order", F.struct(*order_by))
    )
    partitioned_df = materialize(
        deduped_df.repartitionByRange(key, "_order").withColumn(
            "_no", F.spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumns(
        {"_slice": F.struct(key, "_no"), "_row": F.struct("_copies", *previous)}
    )

    key_window = Window.partitionBy(F.col("_slice")[key]).orderBy("_slice")
    totals_df = partitioned_df.groupBy("_slice").agg(
        F.sum("_copies").alias("_rows"), F.max_by("_row", "_order").alias("_last")
    )
    boundaries_df = totals_df.select(
        "_slice",
        (F.sum("_rows").over(key_window) - F.col("_rows")).alias("_rows_before"),
        F.lag("_last").over(key_window).alias("_row_before"),
    )

    partition_window = Window.partitionBy("_slice").orderBy("_order")
    with_offsets_df = partitioned_df.join(F.broadcast(boundaries_df), "_slice").select(
        *df.columns,
        "_copies",
        (
            F.col("_rows_before")
            + F.sum("_copies").over(partition_window)
            - F.col("_copies")
        ).alias("_rows_before"),
        F.coalesce(F.lag("_row").over(partition_window), "_row_before").alias(
            "_row_before"
        ),
    )

    def get_previous_value(name: str) -> Column:
        return F.when(F.col("_copy_no") == 0, F.col("_row_before")[name]).otherwise(
            F.col(name)
        )

    return repeat_rows(with_offsets_df, "_copies", "_copy_no").select(
        *df.columns,
        (F.col("_rows_before") + F.col("_copy_no") + 1).alias(position_col),
        *(get_previous_value(name).alias(f"previous_{name}") for name in previous),
    )
