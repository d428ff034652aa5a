"""Global consecutive row numbering without shuffling the data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_column``. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row count of the
    preceding partitions. Spark samples the range boundaries randomly, so the data is checkpointed first to fix them.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, next_number = [], start
    for partition_id, min_id, row_count in sorted(
        numbered.groupBy("_range").agg(F.min(output_column), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_number - min_id))
        next_number += row_count
    offsets_df = F.broadcast(
        create_small_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    return numbered.join(offsets_df, "_range").select(
        *df.columns, (F.col(output_column) + F.col("_shift")).alias(output_column)
    )
