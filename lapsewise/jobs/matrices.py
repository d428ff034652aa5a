"""Build member-by-month matrices of the sums and medians of listening seconds, songs and distinct songs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.monthly import (
    USAGE_MEASURES,
    monthly_series,
    monthly_usage,
    months_present,
    unpivot_months,
)
from lapsewise.parallel import map_concurrently
from lapsewise.sources.csv_files import read_csv, read_header, write_csv
from lapsewise.sources.files import join_path
from lapsewise.sources.scratch import materialize

STATISTICS = tuple(
    f"{measure}_{statistic}"
    for measure in USAGE_MEASURES
    for statistic in ("sum", "median")
)


def write_monthly_matrices(
    repaired_logs: DataFrame,
    key: str,
    folder: str,
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Write one CSV matrix per statistic, such as ``secs_median``, and return all values in long format."""
    measures = {
        name: USAGE_MEASURES[name]
        for name in (statistic.partition("_")[0] for statistic in statistics)
    }
    monthly_df = materialize(
        monthly_usage(repaired_logs, key, measures).select(
            key, "year_month", *statistics
        )
    )
    months = months_present(monthly_df)
    series_df = materialize(build_monthly_series(monthly_df, key, statistics, months))

    def write_matrix(statistic: str) -> None:
        month_exprs = (
            f"series[{index}].{statistic} AS `{month}`"
            for index, month in enumerate(months)
        )
        write_csv(series_df.selectExpr(key, *month_exprs), join_path(folder, statistic))

    map_concurrently(repaired_logs.sparkSession, write_matrix, statistics)
    return monthly_df


def build_monthly_series(
    monthly_df: DataFrame, key: str, statistics: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Build each member's monthly ``series`` of all statistics, so every matrix can be projected from one shuffle."""
    return monthly_series(
        monthly_df.withColumn("cell", F.struct(*statistics)).repartition(key),
        key,
        "cell",
        months,
    )


def read_matrix_cells(spark: SparkSession, folder: str, statistic: str) -> DataFrame:
    """Read a matrix keyed by ``new_id`` and unpivot it to one row per cell. Months are taken from the CSV header."""
    path = join_path(folder, statistic)
    schema = {
        name: "bigint" if name == "new_id" else "double"
        for name in read_header(spark, path)
    }
    return unpivot_months(read_csv(spark, path, schema), "new_id", statistic)
