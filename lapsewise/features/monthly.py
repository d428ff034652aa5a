"""Listening aggregates by member and calendar month.

Monthly values are kept in long format, one row per member and month with log data, and pivoted only for output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.dates import year_month
from lapsewise.operators.quantiles import aggregate_with_medians

# Maps each monthly matrix measure to its source column in the repaired log.
SECONDS_ONLY = {"secs": "total_secs"}
USAGE_MEASURES = {**SECONDS_ONLY, "songs": "total_songs", "unq": "num_unq"}


def with_month(logs_df: DataFrame) -> DataFrame:
    """Add ``year_month``, which is null when ``log_date`` is null."""
    return logs_df.withColumn("year_month", year_month(F.col("log_date")))


def _day_bit(epoch_day: Column) -> Column:
    """Return a single-bit mask for a day. The shift is modulo 64, so each day of a month maps to a distinct bit."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), epoch_day)


def day_bits() -> Column:
    """Aggregate a month's distinct log dates into a bitmask, which is much cheaper than collecting a set."""
    return F.bit_or(_day_bit(F.unix_date("log_date")))


def monthly_usage(
    logs_df: DataFrame,
    key: str,
    measures: Mapping[str, str] = USAGE_MEASURES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute any ``extra_aggs``, then ``<measure>_sum`` and the exact ``<measure>_median``, per member and month."""
    sums = [F.sum(column).alias(f"{name}_sum") for name, column in measures.items()]
    medians = {f"{name}_median": column for name, column in measures.items()}
    monthly_df = aggregate_with_medians(
        with_month(logs_df), [key, "year_month"], medians, [*extra_aggs, *sums]
    )
    measure_cols = [
        f"{name}_{statistic}" for name in measures for statistic in ("sum", "median")
    ]
    return monthly_df.select(*monthly_df.drop(*measure_cols).columns, *measure_cols)


def months_present(monthly_df: DataFrame) -> list[int]:
    """Return the distinct months in ascending order. The date range bounds the size of the collected result."""
    return sorted(
        row.year_month for row in monthly_df.select("year_month").distinct().collect()
    )


def monthly_series(
    monthly_df: DataFrame,
    key: str,
    value_col: str,
    months: Sequence[int],
    empty: float | None = None,
) -> DataFrame:
    """Return a ``series`` array per member with one value per given month, filling missing values with ``empty``."""
    return monthly_df.groupBy(key).agg(series_of_months(value_col, months, empty))


def series_of_months(
    value_col: str, months: Sequence[int], empty: float | None = None
) -> Column:
    """Aggregate a member's monthly rows into the ``series`` array returned by ``monthly_series``."""
    values_by_month = F.map_from_entries(
        F.collect_list(F.struct("year_month", value_col))
    )
    target_months = F.lit(list(months)).cast("array<int>")

    def build_series(value_map: Column) -> Column:
        return F.transform(
            target_months, lambda month: F.coalesce(value_map[month], F.lit(empty))
        )

    # As a lambda argument, the map is built once per member. As a column, Spark would inline and rebuild it per month.
    return F.transform(F.array(values_by_month), build_series)[0].alias("series")


def monthly_matrix(
    monthly_df: DataFrame,
    key: str,
    value_col: str,
    months: Sequence[int],
    empty: float | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot to one row per member, with a ``<prefix><yyyymm>`` column for each of the given months."""
    wide_df = (
        monthly_df.repartition(key)
        .groupBy(key)
        .pivot("year_month", list(months))
        .agg(F.first(value_col))
    )
    return wide_df.select(
        key,
        *(
            F.coalesce(str(month), F.lit(empty)).alias(f"{prefix}{month}")
            for month in months
        ),
    )


def unpivot_months(wide_df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Unpivot ``yyyymm`` columns to one row per member and month, keeping null values."""
    month_cols = wide_df.drop(key).columns
    month_values = F.arrays_zip(
        F.lit([int(month) for month in month_cols])
        .cast("array<int>")
        .alias("year_month"),
        F.array(*month_cols).cast("array<double>").alias(value_col),
    )
    return wide_df.select(key, F.inline(month_values))


def variety_ratios(monthly_df: DataFrame, key: str) -> DataFrame:
    """Compute distinct songs per play and seconds per distinct song by member and month, as ratios of medians."""
    return monthly_df.select(
        key,
        "year_month",
        F.try_divide("unq_median", "songs_median").alias("variety_songs"),
        F.try_divide("secs_median", "unq_median").alias("variety_secs"),
    )


def usage_norm(monthly_df: DataFrame, key: str) -> DataFrame:
    """Compute each member's L2 norm of monthly median seconds and the number of months with a non-null median."""
    median = F.col("secs_median")
    return monthly_df.groupBy(key).agg(
        F.count(median).alias("months_present"),
        F.sqrt(F.coalesce(F.sum(median * median), F.lit(0.0))).alias("secs_norm"),
    )
