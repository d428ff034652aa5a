"""Per-member feature tables built from the listening log.

The log is by far the largest table, so it is shuffled once, into ``monthly_activity``, and every feature is derived
from that much smaller summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.features import listening_aggregates as aggregates
from lapsewise.features.monthly import day_bits, series_of_months, with_month
from lapsewise.functions.listening import log_seconds
from lapsewise.functions.numbers import ratio_or_zero
from lapsewise.operators.history import order_history
from lapsewise.operators.joins import assemble_features
from lapsewise.operators.missing import fill_constants, fill_statistic
from lapsewise.operators.quantiles import (
    aggregate_with_medians,
    aggregate_with_ranked_median,
)
from lapsewise.operators.skew import detect_hot_keys, shuffle_partitions
from lapsewise.snapshots import months_ending
from lapsewise.sources.scratch import materialize, materialize_to_parquet

# The length of the listening curves that members are clustered by, and the number of clusters.
CURVE_MONTHS = 26
CLUSTERS = 9

# Model features derived from the log, in feature table column order.
USAGE_FEATURES = (
    "no_songs_cp6",
    "months_listening",
    "listening_p6",
    "listening_p12",
    "logavg_secs_p12",
    "freq_days",
    "std_logsecs",
    "total_entries",
    "cluster9",
    "freq_days_mean",
    "ul_tenure",
)

# Fill values used instead of 0 for members with no log rows. These members form a separate cluster.
INACTIVE_MEMBER_DEFAULTS = {
    "no_songs_cp6": aggregates.MAX_STREAK,
    "months_listening": aggregates.MONTH_BIN_LABELS[0],
    "cluster9": CLUSTERS,
}


def activity_gaps(logs_df: DataFrame, key: str) -> DataFrame:
    """Compute ``time_lapsed`` for each dated row: days since the member's previous row, or null for the first."""
    visits_df = logs_df.select(key, "log_date").where(F.isnotnull("log_date"))
    ordered_df = order_history(
        visits_df, key, ["log_date"], "row_no", previous=["log_date"]
    )
    return ordered_df.select(
        key,
        "log_date",
        F.datediff("log_date", "previous_log_date").alias("time_lapsed"),
    )


def monthly_visits(logs_df: DataFrame, key: str) -> DataFrame:
    """Compute the ``monthly_activity`` columns that do not use ``total_secs`` and so work on unrepaired logs."""
    return with_month(logs_df).groupBy(key, "year_month").agg(*_visit_aggregates())


def _visit_aggregates() -> list[Column]:
    return [
        F.count("*").alias("entries"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        day_bits().alias("day_bits"),
    ]


def monthly_activity(
    repaired_logs_df: DataFrame, key: str, with_median: bool = True
) -> DataFrame:
    """Aggregate by member and month: row count, active days, total seconds, and ``logsecs`` (log seconds) statistics.

    An exact median needs every value, so dates and seconds for non-hot keys are shuffled without pre-aggregation,
    which puts all of a member's months in one partition. Hot keys are aggregated separately across many tasks to avoid
    skew. Only their monthly results are co-partitioned with the rest, so grouping by member needs no further shuffle.
    """
    group_cols = [key, "year_month"]
    visits_df = repaired_logs_df.select(key, "log_date", "total_secs")
    base_aggs = [
        *_visit_aggregates(),
        F.sum("total_secs").alias("secs_sum"),
        F.count("logsecs").alias("logsecs_count"),
        F.avg("logsecs").alias("logsecs_mean"),
        F.var_pop("logsecs").alias("logsecs_variance"),
        F.min("logsecs").alias("logsecs_min"),
        F.max("logsecs").alias("logsecs_max"),
    ]

    def add_derived(df: DataFrame) -> DataFrame:
        return with_month(df).withColumn("logsecs", log_seconds(F.col("total_secs")))

    if not with_median:
        return add_derived(visits_df).groupBy(*group_cols).agg(*base_aggs)
    is_hot = detect_hot_keys(visits_df, [key])
    n_partitions = shuffle_partitions(repaired_logs_df.sparkSession)
    cold_df = (
        visits_df.repartition(key)
        if is_hot is None
        else visits_df.where(~is_hot).repartition(n_partitions, key)
    )
    activity_df = aggregate_with_ranked_median(
        add_derived(cold_df), group_cols, "logsecs_median", "logsecs", base_aggs
    )
    if is_hot is None:
        return activity_df
    hot_df = add_derived(
        materialize_to_parquet(visits_df.where(is_hot), "hot_listeners")
    )
    hot_activity_df = aggregate_with_medians(
        hot_df, group_cols, {"logsecs_median": "logsecs"}, base_aggs
    )
    return activity_df.unionByName(hot_activity_df.repartition(n_partitions, key))


def listening_curves(snapshot: date) -> list[Column]:
    """Aggregate monthly median ``logsecs`` up to the snapshot into a ``series`` array, with 0 for missing months."""
    return [
        series_of_months(
            "logsecs_median", months_ending(snapshot, CURVE_MONTHS), empty=0.0
        )
    ]


def visit_frequency(per_member_df: DataFrame) -> DataFrame:
    """Add the reciprocals of the median and mean gap between log rows, using ``visit_days`` and ``activity_span``."""
    row_count = F.col("total_entries")
    frequencies = {
        "freq_days": ratio_or_zero(
            F.lit(1), _median_gap(F.col("visit_days"), row_count)
        ),
        "freq_days_mean": ratio_or_zero(row_count - 1, F.col("ul_tenure")),
    }
    return per_member_df.withColumns(frequencies).drop("visit_days")


def _median_gap(visit_days: Column, row_count: Column) -> Column:
    """Return the median gap in days between a member's log rows, or 0 if there are no gaps.

    Uses an Arrow UDF because Spark's higher-order functions would interpret a lambda for each day. Additional rows on
    the same day are gaps of 0, so they only need to be counted.
    """

    def compute_medians(month_masks: pa.Array, counts: pa.Array) -> pa.Array:
        first_days, masks = month_masks.flatten().to_numpy().reshape(-1, 2).T
        masks = masks.astype(np.uint64)
        shift = (first_days % 64).astype(np.uint64)
        rotated = ((masks >> shift) | (masks << (64 - shift) % 64)).astype("<u4")
        month_idx, day_offset = np.divmod(
            np.flatnonzero(np.unpackbits(rotated.view(np.uint8), bitorder="little")), 32
        )
        member_idx = np.arange(len(month_masks)).repeat(
            month_masks.value_lengths().to_numpy() // 2
        )[month_idx]
        # Pack the member index into the high bits, so days and gaps each need only one sort across all members.
        days = np.sort((member_idx << 32) + first_days[month_idx] + day_offset)
        gaps = np.diff(days, prepend=0) * (np.diff(member_idx, prepend=-1) == 0)
        gaps = np.append(np.sort((member_idx << 32) + gaps) - (member_idx << 32), 0)
        day_counts = np.bincount(member_idx, minlength=len(month_masks))
        row_counts = counts.to_numpy()
        desc_ranks = np.array([(row_counts + 1) // 2, row_counts // 2])
        median_idx = np.where(
            (desc_ranks > 0) & (desc_ranks < day_counts),
            day_counts.cumsum() - desc_ranks,
            -1,
        )
        return pa.array(gaps[median_idx].mean(axis=0))

    return F.arrow_udf(compute_medians, "double")(visit_days, row_count)


def listening_habits(
    activity_df: DataFrame, key: str, snapshot: date, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute per-member listening features (except the cluster) and ``extra_aggs``. Unused columns are pruned."""
    per_member_df = activity_df.groupBy(key).agg(
        *aggregates.activity_span(),
        *aggregates.visit_days(),
        *aggregates.listening_volatility(),
        *aggregates.months_listening(),
        *aggregates.active_months(snapshot),
        *aggregates.log_avg_seconds(snapshot),
        *aggregates.inactive_streak(snapshot),
        *extra_aggs,
    )
    return visit_frequency(per_member_df)


def usage_features(
    df: DataFrame,
    clusters_df: DataFrame,
    cohort_df: DataFrame,
    key: str,
    snapshot: date,
) -> DataFrame:
    """Build the listening feature table: one row per cohort member, with the label and no nulls.

    ``df`` is either monthly activity or the output of ``listening_habits``. ``clusters_df`` provides each listener's
    ``cluster9``. Members without logs are treated as long-term inactive, and their ``logavg_secs_p12`` is imputed with
    the cohort minimum.
    """
    habits_df = (
        listening_habits(df, key, snapshot) if "year_month" in df.columns else df
    )
    joined_df = assemble_features(cohort_df, habits_df, clusters_df, key=key)
    fill_stats = {"logavg_secs_p12": "min"}
    fill_values = {
        name: INACTIVE_MEMBER_DEFAULTS.get(name, 0)
        for name in USAGE_FEATURES
        if name not in fill_stats
    }
    features_df = fill_constants(
        joined_df.select(*cohort_df.columns, *USAGE_FEATURES), fill_values
    )
    return fill_statistic(materialize(features_df), fill_stats)
