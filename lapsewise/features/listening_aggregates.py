"""Listening features, defined as lists of aggregate expressions over a member's ``monthly_activity`` rows.

Each member has at most one such row per calendar month regardless of log volume, so collected lists stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.dates import months_before
from lapsewise.functions.numbers import bin_right_closed

# Bins for the number of active months; the last has no upper bound.
MONTH_BIN_EDGES = (0, 6, 12, 18, 24, float("inf"))
MONTH_BIN_LABELS = ("0-6", "7-12", "13-18", "19-24", "25-27")

MAX_STREAK = 6


def _is_active() -> Column:
    return F.col("secs_sum") != 0


def _is_recent(snapshot: date, lookback_months: int) -> Column:
    return months_before(F.col("year_month"), snapshot) < lookback_months


def _span_days() -> Column:
    return F.datediff(F.max("last_date"), F.min("first_date"))


def activity_span() -> list[Column]:
    """Return the log row count and the number of days between the first and last log dates."""
    return [F.sum("entries").alias("total_entries"), _span_days().alias("ul_tenure")]


def visit_days() -> list[Column]:
    """Encode distinct log dates for ``visit_frequency`` as flattened monthly (first epoch day, ``day_bits``) pairs."""
    month_pair = F.array(F.unix_date("first_date").cast("bigint"), "day_bits")
    return [
        F.flatten(F.collect_list(F.when(F.isnotnull("first_date"), month_pair))).alias(
            "visit_days"
        )
    ]


def listening_volatility() -> list[Column]:
    """Compute the sample standard deviation of ``logsecs`` from the within- and between-month sums of squares."""
    n = F.sum("logsecs_count")
    mean = F.try_divide(F.sum(F.col("logsecs_count") * F.col("logsecs_mean")), n)
    monthly_stats = F.collect_list(
        F.when(F.col("logsecs_count") > 0, F.struct("logsecs_count", "logsecs_mean"))
    )
    ss_between = F.aggregate(
        monthly_stats,
        F.lit(0.0),
        lambda acc, month: acc + month.logsecs_count * (month.logsecs_mean - mean) ** 2,
    )
    ss_within = F.sum(F.col("logsecs_count") * F.col("logsecs_variance"))
    has_variance = F.min("logsecs_min") < F.max("logsecs_max")
    return [
        F.when(has_variance, F.sqrt(F.try_divide(ss_within + ss_between, n - 1)))
        .otherwise(0.0)
        .alias("std_logsecs")
    ]


def months_listening() -> list[Column]:
    """Bin the number of months with non-zero listening time."""
    label = bin_right_closed(
        F.count_if(_is_active()), MONTH_BIN_EDGES, MONTH_BIN_LABELS, MONTH_BIN_LABELS[0]
    )
    return [label.alias("months_listening")]


def active_months(
    snapshot: date, lookback_months: Sequence[int] = (6, 12)
) -> list[Column]:
    """Count the months with non-zero listening time in each lookback window, including the snapshot month."""
    return [
        F.count_if(_is_active() & _is_recent(snapshot, n)).alias(f"listening_p{n}")
        for n in lookback_months
    ]


def log_avg_seconds(snapshot: date, lookback_months: int = 12) -> list[Column]:
    """Return the log of recent seconds per active month, adding 1 to both terms so it is always defined."""
    is_recent = _is_recent(snapshot, lookback_months)
    seconds = F.coalesce(F.sum(F.when(is_recent, F.col("secs_sum"))), F.lit(0.0))
    return [
        F.ln((seconds + 1) / (F.count_if(_is_active() & is_recent) + 1)).alias(
            f"logavg_secs_p{lookback_months}"
        )
    ]


def inactive_streak(snapshot: date, cap: int = MAX_STREAK) -> list[Column]:
    """Count consecutive months with no log rows, going back from the snapshot month, up to ``cap``."""
    return [
        F.least(months_before(F.max("year_month"), snapshot), F.lit(cap)).alias(
            f"no_songs_cp{cap}"
        )
    ]
