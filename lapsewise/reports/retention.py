"""Churn trend and retention reports derived from the payment history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.listening import weighted_plays
from lapsewise.functions.numbers import share_of_rows
from lapsewise.operators.profiling import group_mean
from lapsewise.operators.quantiles import quantile_table
from lapsewise.operators.rows import union_with_source
from lapsewise.snapshots import GRACE_DAYS
from lapsewise.sources.scratch import materialize


def churn_rate_by_month(labels: DataFrame) -> DataFrame:
    """Count the members due next month and compute their churn rate and confidence interval per label snapshot."""
    return group_mean(
        labels,
        ["snapshot_date"],
        "is_churn",
        "churn_rate",
        [F.sum("is_churn").alias("churners")],
    )


def label_agreement(
    derived_labels: DataFrame, supplied_labels: Mapping[date, DataFrame], key: str
) -> DataFrame:
    """Compare supplied and derived labels per snapshot, including the share of members the payments show as due."""
    derived_df = derived_labels.select(
        "snapshot_date", key, F.col("is_churn").alias("derived")
    )
    joined_df = union_with_source(supplied_labels, "snapshot_date").join(
        derived_df, ["snapshot_date", key], "left"
    )
    label_diff = F.col("is_churn") - F.col("derived")
    return joined_df.groupBy("snapshot_date").agg(
        F.count("*").alias("members"),
        share_of_rows(F.isnotnull("derived")).alias("due_share"),
        F.count_if(label_diff == 0).alias("same_label"),
        F.count_if(label_diff > 0).alias("only_supplied_churn"),
        F.count_if(label_diff < 0).alias("only_derived_churn"),
    )


def first_subscriptions(
    spells: DataFrame, snapshot: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return each member's first spell from ``subscription_spells``, with its duration in ``days``.

    Spells that have not lapsed are right-censored ``grace_days`` before the snapshot, since a later lapse could not be
    observed yet. Spells that start after that date have no observation time and are excluded.
    """
    censor_date = F.date_sub(F.lit(snapshot), grace_days)
    first_spells = spells.where(
        (F.col("spell_no") == 1) & (F.col("start_date") <= censor_date)
    )
    return first_spells.withColumn(
        "days", F.datediff(F.least("end_date", censor_date), "start_date")
    )


def survival_curves(subscriptions: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's probability of surviving past each day with a lapse (Kaplan and Meier, 1958).

    Members are pre-aggregated by day, so each window partition holds at most one row per day of history.
    """
    daily_counts = subscriptions.groupBy(group_col, "days").agg(
        F.count("*").alias("leaving"), F.count_if("lapsed").alias("lapses")
    )
    window = Window.partitionBy(group_col)
    at_risk_df = daily_counts.withColumn(
        "at_risk", F.sum("leaving").over(window.orderBy(F.desc("days")))
    )
    survival = F.product(1 - F.col("lapses") / F.col("at_risk")).over(
        window.orderBy("days")
    )
    return at_risk_df.where(F.col("lapses") > 0).select(
        group_col, "days", "at_risk", "lapses", survival.alias("survival")
    )


def listening_before_expiry(
    labels: DataFrame,
    transactions: DataFrame,
    logs: DataFrame,
    key: str,
    weeks: int = 12,
) -> DataFrame:
    """Summarise listeners, active days and songs by label and week before the ``derive_churn_labels`` due date.

    A week counts only if it starts on or after the member's first transaction. Logs are pre-aggregated by member and
    day, then joined to a small array of due dates per member, so high-volume accounts cannot skew the join.
    """
    first_payments = transactions.groupBy(key).agg(
        F.min("transaction_date").alias("first_paid")
    )
    eligible_weeks = F.least(
        F.floor(F.datediff("due_date", "first_paid") / 7).cast("int"), F.lit(weeks)
    )
    cases = labels.join(first_payments, key).select(
        key, "due_date", "is_churn", eligible_weeks.alias("weeks")
    )
    cases = materialize(cases.where(F.col("weeks") > 0))
    group_cols = ["is_churn", "weeks_before"]

    due_dates = cases.groupBy(key).agg(
        F.collect_list(F.struct("due_date", "is_churn", "weeks")).alias("dues")
    )
    daily_plays = logs.groupBy(key, "log_date").agg(
        F.sum(weighted_plays()).alias("songs")
    )
    weeks_before = F.ceil(F.datediff("due_date", "log_date") / 7).cast("int")
    joined_df = (
        daily_plays.join(due_dates, key)
        .select(key, "log_date", "songs", F.inline("dues"))
        .withColumn("weeks_before", weeks_before)
    )
    by_case_week = joined_df.where(
        F.col("weeks_before").between(1, F.col("weeks"))
    ).groupBy(key, "due_date", *group_cols)
    weekly_activity = materialize(
        by_case_week.agg(
            F.count("*").alias("days"), F.sum("songs").alias("songs")
        ).drop(key, "due_date")
    )

    case_weeks = cases.select(
        "is_churn", F.explode(F.sequence(F.lit(1), "weeks")).alias("weeks_before")
    )
    case_counts = case_weeks.groupBy(*group_cols).agg(F.count("*").alias("cases"))
    activity_totals = weekly_activity.groupBy(*group_cols).agg(
        F.count("*").alias("listening_cases"), F.sum("days").alias("days")
    )
    medians = quantile_table(
        weekly_activity, group_cols, {"median_songs": ("songs", 0.5)}
    )
    summary_df = (
        case_counts.join(activity_totals, group_cols, "left")
        .fillna(0)
        .join(medians, group_cols, "left")
    )
    mean_days = (F.col("days") / F.col("cases")).alias("mean_active_days")
    return summary_df.select(
        *group_cols, "cases", "listening_cases", mean_days, "median_songs"
    )
