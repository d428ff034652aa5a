"""Churn labels derived from payment history alone, for months without a labelled cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.snapshots import GRACE_DAYS


def _aggregate_daily_payments(txn_df: DataFrame, key: str) -> DataFrame:
    """Aggregate transactions to one row per member and day, which bounds the history size even for hot keys.

    Transactions within a day are ordered by expiry, so the day's last known expiry is the maximum. ``cancelled_to``
    is the earliest expiry set by a cancellation that precedes all of that day's renewals.
    """
    expiry = F.col("membership_expire_date")
    is_renewal = F.col("is_cancel") == 0
    first_renewal = F.min(F.when(is_renewal, expiry))
    first_cancellation = F.min(F.when(~is_renewal, expiry))
    return txn_df.groupBy(key, "transaction_date").agg(
        F.max(expiry).alias("expiry"),
        F.when(F.bool_or(is_renewal), F.col("transaction_date")).alias("renewal"),
        F.when(
            first_renewal.isNull() | (first_cancellation < first_renewal),
            first_cancellation,
        ).alias("cancelled_to"),
    )


def derive_churn_labels(
    txn_df: DataFrame,
    key: str,
    first_snapshot: date,
    last_snapshot: date,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return a churn label per month-end snapshot and member whose subscription expires in the following month.

    ``due_date`` is the last expiry known as of the snapshot. Later cancellations may move it earlier, to
    ``final_expiry``. The member has churned unless ``renewed_on`` is at most ``grace_days`` after that date.

    This avoids replicating the history per snapshot: a due date determines its snapshot, so it is enough to check
    whether each transaction date is the member's latest as of that snapshot.
    """
    txn_date = F.col("transaction_date")
    asc_window = Window.partitionBy(key).orderBy(txn_date)
    desc_window = Window.partitionBy(key).orderBy(txn_date.desc())
    renewal_window = Window.partitionBy(key, "next_renewal").orderBy(txn_date.desc())
    daily_state_df = (
        _aggregate_daily_payments(txn_df.where(txn_date.isNotNull()), key)
        .withColumn("next_renewal", F.min("renewal").over(desc_window))
        .withColumn("pulled_to", F.min("cancelled_to").over(renewal_window))
        .withColumns(
            {
                "due_date": F.last("expiry", ignorenulls=True).over(asc_window),
                "next_day": F.lead(txn_date).over(asc_window),
                "renewed_on": F.lead("next_renewal").over(asc_window),
                "later_pulled_to": F.lead("pulled_to").over(asc_window),
            }
        )
    )
    snapshot = F.date_sub(F.trunc("due_date", "month"), 1)
    is_latest = (txn_date <= snapshot) & (
        F.isnull("next_day") | (F.col("next_day") > snapshot)
    )
    final_expiry = F.least("due_date", "later_pulled_to")
    return daily_state_df.where(
        is_latest & snapshot.between(F.lit(first_snapshot), F.lit(last_snapshot))
    ).select(
        snapshot.alias("snapshot_date"),
        key,
        "due_date",
        final_expiry.alias("final_expiry"),
        "renewed_on",
        F.when(F.datediff("renewed_on", final_expiry) <= grace_days, 0)
        .otherwise(1)
        .alias("is_churn"),
    )
