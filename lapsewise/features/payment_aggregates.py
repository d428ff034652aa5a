"""Payment features, defined as lists of aggregate expressions over a member's transactions.

Because they are expressions rather than DataFrames, any subset can run in a single ``groupBy``. Features that use the
latest transaction take a ``sort_key``: ``history_key()``, or ``txn_no`` when the rows come from
``payment_history``. Gap and change features require the columns that ``payment_history`` adds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.numbers import ratio_or_zero, share_of_rows
from lapsewise.functions.payments import (
    TRIAL_PRICES,
    is_trial,
    last_non_null,
    repair_plan_days,
)
from lapsewise.snapshots import horizon_end


def txn_count() -> list[Column]:
    """Count the member's transactions, including cancellations."""
    return [F.count("*").alias("txn_cnt")]


def payment_totals() -> list[Column]:
    """Return total plan days, average amount paid per day, and total discount (negative if overpaid)."""
    total_days = F.sum(repair_plan_days())
    total_paid = F.sum("actual_amount_paid")
    return [
        total_days.alias("payment_plan_days"),
        ratio_or_zero(total_paid, total_days).alias("avg_daily_paid"),
        (F.sum("plan_list_price") - total_paid).alias("list_actual_diff"),
    ]


def discount_share() -> list[Column]:
    """Return the share of transactions paid below the list price."""
    return [
        share_of_rows(F.col("plan_list_price") > F.col("actual_amount_paid")).alias(
            "per_lp_high"
        )
    ]


def free_trial_features(
    sort_key: Column, trial_prices: Sequence[int] = TRIAL_PRICES
) -> list[Column]:
    """Return the share of transactions that are free trials, and whether the latest is a free trial."""
    is_free_trial = is_trial(trial_prices)
    return [
        share_of_rows(is_free_trial).alias("per_free_trial"),
        F.max_by(is_free_trial, sort_key).alias("lst_free_trial"),
    ]


def free_trial_day_share(trial_prices: Sequence[int] = TRIAL_PRICES) -> list[Column]:
    """Return the share of raw (unrepaired) plan days that were free trials."""
    trial_days = F.sum(F.when(is_trial(trial_prices), F.col("payment_plan_days")))
    return [
        ratio_or_zero(trial_days, F.sum("payment_plan_days")).alias(
            "per_days_free_trial"
        )
    ]


def prior_churn() -> list[Column]:
    """Return prior churn events as a count and as a share of all transactions."""
    has_lapsed = F.col("prev_churn")
    return [
        F.count_if(has_lapsed).alias("prev_churn_cnt"),
        share_of_rows(has_lapsed).alias("prev_churn_per"),
    ]


def median_renewal_gap() -> list[Column]:
    """Return the median renewal gap, or 0 if none. Gaps are whole days, so the aggregation buffer stays small."""
    return [F.coalesce(F.median("memb_gap"), F.lit(0.0)).alias("txn_median_gap")]


def payment_change_count() -> list[Column]:
    """Count payment method changes."""
    return [F.count_if("pmt_change").alias("pmt_change_cnt")]


def auto_renew_features(sort_key: Column) -> list[Column]:
    """Return the auto-renewal rate, the latest auto-renewal flag, and whether the member has turned it off."""
    mean = F.avg("is_auto_renew")
    latest = F.max_by("is_auto_renew", sort_key)
    return [
        mean.alias("mean_ar"),
        latest.alias("last_ar"),
        ((mean > 0) & (latest == 0)).alias("stopped_ar"),
    ]


def cancel_features(sort_key: Column) -> list[Column]:
    """Return the share of transactions that are cancellations, and whether the latest is a cancellation."""
    return [
        F.avg("is_cancel").alias("mean_cancel"),
        F.max_by("is_cancel", sort_key).alias("last_cancel"),
    ]


def expiry_features(snapshot: date, sort_key: Column) -> list[Column]:
    """Return whether the last known expiry was moved earlier, and whether and how far it is past the horizon end."""
    latest_expiry = last_non_null("membership_expire_date", sort_key)
    days_left = F.coalesce(
        F.datediff(latest_expiry, F.lit(horizon_end(snapshot))), F.lit(0)
    )
    return [
        (~latest_expiry.eqNullSafe(F.max("membership_expire_date"))).alias("not_equal"),
        (days_left > 0).alias("lst_memb_expire_post"),
        days_left.alias("lst_memb_expire_days"),
    ]


def payment_recency(snapshot: date, sort_key: Column) -> list[Column]:
    """Return the latest plan's length and the number of days from the end of that plan to the horizon end."""
    plan_days = F.max_by(repair_plan_days(), sort_key)
    days_since_txn = F.datediff(F.lit(horizon_end(snapshot)), F.max("transaction_date"))
    return [
        plan_days.alias("lst_pmt_plan_days"),
        (days_since_txn - plan_days).alias("end_lst_txn_days"),
    ]


def first_payment() -> list[Column]:
    """Return the date of the first transaction."""
    return [F.min("transaction_date").alias("first_txn_date")]
