"""Payment histories and per-member payment features.

Functions expect transactions with valid dates, already filtered to the snapshot date. The exception is
``transaction_features``, which applies the snapshot filter itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.features import payment_aggregates as aggregates
from lapsewise.features.members import Levels, member_profile
from lapsewise.functions.numbers import ratio_or_zero
from lapsewise.functions.payments import (
    first_non_null,
    history_key,
    history_order,
    last_non_null,
    repair_plan_days,
)
from lapsewise.operators.encoding import collapse_levels
from lapsewise.operators.history import order_history
from lapsewise.operators.joins import assemble_features
from lapsewise.operators.missing import (
    fill_constants,
    fill_statistic,
    add_missing_flags,
)
from lapsewise.operators.rows import as_of
from lapsewise.snapshots import GRACE_DAYS
from lapsewise.sources.scratch import materialize

# Model features derived from transactions, in feature table column order.
PAYMENT_FEATURES = (
    "payment_plan_days",
    "avg_daily_paid",
    "list_actual_diff",
    "mean_ar",
    "last_ar",
    "stopped_ar",
    "mean_cancel",
    "last_cancel",
    "lst_free_trial",
    "per_free_trial",
    "txn_cnt",
    "per_lp_high",
    "prev_churn_per",
    "txn_median_gap",
    "pmt_change_cnt",
    "lst_pmt_plan_days",
    "not_equal",
    "lst_memb_expire_post",
    "memb_tenure_days",
    "lst_memb_expire_days",
    "end_lst_txn_days",
)

# Plan lengths and payment methods too rare to encode as separate categories.
RARE_PLAN_DAYS = (29, 201, 398, 401, 474, 483)
RARE_METHODS = (5,)


def renewal_gaps(grace_days: int = GRACE_DAYS) -> dict[str, Column]:
    """Return the signed days since the previous expiry and a flag for gaps that exceed the grace period."""
    gap_days = F.datediff("transaction_date", "previous_membership_expire_date")
    return {
        "memb_gap": gap_days,
        "prev_churn": (gap_days > grace_days).eqNullSafe(True),
    }


def payment_changes() -> dict[str, Column]:
    """Flag payment method changes from the previous transaction; false for a member's first transaction."""
    return {
        "pmt_change": (
            F.col("payment_method_id") != F.col("previous_payment_method_id")
        ).eqNullSafe(True)
    }


def payment_history(
    txn: DataFrame, key: str, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Add a per-member sequence number (``txn_no``), repaired plan days and lag features to each transaction."""
    lag_columns = ["membership_expire_date", "payment_method_id"]
    ordered = order_history(txn, key, history_order(), "txn_no", previous=lag_columns)
    derived_columns = {
        "plan_days": repair_plan_days(),
        **renewal_gaps(grace_days),
        **payment_changes(),
    }
    return ordered.withColumns(derived_columns).drop(
        *(f"previous_{name}" for name in lag_columns)
    )


def member_tenure(snapshot: date) -> Column:
    """Return days since registration, falling back to the first transaction; null for members with no transactions."""
    start_date = F.coalesce("registration_init_time", "first_txn_date")
    return F.when(
        F.isnotnull("first_txn_date"), F.datediff(F.lit(snapshot), start_date)
    )


def payment_amounts(txn: DataFrame, key: str) -> DataFrame:
    """Aggregate transaction count, plan days, price per day, discounts and free trials per member."""
    return txn.groupBy(key).agg(
        *aggregates.txn_count(),
        *aggregates.payment_totals(),
        *aggregates.discount_share(),
        *aggregates.free_trial_features(history_key()),
    )


def renewal_habits(txn: DataFrame, key: str) -> DataFrame:
    """Aggregate prior churn, renewal gaps, payment method changes, auto-renewal and cancellations per member."""
    return (
        payment_history(txn, key)
        .groupBy(key)
        .agg(*_renewal_aggregates(F.col("txn_no")))
    )


def _renewal_aggregates(sort_key: Column) -> list[Column]:
    return [
        *aggregates.prior_churn(),
        *aggregates.median_renewal_gap(),
        *aggregates.payment_change_count(),
        *aggregates.auto_renew_features(sort_key),
        *aggregates.cancel_features(sort_key),
    ]


def expiry_and_tenure(
    txn: DataFrame, members: DataFrame, key: str, snapshot: date
) -> DataFrame:
    """Compute each member's current expiry relative to the prediction horizon, tenure and payment recency."""
    sort_key = history_key()
    per_member = txn.groupBy(key).agg(
        *aggregates.expiry_features(snapshot, sort_key),
        *aggregates.payment_recency(snapshot, sort_key),
        *aggregates.first_payment(),
    )
    return assemble_features(
        per_member, members.select(key, "registration_init_time"), key=key
    ).select(
        key,
        "not_equal",
        "lst_memb_expire_post",
        "lst_memb_expire_days",
        member_tenure(snapshot).alias("memb_tenure_days"),
        "lst_pmt_plan_days",
        "end_lst_txn_days",
    )


def summarize_history(history: DataFrame, key: str, snapshot: date) -> DataFrame:
    """Compute all payment aggregates as of a snapshot from ``payment_history`` output, reusing its shuffle.

    Derived columns never depend on later rows, so the same history can be reused across snapshots.
    """
    sort_key = F.col("txn_no")
    return (
        as_of(history, "transaction_date", snapshot)
        .groupBy(key)
        .agg(
            *aggregates.txn_count(),
            *aggregates.payment_totals(),
            *aggregates.discount_share(),
            *aggregates.free_trial_features(sort_key),
            *_renewal_aggregates(sort_key),
            *aggregates.expiry_features(snapshot, sort_key),
            *aggregates.payment_recency(snapshot, sort_key),
            *aggregates.first_payment(),
        )
    )


def transaction_features(
    txn: DataFrame,
    members: DataFrame,
    cohort: DataFrame,
    key: str,
    snapshot: date,
    levels: Levels | None = None,
) -> DataFrame:
    """Build the payment feature table: one row per cohort member, with the label dropped and nulls imputed.

    ``missing_txns`` and ``missing_memb`` flag members with no transactions or no member record. Missing features are
    filled with 0 or false, except ``mean_ar`` and ``mean_cancel``, which are imputed with the cohort mean.
    """
    history = payment_history(as_of(txn, "transaction_date", snapshot), key)
    profile = member_profile(members, [key, "registration_init_time"], levels)
    profile_columns = profile.drop(key, "registration_init_time").columns
    joined = assemble_features(
        cohort, summarize_history(history, key, snapshot), profile, key=key
    )
    missing_flags = {"missing_txns": "txn_cnt", "missing_memb": "bd"}
    features = add_missing_flags(
        joined.withColumn("memb_tenure_days", member_tenure(snapshot)), missing_flags
    ).select(
        *cohort.drop("is_churn").columns,
        *PAYMENT_FEATURES,
        *profile_columns,
        *missing_flags,
    )
    mean_fills = dict.fromkeys(["mean_ar", "mean_cancel"], "mean")
    zero_fills = {
        name: 0
        for name in (*PAYMENT_FEATURES, *profile_columns)
        if name not in mean_fills
    }
    return fill_statistic(materialize(fill_constants(features, zero_fills)), mean_fills)


def draft_payment_features(txn: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Build exploratory payment totals from unrepaired plan days, imputing missing totals with the mode."""
    totals = ["payment_plan_days", "plan_list_price", "actual_amount_paid"]
    per_member = txn.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in totals),
        *aggregates.free_trial_day_share(),
    )
    features = materialize(
        add_missing_flags(
            assemble_features(cohort, per_member, key=key), {"filled": totals[0]}
        )
    )
    imputed = fill_constants(
        fill_statistic(features, dict.fromkeys(totals, "mode")),
        {"per_days_free_trial": 0},
    )
    plan_days, list_price, amount_paid = map(F.col, totals)
    return imputed.select(
        *cohort.columns,
        "filled",
        *totals,
        ratio_or_zero(amount_paid, plan_days).alias("avg_daily_paid"),
        (list_price - amount_paid).alias("list_actual_diff"),
        "per_days_free_trial",
    )


def latest_transaction(txn: DataFrame, key: str) -> Column:
    """Return an aggregate expression for the member's latest transaction as a struct, preserving null fields."""
    return F.max_by(F.struct(*txn.drop(key).columns), history_key())


def first_last_values(txn: DataFrame, key: str) -> DataFrame:
    """Return each member's latest transaction, first transaction date, and first and last non-null expiry."""
    sort_key = history_key()
    return (
        txn.groupBy(key)
        .agg(
            latest_transaction(txn, key).alias("latest"),
            *aggregates.first_payment(),
            first_non_null("membership_expire_date", sort_key).alias(
                "first_known_expiry"
            ),
            last_non_null("membership_expire_date", sort_key).alias(
                "last_known_expiry"
            ),
        )
        .select(
            key, "latest.*", "first_txn_date", "first_known_expiry", "last_known_expiry"
        )
    )


def mode_per_member(
    df: DataFrame, key: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Compute the per-member mode (``<name>_mode``) and its row count (``<name>_rows``) for each numeric column.

    Ties resolve to the largest value. All columns are counted in a single pass.
    """
    dtypes = dict(
        df.select(*(column.alias(name) for name, column in columns.items())).dtypes
    )
    unpivoted = df.select(
        key, F.posexplode(F.array(*columns.values())).alias("place", "value")
    )
    counts = (
        unpivoted.where(F.isnotnull("value")).groupBy(key, "place", "value").count()
    )
    agg_exprs = []
    for index, name in enumerate(columns):
        mode = F.max(F.when(F.col("place") == index, F.struct("count", "value")))
        agg_exprs += [
            mode["value"].cast(dtypes[name]).alias(f"{name}_mode"),
            mode["count"].alias(f"{name}_rows"),
        ]
    return counts.groupBy(key).agg(*agg_exprs)


def most_frequent_plan_and_method(txn: DataFrame, key: str) -> DataFrame:
    """Return each member's most frequent plan length and payment method, both raw and with rare values mapped to 0."""
    modes = mode_per_member(
        txn,
        key,
        {"plan_days": repair_plan_days(), "method": F.col("payment_method_id")},
    )
    return modes.withColumns(
        {
            "plan_level": collapse_levels(F.col("plan_days_mode"), RARE_PLAN_DAYS),
            "method_level": collapse_levels(F.col("method_mode"), RARE_METHODS),
        }
    )
