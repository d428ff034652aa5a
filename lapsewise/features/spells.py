"""Sessionization of payment history into continuous subscription spells, split at gaps exceeding the grace period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.payments import history_order, repair_plan_days
from lapsewise.operators.history import order_history
from lapsewise.snapshots import GRACE_DAYS


def coverage_end_date() -> Column:
    """Return the effective subscription end date after a transaction.

    An expiry that is null or precedes the transaction (e.g. in 1970) is ignored. In that case, a cancellation ends
    the subscription on the transaction date, and a payment ends it ``payment_plan_days`` later.
    """
    txn_date = F.col("transaction_date")
    expiry_date = F.col("membership_expire_date")
    return (
        F.when(expiry_date >= txn_date, expiry_date)
        .when(F.col("is_cancel") == 1, txn_date)
        .otherwise(F.date_add(txn_date, "payment_plan_days"))
    )


def subscription_spells(
    txn: DataFrame, key: str, snapshot: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return one row per member and spell. Transactions must have valid dates and be filtered to the snapshot date.

    A spell starts at a member's first transaction and whenever the gap since the previous end date exceeds the grace
    period. It is ``lapsed`` if its grace period has elapsed by the snapshot. Only spell starts are collected into an
    array; they are over a month apart, so the array stays small even for members with many transactions.
    """
    history = order_history(
        txn.withColumn("end", coverage_end_date()),
        key,
        history_order(),
        "txn_no",
        previous=["end"],
    )
    is_spell_start = (F.col("txn_no") == 1) | (
        F.datediff("transaction_date", "previous_end") > grace_days
    )
    spell_start = F.struct(
        "txn_no",
        "transaction_date",
        repair_plan_days().alias("plan_days"),
        "previous_end",
    )
    per_member = history.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(is_spell_start, spell_start))).alias(
            "starts"
        ),
        F.max_by("end", "txn_no").alias("last_end"),
        F.count("*").alias("rows"),
    )
    next_start = F.get("starts", F.col("place") + 1)
    end_date = F.coalesce(next_start["previous_end"], "last_end")
    return per_member.select(
        "*", F.posexplode("starts").alias("place", "first")
    ).select(
        key,
        (F.col("place") + 1).cast("bigint").alias("spell_no"),
        F.col("first.transaction_date").alias("start_date"),
        end_date.alias("end_date"),
        "first.plan_days",
        (
            F.coalesce(next_start["txn_no"], F.col("rows") + 1) - F.col("first.txn_no")
        ).alias("txn_cnt"),
        (end_date <= F.lit(snapshot - timedelta(grace_days))).alias("lapsed"),
    )
