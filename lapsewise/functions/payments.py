"""Column expressions for transaction records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# List prices that indicate a free trial.
TRIAL_PRICES = (0, 1)

# Unset expiry timestamps appear as the Unix epoch.
EPOCH = date(1970, 1, 1)


def history_order() -> list[Column | str]:
    """Return the sort keys for a member's history: date, then expiry with nulls last, then cancellations last.

    The remaining columns break ties, so only exact duplicates tie and results are independent of input order.
    """
    return [
        "transaction_date",
        F.isnull("membership_expire_date"),
        "membership_expire_date",
        "is_cancel",
        "payment_method_id",
        "payment_plan_days",
        "plan_list_price",
        "actual_amount_paid",
        "is_auto_renew",
    ]


def history_key() -> Column:
    """Return the history sort keys as a struct, so aggregates can select the first or last row without sorting."""
    return F.struct(*history_order())


def first_non_null(column: str, sort_key: Column) -> Column:
    """Return an aggregate expression for the first non-null value, ordered by ``sort_key``."""
    return F.min_by(column, F.when(F.isnotnull(column), sort_key))


def last_non_null(column: str, sort_key: Column) -> Column:
    """Return an aggregate expression for the last non-null value, ordered by ``sort_key``."""
    return F.max_by(column, F.when(F.isnotnull(column), sort_key))


def repair_plan_days() -> Column:
    """Replace a plan length of 0 with the days from transaction to expiry (0 if negative or null)."""
    days_to_expiry = F.greatest(
        F.datediff("membership_expire_date", "transaction_date"), F.lit(0)
    )
    return F.when(F.col("payment_plan_days") == 0, days_to_expiry).otherwise(
        F.col("payment_plan_days")
    )


def is_trial(prices: Sequence[int] = TRIAL_PRICES) -> Column:
    """Flag free trials based on the list price rather than the amount paid."""
    return F.col("plan_list_price").isin(*prices)


def expires_before_transaction() -> Column:
    """Flag expiry dates that precede the transaction date; false for a null expiry."""
    return (F.col("membership_expire_date") < F.col("transaction_date")).eqNullSafe(
        True
    )


def is_epoch_expiry() -> Column:
    """Flag expiry dates equal to 1970-01-01; false for a null expiry."""
    return F.col("membership_expire_date").eqNullSafe(F.lit(EPOCH))
