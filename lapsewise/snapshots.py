"""Snapshot dates and prediction horizons for the churn study.

Features describe a member as of a month-end *snapshot*. The prediction target is whether a subscription that is due
by the *horizon end*, the last day of the following month, will be renewed within the grace period.
"""

from __future__ import annotations

import calendar
from datetime import date

BACKTEST_SNAPSHOT = date(2017, 1, 31)
TRAIN_SNAPSHOT = date(2017, 2, 28)
TEST_SNAPSHOT = date(2017, 3, 31)

# A member who has not renewed within this many days of expiry has churned.
GRACE_DAYS = 30


def _shift_month(base_date: date, months: int) -> tuple[int, int]:
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return year, month + 1


def horizon_end(snapshot: date) -> date:
    """Return the last day of the month following the snapshot month."""
    year, month = _shift_month(snapshot, 1)
    return date(year, month, calendar.monthrange(year, month)[1])


def months_ending(snapshot: date, num_months: int) -> list[int]:
    """Return the last ``num_months`` months, including the snapshot month, as ascending ``yyyymm`` integers."""
    months = (_shift_month(snapshot, offset) for offset in range(1 - num_months, 1))
    return [year * 100 + month for year, month in months]
