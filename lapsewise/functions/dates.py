"""Helpers for dates in the source format (``yyyyMMdd``) and calendar months (``yyyymm``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum days per month, indexed by month number. Index 0 is a placeholder.
_MONTH_LENGTHS = "array(0, 31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"

# 29 February in non-leap years, encoded as the year modulo 4 or 400 followed by MMdd.
_NON_LEAP_YEAR_FEB_29 = (1_0229, 2_0229, 3_0229)
_NON_LEAP_CENTURY_FEB_29 = (100_0229, 200_0229, 300_0229)


def _int_div(number: Column, divisor: int) -> Column:
    return F.call_function("div", number, F.lit(divisor)).cast("int")


def _parse_yyyymmdd(number: Column, is_valid_format: Column) -> Column:
    """Parse a date arithmetically, which is over ten times faster than a date parser and never raises on bad input.

    Keep this expression small: Spark inlines it into filters, and the JVM won't JIT-compile large generated methods.
    """
    year = _int_div(number, 10_000)
    month = _int_div(number, 100) % 100
    day = number % 100
    is_day_in_range = day.between(1, F.get(F.expr(_MONTH_LENGTHS), month))
    is_invalid_leap_day = (number % 4_0000).isin(*_NON_LEAP_YEAR_FEB_29) | (
        number % 400_0000
    ).isin(*_NON_LEAP_CENTURY_FEB_29)
    return F.when(
        is_valid_format & is_day_in_range & ~is_invalid_leap_day,
        F.make_date(year, month, day),
    )


def parse_yyyymmdd(number: Column) -> Column:
    """Parse an integer such as 20170228 as a date; null unless it is a valid eight-digit date."""
    return _parse_yyyymmdd(number, number.between(1000_0000, 9999_9999))


def parse_yyyymmdd_text(text: Column) -> Column:
    """Parse a string such as ``20170228`` as a date; null unless it is eight ASCII digits forming a valid date."""
    return _parse_yyyymmdd(text.try_cast("int"), text.rlike(r"\A(?!0000)[0-9]{8}\z"))


def yyyymmdd(day: date) -> int:
    """Convert a date to the source ``yyyyMMdd`` integer format to allow predicate pushdown."""
    return day.year * 10000 + day.month * 100 + day.day


def year_month(day: Column) -> Column:
    """Convert a date to a ``yyyymm`` integer."""
    return F.year(day) * 100 + F.month(day)


def months_before(month: Column, snapshot: date) -> Column:
    """Return the number of months from a ``yyyymm`` value to the snapshot month; 0 for the same month."""
    return (snapshot.year - _int_div(month, 100)) * 12 + snapshot.month - month % 100
