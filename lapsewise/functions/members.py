"""Row-level column expressions for member records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_AGE = 100


def clean_age(age: Column) -> Column:
    """Replace out-of-range ages with 0, the source data's sentinel for a missing age."""
    return F.when((age < 0) | (age > MAX_AGE), 0).otherwise(age)


def member_lifetime() -> Column:
    """Return the signed days from registration to membership expiry; null if either date is null."""
    return F.datediff("expiration_date", "registration_init_time")
