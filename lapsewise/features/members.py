"""Features from the member record: age, sign-up channel, gender and city."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.members import clean_age, member_lifetime
from lapsewise.operators.encoding import fit_levels, one_hot, pack_indicators
from lapsewise.operators.rows import union_with_source

# Maps each categorical column to the prefix of its one-hot columns.
CATEGORIES = {"registered_via": "reg_via", "gender": "gender", "city": "city"}

Levels = Mapping[str, Sequence[Any]]


def member_levels(members_df: DataFrame) -> Levels:
    """Fit category levels on the full member table so that every cohort gets the same columns."""
    return fit_levels(members_df, list(CATEGORIES))


def member_profile(
    members_df: DataFrame, keep_cols: Sequence[str], levels: Levels | None = None
) -> DataFrame:
    """Return ``keep_cols``, the cleaned age ``bd`` and the one-hot encoded categories for each member."""
    levels = levels or member_levels(members_df)
    profile_df = members_df.select(
        *keep_cols, clean_age(F.col("bd")).alias("bd"), *CATEGORIES
    )
    for column, prefix in CATEGORIES.items():
        profile_df = one_hot(profile_df, column, levels[column], prefix)
    return profile_df


def pack_profile(df: DataFrame) -> DataFrame:
    """Pack the profile's one-hot columns into three arrays so that the schema does not depend on the data."""
    return pack_indicators(df, list(CATEGORIES.values()))


def member_lifetimes(releases: Mapping[int, DataFrame]) -> DataFrame:
    """Union member tables across releases, adding ``lifetime_days`` where the expiration date is available."""
    return union_with_source(releases, "release_no").withColumn(
        "lifetime_days", member_lifetime()
    )
