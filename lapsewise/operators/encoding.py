"""One-hot encoding of categorical columns, with a vocabulary shared by training and scoring."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every level becomes a column, so anything above this cardinality is not considered categorical.
MAX_LEVELS = 10_000


def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[Any]]:
    """Return each column's distinct non-null values in ascending order: numbers by value, strings by code point."""
    levels_df = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*")
    )
    level_rows = levels_df.orderBy(*columns).take(MAX_LEVELS + 1)
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"{list(columns)} have more than {MAX_LEVELS} levels; fold the rare ones first"
        )
    return {
        name: [row[name] for row in level_rows if row[name] is not None]
        for name in columns
    }


def indicator_column(prefix: str, level: Any) -> str:
    """Return the indicator column name for a level, such as ``gender_male``.

    Column names are case-insensitive and dots denote nested fields, so capitals and punctuation are percent-encoded.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match.group().encode())

    return f"{prefix}_{re.sub(r'[^a-z0-9_-]', percent_encode, str(level))}"


def feature_name(column: str) -> str:
    """Return a readable feature name by reversing the percent-encoding of ``indicator_column``."""
    return unquote(column)


def one_hot(
    df: DataFrame, column: str, levels: Sequence[Any], prefix: str
) -> DataFrame:
    """Replace a column with one indicator per level. No level is dropped; null or unknown values give all zeros."""
    indicators = {
        indicator_column(prefix, level): F.col(column).eqNullSafe(level).cast("int")
        for level in levels
    }
    return df.withColumns(indicators).drop(column)


def pack_indicators(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Replace each prefix's indicator columns with one ``<prefix>_flags`` array, appended after the other columns."""
    cols_by_prefix = {
        prefix: [name for name in df.columns if name.startswith(f"{prefix}_")]
        for prefix in prefixes
    }
    arrays = {
        f"{prefix}_flags": F.array(*names).cast("array<int>")
        for prefix, names in cols_by_prefix.items()
    }
    return df.withColumns(arrays).drop(
        *(name for names in cols_by_prefix.values() for name in names)
    )


def collapse_levels(value: Column, levels: Sequence[Any], other: Any = 0) -> Column:
    """Map the listed levels to a single catch-all value."""
    return F.when(value.isin(*levels), other).otherwise(value)
