"""Missing value flags, imputation and validation."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.parallel import map_concurrently

_AGGREGATES = {"mean": F.avg, "min": F.min, "max+1": lambda name: F.max(name) + 1}


def add_missing_flags(df: DataFrame, flag_to_column: Mapping[str, str]) -> DataFrame:
    """Add a boolean null indicator for each ``{flag: column}`` entry. Call this before imputation."""
    return df.withColumns(
        {flag: F.isnull(column) for flag, column in flag_to_column.items()}
    )


def fill_constants(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill each listed column's nulls with its constant, cast to the column's type."""
    return df.fillna(dict(defaults)) if defaults else df


def fill_statistic(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Impute each listed column's nulls with its ``mean``, ``min``, ``max+1`` or ``mode``.

    Ties for the mode resolve to the smallest value. An all-null column is filled with 0. The input is scanned
    more than once, so materialize it first if it is expensive to compute.
    """
    if unknown := set(strategies.values()) - {*_AGGREGATES, "mode"}:
        raise ValueError(f"unknown fill strategies: {sorted(unknown)}")
    aggregates = [
        _AGGREGATES[strategy](name).alias(name)
        for name, strategy in strategies.items()
        if strategy != "mode"
    ]
    fill_values = df.agg(*aggregates).first().asDict() if aggregates else {}
    mode_cols = [name for name, strategy in strategies.items() if strategy == "mode"]
    fill_values |= zip(
        mode_cols,
        map_concurrently(df.sparkSession, lambda name: _mode(df, name), mode_cols),
        strict=True,
    )
    return fill_constants(
        df, {name: 0 if value is None else value for name, value in fill_values.items()}
    )


def _mode(df: DataFrame, column: str) -> Any:
    """Compute the mode with a grouped count, as Spark's ``mode`` would hold all distinct values in one task."""
    top_row = (
        df.where(F.isnotnull(column))
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .first()
    )
    return top_row[column] if top_row else None


def validate_no_missing_values(df: DataFrame) -> None:
    """Raise a ``ValueError`` listing any columns that contain null, NaN or infinite values."""

    def is_invalid(name: str, dtype: str) -> Column:
        # Spark orders NaN above infinity, so one comparison catches both.
        return (
            F.isnull(name) | (F.abs(name) >= float("inf"))
            if dtype in ("double", "float")
            else F.isnull(name)
        )

    counts = df.agg(
        *(F.count_if(is_invalid(name, dtype)).alias(name) for name, dtype in df.dtypes)
    ).first()
    if invalid_counts := {
        name: count for name, count in counts.asDict().items() if count
    }:
        raise ValueError(f"null, NaN or infinite values are left: {invalid_counts}")
