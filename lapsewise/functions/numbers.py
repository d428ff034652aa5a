"""Numeric column expressions for ratios, clipping, binning and medians."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined because features must be finite."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share_of_rows(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows matching ``condition``; null for empty input."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to the given bounds, applying ``upper`` first. Nulls are preserved; ``None`` means unbounded."""
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(upper)), F.lit(lower))
    )


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[str], default: str
) -> Column:
    """Return the label of the bin ``(a, b]`` containing the value, or ``default`` if no bin matches."""
    bins = zip(pairwise(edges), labels, strict=True)
    label_exprs = [
        F.when((value > low) & (value <= high), label) for (low, high), label in bins
    ]
    return F.coalesce(*label_exprs, F.lit(default))


def sorted_median(values: Column, leading_zeros: Column | int = 0) -> Column:
    """Return the median of an array sorted in ascending order, or null if there are no values.

    ``leading_zeros`` is the number of implicit zeros preceding the array, which may be too many to materialize.
    """
    size = F.size(values) + leading_zeros

    def value_at(position: Column) -> Column:
        index = F.floor(position) - leading_zeros
        return F.when(
            index >= 0, F.get(values, index.cast("int")).cast("double")
        ).otherwise(0.0)

    return F.when(size > 0, value_at((size - 1) / 2) / 2 + value_at(size / 2) / 2)
