"""Row-level column expressions for listening logs."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of a play in each partial completion bucket, as a fraction of a full song.
PARTIAL_PLAY_WEIGHTS = {"num_25": 0.25, "num_50": 0.5, "num_75": 0.75, "num_985": 0.985}


def total_plays() -> Column:
    """Return the total play count, including partial plays."""
    return reduce(add, map(F.col, PARTIAL_PLAY_WEIGHTS), F.col("num_100"))


def weighted_plays(factor: float = 1.0) -> Column:
    """Return the play count weighted by completion; ``factor`` scales the partial play weights."""
    partial_plays = reduce(
        add, (weight * F.col(bucket) for bucket, weight in PARTIAL_PLAY_WEIGHTS.items())
    )
    return partial_plays * factor + F.col("num_100")


def seconds_per_song(factor: float = 1.0) -> Column:
    """Estimate song length as seconds per weighted play; null for rows with no plays."""
    return F.try_divide("total_secs", weighted_plays(factor))


def log_seconds(seconds: Column) -> Column:
    """Return the natural logarithm of ``seconds``; null for non-positive values."""
    return F.ln(seconds)


def listening_measures() -> dict[str, Column]:
    """Return the three measures used for quantile-based outlier detection."""
    return {
        "total_secs": F.col("total_secs"),
        "total_songs": weighted_plays(),
        "avg_song": seconds_per_song(),
    }
