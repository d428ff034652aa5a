"""Imputation of invalid listening durations: zeros, negative values and extreme outliers.

Play counts are more reliable, so an invalid duration is replaced with the songs played times the median song length.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.listening import log_seconds, seconds_per_song, weighted_plays
from lapsewise.functions.numbers import clip
from lapsewise.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)

# Quantiles above which song counts and durations are treated as outliers.
SONGS_QUANTILE = 0.995
SECONDS_QUANTILE = 0.985


@dataclass(frozen=True)
class RepairLimits:
    """Exact quantiles of the raw logs; a field is ``None`` if there are no values to compute it from."""

    max_songs: float | None = None
    max_seconds: float | None = None
    song_length: float | None = None


def fit_repair_limits(
    logs: DataFrame,
    songs_q: float = SONGS_QUANTILE,
    seconds_q: float = SECONDS_QUANTILE,
    factor: float = 1.0,
) -> RepairLimits:
    """Compute all three limits using shared scans. ``factor`` scales partial plays when estimating song length."""
    measures = {
        "max_songs": weighted_plays(),
        "max_seconds": F.col("total_secs"),
        "song_length": seconds_per_song(factor),
    }
    probabilities = {
        "max_songs": [songs_q],
        "max_seconds": [seconds_q],
        "song_length": [0.5],
    }
    limits = RepairLimits(
        **{q.measure: q.value for q in exact_quantiles(logs, measures, probabilities)}
    )
    log.info("quantiles for the repair of seconds: %s", limits)
    return limits


def repair_seconds(logs: DataFrame, limits: RepairLimits | None = None) -> DataFrame:
    """Impute invalid ``total_secs`` values and add ``total_songs`` (capped), ``repaired`` and ``logsecs``.

    Null durations are preserved. If ``limits`` is omitted, it is computed from ``logs``.
    """
    limits = limits or fit_repair_limits(logs)
    seconds = F.col("total_secs")
    songs = clip(weighted_plays(), upper=limits.max_songs)
    invalid = ((seconds <= 0) | (seconds > F.lit(limits.max_seconds))).eqNullSafe(True)
    estimate = songs * F.lit(limits.song_length)
    repaired = {
        "total_songs": songs,
        "total_secs": F.when(invalid, estimate).otherwise(seconds),
        "repaired": invalid,
    }
    return logs.withColumns(repaired).withColumn("logsecs", log_seconds(seconds))
