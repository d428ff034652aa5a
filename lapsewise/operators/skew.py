"""Hot key detection for skewed data.

Most members have at most a few hundred rows, but a shared account can make up a third of a table. Operators that
shuffle by key therefore call ``detect_hot_keys`` first. Regular keys use a single-shuffle plan, while hot keys use a
plan that spreads them across many tasks. Both plans are exact, so detection only affects performance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.lapsewise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Any key outside the top 10,000 has less than 0.01% of the rows, too few to cause noticeable skew.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the threshold. A key twice that size is almost never missed.
_HOT_KEY_SAMPLE_HITS = 40


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate matching all rows with a hot key, or ``None`` if there are no hot keys.

    Row counts are estimated from a small sample of the key columns. Keys are matched by hash, which keeps the
    predicate small regardless of their type or width.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = F.xxhash64(*keys)
    sample_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
    )
    hot_keys = (
        sample_counts.where(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None
