"""Spark settings for the test session and temporary per-test overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lapsewise.operators.joins import BROADCAST_BYTES_SETTING
from lapsewise.operators.skew import HOT_KEY_ROWS_SETTING

# On small test tables, the overhead of large memory pages and the JVM's optimising compiler outweighs the benefit.
SMALL_SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
}

# Force large-scale code paths on small tables: disable broadcast joins and lower the hot-key threshold to 12 rows.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "12",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Disable adaptive query execution so that small shuffle partitions are not coalesced.
AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, resetting them to their defaults on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
