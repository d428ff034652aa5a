"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewise.sources.files import join_path
from lapsewise.sources.schemas import TableSchema, build_read_schema

# State is never evicted, so store it on executor disks rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for the session's streaming queries, without overriding existing settings."""
    for name, value in STATE_STORE_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: TableSchema,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream raw rows from the Parquet files in a directory and its subdirectories, leaving dates as integers."""
    reader = spark.readStream.schema(build_read_schema(schema))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(input_dir)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query triggered every ``interval`` (e.g. ``"5 minutes"``); if omitted, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
