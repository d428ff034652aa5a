"""Streaming jobs for raw listening logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.features.monthly import day_bits, with_month
from lapsewise.functions.listening import weighted_plays
from lapsewise.operators.joins import make_lookup_joiner
from lapsewise.sources.files import join_path
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.outputs import write_parquet
from lapsewise.sources.schemas import (
    REKEYED_LOGS_SCHEMA,
    USER_LOGS_SCHEMA,
    filter_valid_dates,
    build_read_schema,
    parse_dates,
)
from lapsewise.streaming.inbox import configure_rocksdb_state_store, start

_STORED_LOGS = build_read_schema(
    {
        **REKEYED_LOGS_SCHEMA,
        "delivered_date": "int",
        "batch": "bigint",
        "verdict": "string",
    },
    "date",
)


def start_rekeying(
    raw_logs: DataFrame, id_map_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Re-key and append the logs of members in the ID map, quarantining any of their rows with an invalid date.

    Each micro-batch is written once, overwriting its own partition, so replays are idempotent.
    """
    join_ids = make_lookup_joiner(id_map_df, "msno")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rekeyed_df = parse_dates(
            join_ids(batch_df)
            .drop("msno")
            .withColumn("delivered_date", F.col("log_date")),
            USER_LOGS_SCHEMA,
        )
        is_invalid = F.isnull("log_date")
        verdict = F.when(is_invalid, "bad").otherwise("good")
        classified_df = rekeyed_df.withColumns(
            {
                "delivered_date": F.when(is_invalid, F.col("delivered_date")),
                "verdict": verdict,
            }
        )
        write_parquet(
            classified_df, join_path(folder, "logs", f"batch={batch_id}"), ["verdict"]
        )

    return start(raw_logs.writeStream.foreachBatch(write_batch), folder, interval)


def read_rekeyed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid rows written by ``start_rekeying``."""
    return _read_logs_by_verdict(spark, folder, "good").select(*REKEYED_LOGS_SCHEMA)


def read_quarantined_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows quarantined by ``start_rekeying``, with their raw date values."""
    return _read_logs_by_verdict(spark, folder, "bad").drop("log_date", "verdict")


def _read_logs_by_verdict(spark: SparkSession, folder: str, verdict: str) -> DataFrame:
    return (
        spark.read.schema(_STORED_LOGS)
        .parquet(join_path(folder, "logs"))
        .where(F.col("verdict") == verdict)
    )


def start_monthly_usage(
    raw_logs: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain usage totals per member and month, upserting the rows changed by each micro-batch.

    The state is a few numbers per member and month, and rows are partially aggregated before the shuffle, so a hot
    key costs no more than any other.
    """
    logs_df = with_month(
        filter_valid_dates(parse_dates(raw_logs, USER_LOGS_SCHEMA), "log_date")
    )
    totals_df = logs_df.groupBy("msno", "year_month").agg(
        F.count("*").alias("entries"),
        F.bit_count(day_bits()).alias("listening_days"),
        F.sum(weighted_plays()).alias("songs_sum"),
        F.sum("num_unq").alias("unq_sum"),
        F.max("log_date").alias("last_date"),
    )
    configure_rocksdb_state_store(raw_logs.sparkSession)
    table = _monthly_usage_table(raw_logs.sparkSession, folder)
    return start(
        totals_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
        interval,
    )


def read_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals maintained by ``start_monthly_usage``."""
    return _monthly_usage_table(spark, folder).read()


def _monthly_usage_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, join_path(folder, "monthly_usage"), ["msno", "year_month"])
