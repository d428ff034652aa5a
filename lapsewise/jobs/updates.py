"""Apply numbered releases to stored tables incrementally, without a full rebuild. Each release is applied once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.monthly import monthly_usage, with_month
from lapsewise.functions.listening import weighted_plays
from lapsewise.sources.files import join_path
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.outputs import (
    list_partition_values,
    read_receipt,
    write_once,
    write_parquet,
)
from lapsewise.sources.schemas import filter_valid_dates

FIRST_RELEASE = 1

_SUMMARY_SCHEMA = (
    "msno string, year_month int, entries bigint, added_entries bigint,"
    " songs_sum double, songs_median double, unq_sum bigint, unq_median double"
)


def merge_members(
    target_df: DataFrame, source_df: DataFrame, key: str = "msno"
) -> DataFrame:
    """Upsert a full member export into the target, preserving members and columns missing from the export.

    ``outcome`` records whether a member was inserted, updated, unchanged, or retained (missing from the export).
    """
    source_columns = source_df.drop(key).columns
    aligned_target_df = target_df.drop("outcome").unionByName(
        source_df.limit(0), allowMissingColumns=True
    )
    target_only_columns = aligned_target_df.drop(key, *source_columns).columns
    joined_df = aligned_target_df.select(
        key, F.struct(*source_columns).alias("_old"), *target_only_columns
    ).join(source_df.select(key, F.struct(*source_columns).alias("_new")), key, "full")
    outcome = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.isnull("_new"), "retained")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
        .otherwise("updated")
    )
    latest_record = F.coalesce("_new", "_old")
    return joined_df.select(
        key,
        *(latest_record[name].alias(name) for name in source_columns),
        *target_only_columns,
        outcome.alias("outcome"),
    )


def upsert_members(source_df: DataFrame, release_number: int, path: str) -> DataFrame:
    """Upsert a member export at ``path`` unless this or a later release was already applied, and return the table.

    The new version is written separately from the old one, so an interrupted run leaves one of them intact.
    """
    table = KeyedTable(source_df.sparkSession, path, ["msno"])
    latest_version = table.latest_version()
    if latest_version is None:
        table.replace(
            source_df.withColumn("outcome", F.lit("inserted")), release_number
        )
    elif latest_version < release_number:
        table.replace(merge_members(table.read(), source_df), release_number)
    return table.read()


def merge_log_release(logs: DataFrame, release_number: int, folder: str) -> DataFrame:
    """Append a release to the stored logs, then refresh and return the monthly summaries.

    Medians cannot be updated incrementally, so the affected months are recomputed from the stored rows, which are
    partitioned by month. Other partitions are neither read nor written. Aggregates are overwritten rather than
    incremented, so retrying an interrupted run cannot double-count rows.
    """
    spark = logs.sparkSession
    logs_path = join_path(folder, "logs")
    summaries_path = join_path(folder, "summaries")
    release_partition = f"release={release_number}"
    valid_logs = with_month(filter_valid_dates(logs, "log_date"))

    def refresh_summaries(_: str) -> None:
        affected_months = list_partition_values(
            spark, join_path(logs_path, release_partition), "year_month"
        )
        releases = list_partition_values(spark, logs_path, "release")
        committed_releases = [
            number
            for number in releases
            if read_receipt(spark, join_path(logs_path, f"release={number}"))
        ]
        all_logs = spark.read.schema(
            f"{valid_logs.schema.toDDL()}, release int"
        ).parquet(logs_path)
        affected_logs = all_logs.where(
            F.col("year_month").isin(affected_months)
            & F.col("release").isin(committed_releases)
        )
        writer = (
            _summarise_logs(affected_logs)
            .hint("rebalance", "year_month")
            .write.partitionBy("year_month")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            summaries_path
        )

    write_once(
        spark,
        join_path(logs_path, release_partition),
        lambda path: write_parquet(valid_logs, path, ["year_month"], rebalance=True),
    )
    write_once(
        spark, join_path(folder, "applied", release_partition), refresh_summaries
    )
    return read_log_summaries(spark, folder)


def read_log_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summaries written by ``merge_log_release``. ``added_entries`` counts rows added after release 1."""
    summaries = spark.read.schema(_SUMMARY_SCHEMA).parquet(
        join_path(folder, "summaries")
    )
    return summaries.select(
        "msno", "year_month", *summaries.drop("msno", "year_month").columns
    )


def _summarise_logs(logs: DataFrame) -> DataFrame:
    count_exprs = [
        F.count("*").alias("entries"),
        F.count_if(F.col("release") > FIRST_RELEASE).alias("added_entries"),
    ]
    measures = {"songs": "songs", "unq": "num_unq"}
    return monthly_usage(
        logs.withColumn("songs", weighted_plays()), "msno", measures, count_exprs
    )
