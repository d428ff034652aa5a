"""Queries that write datasets: ID maps, re-keyed and sharded logs, merged releases and backfilled snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.jobs import backfill, ingest, updates
from lapsewise.plans.study import SNAPSHOTS, Study
from lapsewise.snapshots import TEST_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.scratch import new_scratch_path


def _store_id_map(study: Study) -> str:
    path = new_scratch_path(study.spark, "id_map")
    ingest.store_id_map(study.spark, lambda: study.id_map, path)
    return path


def build_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic integer ID to every member of the two current cohorts."""
    return ingest.read_id_map(spark, _store_id_map(Study(spark, data_dir)))


def recover_dropped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover labelled members found only in the first release, returning their new IDs and re-keyed row counts."""
    study = Study(spark, data_dir)
    source_tables = (
        study.table("train_v1"),
        study.table("members_v1"),
        study.transactions(),
        study.logs(),
    )
    return ingest.recover_dropped_members(
        *source_tables, _store_id_map(study), new_scratch_path(spark, "recovered")
    )


def rekey_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key cohort members' logs to their dense IDs and write them partitioned by month."""
    study = Study(spark, data_dir)
    return ingest.rekey_user_logs(
        study.logs(), _store_id_map(study), new_scratch_path(spark, "user_logs")
    )


def split_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the first release's logs as CSV shards with a bounded row count and summarize the output."""
    return ingest.split_user_logs(
        Exports(spark, data_dir).raw("user_logs_v1"), new_scratch_path(spark, "shards")
    )


def upsert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the second member export into the first and return every member with its merge outcome."""
    exports = Exports(spark, data_dir)
    path = new_scratch_path(spark, "members")
    updates.upsert_members(exports.table("members_v1"), 1, path)
    return updates.upsert_members(exports.table("members_v2"), 2, path)


def merge_late_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the second log release, refresh the affected months and return all monthly summaries."""
    exports = Exports(spark, data_dir)
    output_dir = new_scratch_path(spark, "log_summaries")
    updates.merge_log_release(exports.table("user_logs_v1"), 1, output_dir)
    return updates.merge_log_release(exports.table("user_logs_v2"), 2, output_dir)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time features at three month-end snapshots, each for the cohort next due for renewal."""
    exports = Exports(spark, data_dir)
    cohorts = {snapshot: exports.table(table) for table, snapshot in SNAPSHOTS.items()}
    cohorts[TEST_SNAPSHOT] = cohorts[TEST_SNAPSHOT].withColumn(
        "is_churn", F.lit(None).cast("int")
    )
    fact_tables = exports.transactions(max(cohorts)), exports.logs(max(cohorts))
    return backfill.snapshot_backfill(
        *fact_tables, cohorts, new_scratch_path(spark, "backfill")
    )
