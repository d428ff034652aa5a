"""Backfill point-in-time features for monthly snapshots, scanning the transactions and logs once each."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame

from lapsewise.features.listening import monthly_visits
from lapsewise.features.listening_aggregates import (
    MAX_STREAK,
    activity_span,
    inactive_streak,
)
from lapsewise.features.payments import payment_history, summarize_history
from lapsewise.operators.joins import assemble_features
from lapsewise.operators.missing import fill_constants
from lapsewise.operators.rows import as_of
from lapsewise.parallel import run_concurrently, map_concurrently
from lapsewise.sources.files import join_path
from lapsewise.sources.outputs import read_receipt, write_table
from lapsewise.sources.scratch import materialize

PAYMENT_COLUMNS = (
    "txn_cnt",
    "avg_daily_paid",
    "prev_churn_per",
    "last_cancel",
    "lst_memb_expire_days",
)
NO_HISTORY_DEFAULTS = {
    **dict.fromkeys(PAYMENT_COLUMNS, 0),
    "total_entries": 0,
    "ul_tenure": 0,
    "no_songs_cp6": MAX_STREAK,
}


def snapshot_backfill(
    txn: DataFrame,
    logs: DataFrame,
    cohorts: Mapping[date, DataFrame],
    path: str,
    rebuild: Collection[date] = (),
    key: str = "msno",
) -> DataFrame:
    """Write features for each month-end snapshot's cohort and return all stored snapshots.

    Each snapshot is written to its own partition. Completed partitions are skipped unless listed in ``rebuild``, so
    an interrupted run can resume and rebuilding one snapshot does not affect the others.
    """
    spark = txn.sparkSession
    if any((snapshot + timedelta(days=1)).day != 1 for snapshot in cohorts):
        raise ValueError("snapshots must be the last day of a month")
    partitions = {
        snapshot: join_path(path, f"snapshot_date={snapshot}") for snapshot in cohorts
    }
    pending = [
        snapshot
        for snapshot in cohorts
        if snapshot in rebuild or not read_receipt(spark, partitions[snapshot])
    ]
    if pending:
        history, visits = run_concurrently(
            spark,
            lambda: materialize(
                payment_history(as_of(txn, "transaction_date", max(pending)), key)
            ),
            lambda: materialize(
                monthly_visits(as_of(logs, "log_date", max(pending)), key)
            ),
        )

        def write_partition(snapshot: date) -> None:
            write_table(
                _build_snapshot_features(
                    history, visits, cohorts[snapshot], key, snapshot
                ),
                partitions[snapshot],
                force=True,
            )

        map_concurrently(spark, write_partition, pending)
    all_snapshots = spark.read.parquet(path)
    return all_snapshots.select(
        "snapshot_date", *all_snapshots.drop("snapshot_date").columns
    )


def _build_snapshot_features(
    history: DataFrame, visits: DataFrame, cohort: DataFrame, key: str, snapshot: date
) -> DataFrame:
    payments = summarize_history(history, key, snapshot).select(key, *PAYMENT_COLUMNS)
    listening = (
        as_of(visits, "last_date", snapshot)
        .groupBy(key)
        .agg(*activity_span(), *inactive_streak(snapshot))
    )
    return fill_constants(
        assemble_features(cohort, payments, listening, key=key), NO_HISTORY_DEFAULTS
    )
