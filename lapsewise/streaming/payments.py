"""Streaming jobs for raw transactions, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.payments import history_key
from lapsewise.operators.history import order_history
from lapsewise.operators.rows import union_batches, repeat_rows
from lapsewise.snapshots import GRACE_DAYS
from lapsewise.sources.files import join_path
from lapsewise.sources.keyed_table import KeyedTable
from lapsewise.sources.schemas import (
    TRANSACTIONS_SCHEMA,
    filter_valid_dates,
    parse_dates,
)
from lapsewise.sources.scratch import materialize
from lapsewise.streaming.inbox import configure_rocksdb_state_store, start

_PERIOD_KEY_COLUMNS = ("msno", "transaction_date", "membership_expire_date")
_LAPSE_KEY_COLUMNS = ("msno", "expired_on", "returned_on")


def _parse_valid_transactions(raw_txn: DataFrame) -> DataFrame:
    return filter_valid_dates(
        parse_dates(raw_txn, TRANSACTIONS_SCHEMA), "transaction_date"
    )


def start_subscription_state(
    raw_txn: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each member's payment totals and latest transaction, upserting the rows changed by each micro-batch.

    The latest transaction is the maximum by ``history_key``, so, like the totals, it is independent of arrival order.
    """
    latest_fields = {
        "last_txn_date": "transaction_date",
        "last_expiry": "membership_expire_date",
        "last_method": "payment_method_id",
        "last_ar": "is_auto_renew",
        "last_cancel": "is_cancel",
    }
    totals_df = (
        _parse_valid_transactions(raw_txn)
        .groupBy("msno")
        .agg(
            F.count("*").alias("txn_cnt"),
            F.sum("is_cancel").alias("cancel_cnt"),
            F.sum("actual_amount_paid").alias("total_paid"),
            F.min("transaction_date").alias("first_txn_date"),
            F.max("membership_expire_date").alias("max_expiry"),
            F.max(history_key()).alias("latest"),
        )
    )
    state_df = totals_df.withColumns(
        {name: F.col("latest")[field] for name, field in latest_fields.items()}
    ).drop("latest")
    configure_rocksdb_state_store(raw_txn.sparkSession)
    table = _state_table(raw_txn.sparkSession, folder)
    return start(
        state_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder,
        interval,
    )


def read_subscription_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``start_subscription_state``."""
    return _state_table(spark, folder).read()


def _state_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, join_path(folder, "subscriptions"), ["msno"])


def start_renewal_lapses(
    raw_txn: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of renewals after a lapse, retracting or updating those invalidated by late data.

    A late row can fall anywhere in a member's history, so the full history must be retained. It is stored as a table
    of dates rather than as per-member state, which would send a hot key to a single task. Each micro-batch reads its
    members' buckets once, recomputes their lapses and upserts only the changes.
    """
    spark = raw_txn.sparkSession
    history_table = KeyedTable(spark, join_path(folder, "history"), _PERIOD_KEY_COLUMNS)
    lapse_table = _lapse_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        members_df = materialize(batch_df.select("msno").distinct())
        existing_history_df, existing_lapses_df = (
            table.look_up(members_df, before=batch_id)
            for table in (history_table, lapse_table)
        )
        incoming_df = batch_df.withColumns({"copies": F.lit(1), "is_new": F.lit(True)})
        grouped_periods = union_batches(
            incoming_df, *filter(None, [existing_history_df])
        ).groupBy(*_PERIOD_KEY_COLUMNS)
        history_df = materialize(
            grouped_periods.agg(
                F.sum("copies").alias("copies"), F.max("is_new").alias("is_new")
            )
        )
        history_table.upsert(history_df.where("is_new").drop("is_new"), batch_id)
        lapse_table.upsert(
            _find_changed_lapses(
                _find_lapses(history_df.drop("is_new")), existing_lapses_df
            ),
            batch_id,
        )

    return start(
        _parse_valid_transactions(raw_txn)
        .select(*_PERIOD_KEY_COLUMNS)
        .writeStream.foreachBatch(upsert_batch),
        folder,
        interval,
    )


def read_renewal_lapses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current lapses maintained by ``start_renewal_lapses``, one row per lapse, including duplicates."""
    lapses_df = repeat_rows(_lapse_table(spark, folder).read(), "copies")
    return lapses_df.select(
        *_LAPSE_KEY_COLUMNS, F.datediff("returned_on", "expired_on").alias("gap_days")
    )


def _find_lapses(history_df: DataFrame) -> DataFrame:
    """Find lapses and their counts (``found``) in a deduplicated history with row counts in ``copies``.

    Rows tied on both dates give the same gaps in any order, so sorting by the dates is sufficient. A row's first
    occurrence is compared with the previous row's expiry date, and each duplicate with the row's own expiry date.
    """
    txn_date_col = "transaction_date"
    expiry_col = "membership_expire_date"
    ordered_df = order_history(
        history_df,
        "msno",
        [txn_date_col, F.isnull(expiry_col), expiry_col],
        "txn_no",
        previous=[expiry_col],
    )
    first_occurrence = F.struct(
        F.col(f"previous_{expiry_col}").alias("expired_on"),
        F.lit(1).cast("bigint").alias("found"),
    )
    duplicates = F.struct(
        F.col(expiry_col).alias("expired_on"), (F.col("copies") - 1).alias("found")
    )
    gaps_df = ordered_df.select(
        "msno",
        F.col(txn_date_col).alias("returned_on"),
        F.inline(F.array(first_occurrence, duplicates)),
    )
    return gaps_df.where(F.datediff("returned_on", "expired_on") > GRACE_DAYS)


def _find_changed_lapses(
    recomputed_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the lapses whose recomputed count differs from the stored count, with the new count in ``copies``."""
    combined_df = union_batches(
        recomputed_df.withColumn("copies", F.lit(0)), *filter(None, [existing_df])
    ).fillna(0, "found")
    counts_df = combined_df.groupBy(*_LAPSE_KEY_COLUMNS).agg(
        F.sum("found").alias("copies"), F.sum("copies").alias("recorded")
    )
    return counts_df.where(F.col("copies") != F.col("recorded")).drop("recorded")


def _lapse_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the lapse table, which has one row per distinct lapse with its count in ``copies`` (0 if retracted)."""
    return KeyedTable(spark, join_path(folder, "lapses"), _LAPSE_KEY_COLUMNS)
