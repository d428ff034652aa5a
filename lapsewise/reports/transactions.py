"""Anomaly reports for the payment data. A transaction is *odd* if its expiry date precedes its transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.payments import (
    history_order,
    is_epoch_expiry,
    expires_before_transaction,
)
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.profiling import crosstab
from lapsewise.operators.rows import preview
from lapsewise.operators.skew import shuffle_partitions
from lapsewise.sources.scratch import materialize

CROSSTAB_PAIRS = (
    ("odd", "epoch"),
    ("odd", "in_train"),
    ("odd", "is_auto_renew"),
    ("odd", "is_cancel"),
    ("in_train", "epoch"),
)


def flag_odd_transactions(transactions: DataFrame, key: str) -> DataFrame:
    """Add ``is_odd``, ``is_epoch`` and ``member_has_odd``. Few members are affected, so a join replaces a window."""
    affected_members = materialize(
        transactions.where(expires_before_transaction())
        .select(key, F.lit(True).alias("member_has_odd"))
        .distinct()
    )
    return join_lookup(transactions, affected_members, key, "left").select(
        *transactions.columns,
        expires_before_transaction().alias("is_odd"),
        is_epoch_expiry().alias("is_epoch"),
        F.isnotnull("member_has_odd").alias("member_has_odd"),
    )


def odd_transaction_report(transactions: DataFrame, key: str) -> DataFrame:
    """Summarise odd transactions in one row, counting members, auto-renewals, cancellations and epoch expiries."""
    is_auto_renew = F.col("is_auto_renew") == 1
    is_cancel = F.col("is_cancel") == 1
    conditions = {
        "odd_auto_renew": is_auto_renew,
        "odd_cancel": is_cancel,
        "odd_auto_renew_cancel": is_auto_renew & is_cancel,
        "odd_epoch": is_epoch_expiry(),
    }
    member_counts = transactions.groupBy(key).agg(
        F.count("*").alias("all_rows"),
        F.count_if(expires_before_transaction()).alias("odd_rows"),
        *(
            F.count_if(expires_before_transaction() & condition).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return member_counts.agg(
        F.sum("all_rows").alias("all_rows"),
        F.count("*").alias("all_members"),
        F.sum("odd_rows").alias("odd_rows"),
        F.count_if(F.col("odd_rows") > 0).alias("odd_members"),
        F.try_divide(F.sum("odd_rows"), F.sum("all_rows")).alias("odd_share"),
        *(F.sum(name).alias(name) for name in conditions),
    ).fillna(0, ["all_rows", "odd_rows", *conditions])


def odd_transaction_crosstabs(
    transactions: DataFrame, train_df: DataFrame, key: str
) -> DataFrame:
    """Build 2x2 crosstabs for ``CROSSTAB_PAIRS``, pre-aggregating to at most 16 rows per member before the join."""
    flags = (
        expires_before_transaction().cast("int").alias("odd"),
        is_epoch_expiry().cast("int").alias("epoch"),
        "is_auto_renew",
        "is_cancel",
    )
    counts = (
        transactions.groupBy(key, *flags)
        .count()
        .join(train_df.select(key, F.lit(1).alias("in_train")), key, "left")
    )
    return crosstab(counts.fillna(0, "in_train"), CROSSTAB_PAIRS).withColumnRenamed(
        "count", "txn_count"
    )


def unexplained_odd_transactions(
    transactions: DataFrame, key: str, n: int = 15
) -> DataFrame:
    """Return the first ``n`` odd transactions not explained by auto-renewal or an epoch (1970) expiry date."""
    return preview(
        transactions.where(
            expires_before_transaction()
            & ~is_epoch_expiry()
            & (F.col("is_auto_renew") == 0)
        ),
        [key, *history_order()],
        n,
    )


def price_plan_matrix(transactions: DataFrame) -> DataFrame:
    """Count transactions by list price and plan length in long format, with null counts for missing combinations.

    Plan lengths are 16-bit integers, which bounds the size of the array exploded for each price.
    """
    group_cols = ["plan_list_price", "payment_plan_days"]
    counts = materialize(
        transactions.groupBy(*group_cols).agg(F.count("*").alias("txn_count"))
    )
    plan_lengths = F.lit(
        counts.agg(F.collect_set("payment_plan_days")).first()[0]
    ).cast("array<int>")
    prices = counts.select("plan_list_price").repartition(
        shuffle_partitions(transactions.sparkSession), "plan_list_price"
    )
    grid = prices.distinct().withColumn("payment_plan_days", F.explode(plan_lengths))
    return grid.join(counts, group_cols, "left")
