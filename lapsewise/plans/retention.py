"""Queries on churn over time, using labels derived from the payment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.features import labels, spells
from lapsewise.plans.study import ALL_DATES
from lapsewise.reports import retention
from lapsewise.snapshots import BACKTEST_SNAPSHOT, TEST_SNAPSHOT
from lapsewise.sources.exports import Exports

# The end of the first month with payments.
FIRST_SNAPSHOT = date(2015, 1, 31)


def derive_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive churn labels from payments for the members due for renewal in each past month."""
    txn = Exports(spark, data_dir).transactions(ALL_DATES)
    return labels.derive_churn_labels(txn, "msno", FIRST_SNAPSHOT, BACKTEST_SNAPSHOT)


def churn_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of members due for renewal in each past month, with 95% confidence intervals."""
    return retention.churn_rate_by_month(derive_churn_labels(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labels supplied for the February cohort with those derived from payments."""
    supplied_labels = {BACKTEST_SNAPSHOT: Exports(spark, data_dir).table("train_v1")}
    return retention.label_agreement(
        derive_churn_labels(spark, data_dir), supplied_labels, "msno"
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's continuous subscription periods, splitting on gaps over 30 days and flagging lapses."""
    return spells.subscription_spells(
        Exports(spark, data_dir).transactions(TEST_SNAPSHOT), "msno", TEST_SNAPSHOT
    )


def plan_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for members' first subscriptions, by initial plan length."""
    first_subscriptions = retention.first_subscriptions(
        subscription_spells(spark, data_dir), TEST_SNAPSHOT
    )
    return retention.survival_curves(first_subscriptions, "plan_days")


def listening_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the listening activity of churned and renewed members in each of the twelve weeks before expiry."""
    exports = Exports(spark, data_dir)
    cases = derive_churn_labels(spark, data_dir)
    return retention.listening_before_expiry(
        cases, exports.transactions(ALL_DATES), exports.logs(ALL_DATES), "msno"
    )
