"""Queries on payments and member records, as of the training snapshot unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.features import members, payments
from lapsewise.jobs.feature_tables import (
    INDICATED_LEVELS,
    Cohort,
    write_plan_indicators,
    write_transaction_features,
)
from lapsewise.operators.encoding import pack_indicators
from lapsewise.plans.study import Study
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT
from lapsewise.sources.csv_files import write_csv
from lapsewise.sources.exports import Exports
from lapsewise.sources.scratch import new_scratch_path


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Exports(spark, data_dir).transactions(TRAIN_SNAPSHOT)


def transaction_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment feature table for the training cohort."""
    study = Study(spark, data_dir)
    return _build_feature_table(study, study.train)


def transaction_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test cohort's payment feature table, with the training table's schema but as of one month later."""
    study = Study(spark, data_dir)
    return _build_feature_table(study, study.test)


def _build_feature_table(study: Study, cohort: Cohort) -> DataFrame:
    txn = study.transactions(cohort.snapshot)
    features_dir = new_scratch_path(study.spark, "features")
    df = members.pack_profile(
        write_transaction_features(
            txn, study.table("members_v2"), cohort, features_dir, "msno"
        )
    )
    flag_columns = "missing_txns", "missing_memb"
    return df.select(*df.drop(*flag_columns).columns, *flag_columns)


def payment_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, total plan days, price per day, discounts and free trials per member."""
    return payments.payment_amounts(_load_transactions(spark, data_dir), "msno")


def renewal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prior churn, renewal gaps, payment method changes, auto-renewal and cancellations per member."""
    return payments.renewal_habits(_load_transactions(spark, data_dir), "msno")


def expiry_tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's tenure, plus their current expiry and days overdue relative to the prediction horizon."""
    members_df = Exports(spark, data_dir).table("members_v2")
    return payments.expiry_and_tenure(
        _load_transactions(spark, data_dir), members_df, "msno", TRAIN_SNAPSHOT
    )


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's cleaned age, with registration channel, gender and city as one-hot arrays."""
    return members.pack_profile(
        members.member_profile(Exports(spark, data_dir).table("members_v2"), ["msno"])
    )


def draft_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training cohort's payment totals using raw plan days, imputing missing totals with the mode."""
    cohort = Exports(spark, data_dir).table("train_v2")
    features = payments.draft_payment_features(
        _load_transactions(spark, data_dir), cohort, "msno"
    )
    write_csv(features, new_scratch_path(spark, "draft_payment_features"))
    return features


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each member's transactions and add corrected plan length, renewal gap, churn and method change flags."""
    source_columns = (
        "transaction_date",
        "membership_expire_date",
        "payment_method_id",
        "is_cancel",
    )
    history = payments.payment_history(_load_transactions(spark, data_dir), "msno")
    return history.select(
        "msno",
        "txn_no",
        *source_columns,
        "plan_days",
        "memb_gap",
        "prev_churn",
        "pmt_change",
    )


def first_and_last_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest transaction with their first transaction date and first and last non-null expiry."""
    return payments.first_last_values(_load_transactions(spark, data_dir), "msno")


def usual_plan_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's most frequent plan length and payment method, both as is and with rare values grouped."""
    return payments.most_frequent_plan_and_method(
        _load_transactions(spark, data_dir), "msno"
    )


def plan_method_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode members' modal plan length and payment method at each cohort's snapshot, with a shared schema."""
    exports = Exports(spark, data_dir)
    features_dir = new_scratch_path(spark, "features")
    train = Cohort("train", exports.table("train_v2"), TRAIN_SNAPSHOT)
    test = Cohort("test", exports.table("test_v2"), TEST_SNAPSHOT)
    indicators = write_plan_indicators(
        exports.transactions(TEST_SNAPSHOT), [train, test], features_dir, "msno"
    )
    packed = pack_indicators(indicators, list(INDICATED_LEVELS.values()))
    return packed.withColumnsRenamed(
        {"pmt_plan_flags": "plan_flags", "pmt_method_flags": "method_flags"}
    )
