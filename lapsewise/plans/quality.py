"""Data quality queries that audit a release for coverage, missing values and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import profiling
from lapsewise.operators.rows import union_batches, union_with_source
from lapsewise.parallel import map_concurrently
from lapsewise.reports import coverage, transactions
from lapsewise.snapshots import TRAIN_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.schemas import TABLE_SCHEMAS, get_date_columns

COHORTS = ("train", "test")
RECORDS = ("members", "transactions", "user_logs")


def _load_raw_tables(exports: Exports) -> dict[str, DataFrame]:
    return dict(
        zip(
            TABLE_SCHEMAS,
            map_concurrently(exports.spark, exports.as_delivered, TABLE_SCHEMAS),
            strict=True,
        )
    )


def _load_current_cohorts(exports: Exports) -> dict[str, DataFrame]:
    return {name: exports.raw(f"{name}_v2") for name in COHORTS}


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row, column and distinct member counts between the two releases of each dataset."""
    tables = _load_raw_tables(Exports(spark, data_dir))
    pairs = {
        name: (tables[f"{name}_v1"], tables[f"{name}_v2"])
        for name in (*COHORTS, *RECORDS)
    }
    return union_with_source(
        {
            name: coverage.compare_versions(*pair, "msno")
            for name, pair in pairs.items()
        },
        "dataset",
    )


def cohort_presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each cohort member appears in the member, transaction and log tables and in the other cohort."""
    exports = Exports(spark, data_dir)
    tables_by_flag = {
        "in_members": exports.raw("members_v2"),
        "in_transactions": exports.transactions(),
        "in_logs": exports.logs(),
    }
    return coverage.cohort_presence(
        _load_current_cohorts(exports), tables_by_flag, "msno"
    )


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per cohort, the members matched in each table of the same release and those with no match in any."""
    exports = Exports(spark, data_dir)

    def get_release_coverage(suffix: str) -> DataFrame:
        cohorts = {
            f"{name}_{suffix}": exports.raw(f"{name}_{suffix}") for name in COHORTS
        }
        return coverage.key_coverage(
            cohorts, {name: exports.raw(f"{name}_{suffix}") for name in RECORDS}, "msno"
        )

    return union_batches(get_release_coverage("v1"), get_release_coverage("v2"))


def late_only_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members of each cohort whose transactions all fall after the training snapshot."""
    exports = Exports(spark, data_dir)
    return coverage.late_only_members(
        exports.transactions(), _load_current_cohorts(exports), "msno", TRAIN_SNAPSHOT
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every raw table."""
    tables = _load_raw_tables(Exports(spark, data_dir))
    return union_with_source(
        {name: profiling.null_report(df) for name, df in tables.items()}, "table_name"
    )


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and the valid, null and malformed value counts of each raw date column."""
    exports = Exports(spark, data_dir)
    date_columns = {
        table: columns
        for table, schema in TABLE_SCHEMAS.items()
        if (columns := get_date_columns(schema))
    }
    ranges = {
        table: coverage.date_ranges(exports.raw(table), columns)
        for table, columns in date_columns.items()
    }
    return union_with_source(ranges, "table_name")


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members in the transactions and logs, per month and overall, as a release sanity check."""
    exports = Exports(spark, data_dir)
    estimates = {
        "transactions": coverage.estimate_members_by_month(
            exports.transactions(), "msno", "transaction_date"
        ),
        "user_logs": coverage.estimate_members_by_month(
            exports.logs(), "msno", "log_date"
        ),
    }
    return union_with_source(estimates, "dataset")


def flag_odd_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose expiry precedes the transaction date, and their members, as of the training snapshot."""
    return transactions.flag_odd_transactions(
        Exports(spark, data_dir).transactions(TRAIN_SNAPSHOT), "msno"
    )


def odd_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expiry anomalies (expiry before transaction date) by auto-renewal, cancellation and Unix epoch expiry."""
    return transactions.odd_transaction_report(
        Exports(spark, data_dir).transactions(TRAIN_SNAPSHOT), "msno"
    )


def odd_transaction_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate expiry anomalies against cohort membership, auto-renewal, cancellation and Unix epoch expiry."""
    exports = Exports(spark, data_dir)
    return transactions.odd_transaction_crosstabs(
        exports.transactions(TRAIN_SNAPSHOT), exports.raw("train_v2"), "msno"
    )


def unexplained_odd_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first transactions with an expiry anomaly not explained by auto-renewal or a Unix epoch expiry."""
    return transactions.unexplained_odd_transactions(
        Exports(spark, data_dir).transactions(TRAIN_SNAPSHOT), "msno"
    )
