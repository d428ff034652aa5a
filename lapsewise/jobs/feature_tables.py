"""Build a cohort's transaction and usage feature tables, and combine them into a design matrix.

A feature folder holds ``transactions_<cohort>`` and ``usage_<cohort>`` as CSV, and the centroids in ``centres``. The
``engagement_<cohort>`` and ``plans_<cohort>`` tables are optional and are not included in the design matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.engagement import engagement_features
from lapsewise.features.listening import (
    listening_curves,
    listening_habits,
    monthly_activity,
    usage_features,
)
from lapsewise.features.members import Levels, member_levels
from lapsewise.features.payments import (
    transaction_features,
    most_frequent_plan_and_method,
)
from lapsewise.features.repair import repair_seconds
from lapsewise.ml.clusters import Centroids, cluster_usage
from lapsewise.ml.design import DesignMatrix, prepare_matrix
from lapsewise.operators.encoding import fit_levels, one_hot
from lapsewise.operators.joins import merge_feature_tables
from lapsewise.operators.missing import validate_no_missing_values
from lapsewise.operators.rows import union_with_source, as_of
from lapsewise.parallel import run_concurrently, map_concurrently
from lapsewise.sources.csv_files import read_table, write_csv
from lapsewise.sources.files import join_path
from lapsewise.sources.scratch import materialize

# Categorical columns to one-hot encode, mapped to their output column prefixes.
INDICATED_LEVELS = {"plan_level": "pmt_plan", "method_level": "pmt_method"}


@dataclass(frozen=True)
class Cohort:
    """Members to build features for as of a snapshot. ``rows`` has ``new_id``, ``is_churn`` and optionally ``msno``."""

    name: str
    rows: DataFrame
    snapshot: date


@dataclass(frozen=True)
class FeatureTables:
    """A cohort's transaction and usage feature tables, and the centroids used to assign its clusters."""

    cohort: str
    payments: DataFrame
    usage: DataFrame
    centres: Centroids


@dataclass(frozen=True)
class ListeningSummary:
    """The ``listening_habits`` and ``listening_curves`` aggregates of re-keyed logs as of a snapshot date."""

    habits: DataFrame
    curves: DataFrame
    snapshot: date

    @classmethod
    def of(cls, logs: DataFrame, snapshot: date) -> ListeningSummary:
        """Filter logs to the snapshot, then repair and aggregate them. Repair quantiles also exclude later rows."""
        activity = monthly_activity(
            repair_seconds(as_of(logs, "log_date", snapshot)), "new_id"
        )
        listeners = materialize(
            listening_habits(activity, "new_id", snapshot, listening_curves(snapshot))
        )
        return cls(
            listeners.drop("series"), listeners.select("new_id", "series"), snapshot
        )

    def fit_centres(self) -> Centroids:
        """Fit cluster centroids to the listening curves."""
        return cluster_usage(self.curves, "new_id")

    def features(self, cohort: DataFrame, centroids: Centroids) -> DataFrame:
        """Build the usage feature table for a cohort."""
        clusters = centroids.assign(self.curves).select("new_id", "cluster9")
        return usage_features(
            self.habits,
            clusters,
            cohort.select("new_id", "is_churn"),
            "new_id",
            self.snapshot,
        )


def transactions_path(folder: str, cohort: str) -> str:
    """Return the path of a cohort's transaction feature table."""
    return join_path(folder, f"transactions_{cohort}")


def usage_path(folder: str, cohort: str) -> str:
    """Return the path of a cohort's usage feature table."""
    return join_path(folder, f"usage_{cohort}")


def centres_path(folder: str) -> str:
    """Return the path of the centroids fitted on the training snapshot."""
    return join_path(folder, "centres")


def write_transaction_features(
    transactions: DataFrame,
    members: DataFrame,
    cohort: Cohort,
    folder: str,
    key: str = "new_id",
) -> DataFrame:
    """Build, validate and write a cohort's transaction feature table, overwriting any existing output."""
    table = transaction_features(
        transactions, members, cohort.rows, key, cohort.snapshot
    ).drop("msno")
    return _validate_and_write(table, transactions_path(folder, cohort.name))


def write_centres(summary: ListeningSummary, folder: str) -> Centroids:
    """Fit centroids on the training snapshot and save them for reuse by all cohorts."""
    centroids = summary.fit_centres()
    centroids.save(summary.curves.sparkSession, centres_path(folder))
    return centroids


def write_usage_features(
    summary: ListeningSummary, cohort: Cohort, folder: str
) -> DataFrame:
    """Build a cohort's usage feature table with the saved centroids, validate it and overwrite any existing output."""
    centroids = Centroids.load(cohort.rows.sparkSession, centres_path(folder))
    return _validate_and_write(
        summary.features(cohort.rows, centroids), usage_path(folder, cohort.name)
    )


def write_engagement_features(
    logs: DataFrame,
    members: DataFrame,
    cohort: Cohort,
    folder: str,
    key: str = "new_id",
) -> DataFrame:
    """Build, validate and write a cohort's engagement table. Logs are keyed by ``new_id``, members by ``key``."""
    repaired_logs = repair_seconds(as_of(logs, "log_date", cohort.snapshot))
    registrations = cohort.rows.drop("is_churn").join(
        members.select(key, "registration_init_time"), key, "left"
    )
    table = materialize(
        engagement_features(repaired_logs, registrations, "new_id", cohort.snapshot)
    )
    _validate_and_write(
        table.drop("msno"), join_path(folder, f"engagement_{cohort.name}")
    )
    return table


def write_plan_indicators(
    transactions: DataFrame, cohorts: Sequence[Cohort], folder: str, key: str = "new_id"
) -> DataFrame:
    """One-hot encode members' most frequent plan and payment method, write a table per cohort and return their union.

    The vocabulary is fitted on the first cohort and applied to all. Level 0, which represents rare values and members
    without transactions, has no indicator column.
    """

    def get_cohort_levels(cohort: Cohort) -> DataFrame:
        most_frequent = most_frequent_plan_and_method(
            as_of(transactions, "transaction_date", cohort.snapshot), key
        )
        return (
            cohort.rows.select(key)
            .join(most_frequent.select(key, *INDICATED_LEVELS), key, "left")
            .fillna(0)
        )

    table = materialize(
        union_with_source(
            {cohort.name: get_cohort_levels(cohort) for cohort in cohorts}, "cohort"
        )
    )
    vocabularies = fit_levels(
        table.where(F.col("cohort") == cohorts[0].name), list(INDICATED_LEVELS)
    )
    for column, prefix in INDICATED_LEVELS.items():
        nonzero_levels = [level for level in vocabularies[column] if level != 0]
        table = one_hot(
            table.withColumn("level", F.col(column)), "level", nonzero_levels, prefix
        )
    for cohort in cohorts:
        cohort_df = table.where(F.col("cohort") == cohort.name).drop(
            "cohort", *INDICATED_LEVELS
        )
        write_csv(cohort_df, join_path(folder, f"plans_{cohort.name}"))
    return table


def _validate_and_write(table: DataFrame, path: str) -> DataFrame:
    validate_no_missing_values(table)
    write_csv(table, path)
    return table


def read_design_matrix(
    spark: SparkSession,
    folder: str,
    id_map: DataFrame,
    cohorts: Sequence[str] = ("train", "test"),
) -> DesignMatrix:
    """Join the stored feature tables, which must match one-to-one and have the same columns for all cohorts."""

    def read_cohort_features(cohort: str) -> DataFrame:
        paths = transactions_path(folder, cohort), usage_path(folder, cohort)
        tables = map_concurrently(spark, lambda path: read_table(spark, path), paths)
        return merge_feature_tables(*tables, key="new_id").join(id_map, "new_id")

    return prepare_matrix(
        dict(
            zip(
                cohorts,
                map_concurrently(spark, read_cohort_features, cohorts),
                strict=True,
            )
        )
    )


def build_feature_tables(
    transactions: DataFrame,
    members: DataFrame,
    logs: DataFrame,
    cohorts: Sequence[Cohort],
    key: str = "msno",
    levels: Levels | None = None,
) -> list[FeatureTables]:
    """Build both feature tables for each cohort concurrently, fitting centroids on the first cohort's snapshot.

    Transactions and members are keyed by ``key``, the logs by ``new_id``, and the cohorts by both. If ``members``
    is a subset of the member table, pass the full table's vocabulary as ``levels``.
    """
    spark = transactions.sparkSession

    def build_payment_tables() -> list[DataFrame]:
        vocabulary = levels or member_levels(members)
        return map_concurrently(
            spark,
            lambda cohort: transaction_features(
                transactions, members, cohort.rows, key, cohort.snapshot, vocabulary
            ),
            cohorts,
        )

    def summarise_listening(
        cohort: Cohort,
    ) -> tuple[ListeningSummary, Centroids | None]:
        summary = ListeningSummary.of(logs, cohort.snapshot)
        return summary, summary.fit_centres() if cohort is cohorts[0] else None

    def build_usage_tables() -> tuple[list[DataFrame], Centroids]:
        summaries, (centroids, *_) = zip(
            *map_concurrently(spark, summarise_listening, cohorts), strict=True
        )
        pairs = zip(summaries, cohorts, strict=True)
        build_tasks = (
            partial(summary.features, cohort.rows, centroids)
            for summary, cohort in pairs
        )
        return run_concurrently(spark, *build_tasks), centroids

    payments, (usage, centroids) = run_concurrently(
        spark, build_payment_tables, build_usage_tables
    )
    return [
        FeatureTables(cohort.name, *tables, centroids)
        for cohort, *tables in zip(cohorts, payments, usage, strict=True)
    ]


def write_feature_tables(tables: Sequence[FeatureTables], folder: str) -> None:
    """Validate and write the output of ``build_feature_tables``, overwriting existing tables."""
    tables_by_path = {
        transactions_path(folder, features.cohort): features.payments.drop("msno")
        for features in tables
    }
    tables_by_path |= {
        usage_path(folder, features.cohort): features.usage for features in tables
    }
    spark = tables[0].usage.sparkSession
    write_tasks = (
        partial(_validate_and_write, table, path)
        for path, table in tables_by_path.items()
    )
    run_concurrently(
        spark,
        *write_tasks,
        partial(tables[0].centres.save, spark, centres_path(folder)),
    )
