"""Reports comparing churned and retained members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import assemble_features, attach_labels, flag_membership
from lapsewise.operators.profiling import box_stats, group_mean, stack

# Daily counts at or above these limits are excluded as outliers because they would flatten the box plots.
PLAY_COUNT_LIMITS = {
    "num_25": 50,
    "num_50": 50,
    "num_985": 50,
    "num_100": 200,
    "num_unq": 200,
}


def churn_by_missingness(
    cohort: DataFrame, transactions: DataFrame, members: DataFrame, key: str
) -> DataFrame:
    """Count the members missing transactions, a member record, or both, by churn label."""
    presence_flags = flag_membership({"pays": transactions, "has_record": members}, key)
    no_transactions = ~F.col("pays").eqNullSafe(True)
    no_record = ~F.col("has_record").eqNullSafe(True)
    return (
        assemble_features(cohort, presence_flags, key=key)
        .groupBy("is_churn")
        .agg(
            F.count("*").alias("members"),
            F.count_if(no_transactions).alias("no_transactions"),
            F.count_if(no_record).alias("no_member_record"),
            F.count_if(no_transactions & no_record).alias("missing_both"),
        )
    )


def registration_lengths(
    transactions: DataFrame, members: DataFrame, cohort: DataFrame, key: str
) -> DataFrame:
    """Add the signed ``days`` from registration to latest expiry, dropping cohort members missing either date."""
    expiries = transactions.groupBy(key).agg(
        F.max("membership_expire_date").alias("max_expiry")
    )
    days = F.datediff("max_expiry", "registration_init_time").alias("days")
    return (
        cohort.join(expiries, key)
        .join(members, key)
        .select(*cohort.columns, days)
        .dropna(subset="days")
    )


def registration_length_by_label(
    transactions: DataFrame, members: DataFrame, cohort: DataFrame, key: str
) -> DataFrame:
    """Compute the mean of ``registration_lengths`` and the count of negative lengths by churn label."""
    days = F.col("days")
    return (
        registration_lengths(transactions, members, cohort, key)
        .groupBy("is_churn")
        .agg(
            F.count("*").alias("members"),
            F.avg(days).alias("mean_days"),
            F.count_if(days < 0).alias("negative_members"),
        )
    )


def listening_volume_by_label(usage: DataFrame) -> DataFrame:
    """Compute box plot statistics of ``logavg_secs_p12`` by label and ``months_listening`` bin, plus an ``all`` bin."""
    bins = F.explode(F.array("months_listening", F.lit("all"))).alias(
        "months_listening"
    )
    binned_df = usage.select("is_churn", bins, F.col("logavg_secs_p12").alias("value"))
    return box_stats(binned_df, ["is_churn", "months_listening"]).withColumnRenamed(
        "value_count", "members"
    )


def play_count_box_stats(
    logs: DataFrame,
    cohort: DataFrame,
    key: str,
    limits: Mapping[str, int] = PLAY_COUNT_LIMITS,
) -> DataFrame:
    """Compute box plot statistics by play count column and churn label over the cohort's log rows."""
    trimmed_counts = {
        name: F.when(F.col(name) < limit, F.col(name)) for name, limit in limits.items()
    }
    unpivoted_df = stack(
        attach_labels(logs, cohort, key), trimmed_counts, "measure", ["is_churn"]
    )
    return box_stats(unpivoted_df, ["measure", "is_churn"])


def feature_means_by_label(
    labelled_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and 95% confidence interval by churn label. Booleans are cast to 0 or 1."""
    unpivoted_df = stack(
        labelled_df,
        {name: F.col(name).cast("double") for name in features},
        "feature",
        ["is_churn"],
    )
    return group_mean(unpivoted_df, ["feature", "is_churn"], "value", "mean_value")


def churn_rate_by_level(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the churn rate and 95% confidence interval for each feature level. Levels are cast to strings."""
    unpivoted_df = stack(
        labelled_df,
        {name: F.col(name).cast("string") for name in features},
        "feature",
        ["is_churn"],
    )
    group_cols = ["feature", "feature_level"]
    churner_count = F.sum("is_churn").alias("churners")
    return group_mean(
        unpivoted_df.withColumnRenamed("value", "feature_level"),
        group_cols,
        "is_churn",
        "churn_rate",
        [churner_count],
    )
