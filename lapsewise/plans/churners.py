"""Queries that compare churners with non-churners in the labelled cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.listening import INACTIVE_MEMBER_DEFAULTS
from lapsewise.features.payments import renewal_habits, transaction_features
from lapsewise.operators.encoding import feature_name
from lapsewise.operators.joins import assemble_features
from lapsewise.operators.missing import fill_constants, fill_statistic
from lapsewise.operators.profiling import correlation_matrix, value_counts
from lapsewise.parallel import run_concurrently
from lapsewise.plans.study import Study
from lapsewise.reports import churners
from lapsewise.snapshots import TRAIN_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.scratch import materialize

COMPARED_BY_MEAN = (
    "payment_plan_days",
    "list_actual_diff",
    "per_lp_high",
    "mean_ar",
    "stopped_ar",
    "mean_cancel",
    "last_cancel",
    "lst_free_trial",
)
COMPARED_BY_LEVEL = (
    "prev_churn_cnt",
    "pmt_change_cnt",
    "no_songs_cp6",
    "months_listening",
    "listening_p6",
    "listening_p12",
)


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of key payment features by churn label, with 95% confidence intervals."""
    exports = Exports(spark, data_dir)
    cohort = exports.table("train_v2")
    txn = exports.transactions(TRAIN_SNAPSHOT)
    features = transaction_features(
        txn, exports.table("members_v2"), cohort, "msno", TRAIN_SNAPSHOT
    )
    return churners.feature_means_by_label(
        features.join(cohort, "msno"), COMPARED_BY_MEAN
    )


def churn_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates with 95% CIs by level of the prior churn, payment method change and inactivity features."""
    study = Study(spark, data_dir)
    renewal_features, listening_features = run_concurrently(
        spark,
        lambda: renewal_habits(study.transactions(TRAIN_SNAPSHOT), "msno"),
        lambda: study.listening_habits(TRAIN_SNAPSHOT),
    )
    features = assemble_features(
        study.table("train_v2"), renewal_features, listening_features, key="msno"
    )
    imputed = fill_constants(
        features,
        {name: INACTIVE_MEMBER_DEFAULTS.get(name, 0) for name in COMPARED_BY_LEVEL},
    )
    return churners.churn_rate_by_level(imputed, COMPARED_BY_LEVEL)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the model features and the label."""
    study = Study(spark, data_dir)
    design = study.design(study.train)
    return correlation_matrix(
        design.rows,
        {feature_name(name): F.col(name) for name in ("is_churn", *design.features)},
    )


def registration_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean days from registration to the maximum expiry date, by churn label."""
    exports = Exports(spark, data_dir)
    members = exports.table("members_v2")
    cohort = exports.table("train_v2")
    return churners.registration_length_by_label(
        exports.transactions(), members, cohort, "msno"
    )


def play_count_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for daily play counts, by churn label."""
    exports = Exports(spark, data_dir)
    return churners.play_count_box_stats(
        exports.logs(), exports.table("train_v2"), "msno"
    )


def listening_volume_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for average monthly listening by churn label, overall and by active month bucket."""
    study = Study(spark, data_dir)
    listening_features = study.listening_habits(TRAIN_SNAPSHOT).select(
        "msno", "months_listening", "logavg_secs_p12"
    )
    features = materialize(
        assemble_features(study.table("train_v2"), listening_features, key="msno")
    )
    imputed = fill_constants(
        features, {"months_listening": INACTIVE_MEMBER_DEFAULTS["months_listening"]}
    )
    return churners.listening_volume_by_label(
        fill_statistic(imputed, {"logavg_secs_p12": "min"})
    )


def churn_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members with no transactions, no member record, or both missing, by churn label."""
    exports = Exports(spark, data_dir)
    txn = exports.transactions(TRAIN_SNAPSHOT)
    members = exports.raw("members_v2")
    return churners.churn_by_missingness(
        exports.table("train_v2"), txn, members, "msno"
    )


def gender_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members by churn label and gender, excluding null genders."""
    exports = Exports(spark, data_dir)
    labelled = exports.raw("members_v2").join(exports.table("train_v2"), "msno")
    counts = value_counts(labelled, ["gender"], by=["is_churn"])
    return counts.drop("column_name").toDF("is_churn", "gender", "members")
