"""Queries that profile the distributions of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.repair import SECONDS_QUANTILE, SONGS_QUANTILE
from lapsewise.functions.listening import listening_measures, log_seconds
from lapsewise.functions.members import MAX_AGE
from lapsewise.operators import profiling
from lapsewise.operators.joins import attach_labels
from lapsewise.operators.quantiles import clip_at_quantile
from lapsewise.operators.rows import union_batches, union_with_source
from lapsewise.parallel import run_concurrently
from lapsewise.reports import transactions
from lapsewise.reports.churners import registration_lengths
from lapsewise.snapshots import TRAIN_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.schemas import PLAY_COUNT_COLUMNS
from lapsewise.sources.scratch import materialize_to_parquet

THRESHOLD_QUANTILES = (0.025, 0.5, SECONDS_QUANTILE, SONGS_QUANTILE)

MEMBER_CATEGORIES = ("city", "gender", "registered_via")
PAYMENT_CATEGORIES = (
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "is_auto_renew",
    "is_cancel",
)

HISTOGRAM_BINS = 50
HISTOGRAM_SECONDS_BELOW = 30_001


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical member and transaction columns, ranked by descending frequency."""
    exports = Exports(spark, data_dir)
    member_counts = profiling.value_counts(exports.raw("members_v2"), MEMBER_CATEGORIES)
    payment_counts = profiling.value_counts(exports.transactions(), PAYMENT_CATEGORIES)
    return profiling.rank_counts(union_batches(member_counts, payment_counts))


def condition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall rates of churn, missing gender, zero prices, auto-renewal and cancellation."""
    exports = Exports(spark, data_dir)
    payment_conditions = {
        "zero_price": F.col("plan_list_price") == 0,
        "auto_renew": F.col("is_auto_renew") == 1,
        "cancelled": F.col("is_cancel") == 1,
    }
    return union_batches(
        profiling.condition_share(
            exports.raw("train_v2"), {"churned": F.col("is_churn") == 1}
        ),
        profiling.condition_share(
            exports.raw("members_v2"), {"gender_missing": F.isnull("gender")}
        ),
        profiling.condition_share(exports.transactions(), payment_conditions),
    )


def describe_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each listening measure and for capped seconds."""
    logs = (
        Exports(spark, data_dir).logs().withColumn("secs_capped", F.col("total_secs"))
    )
    capped = clip_at_quantile(logs, "secs_capped", SECONDS_QUANTILE)
    return profiling.describe_columns(
        capped, [*PLAY_COUNT_COLUMNS, "total_secs", "secs_capped"]
    )


def listening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of seconds, song count and song length over all logs, for choosing outlier thresholds."""
    return profiling.quantile_report(
        Exports(spark, data_dir).logs(), listening_measures(), (0, *THRESHOLD_QUANTILES)
    )


def approx_listening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier threshold quantiles for seconds, song count and song length in a single pass."""
    return profiling.quantile_estimates(
        Exports(spark, data_dir).logs(), listening_measures(), THRESHOLD_QUANTILES
    )


def rows_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transaction and log row counts per member to expose key skew."""
    exports = Exports(spark, data_dir)
    keys = {
        "transactions": exports.transactions().select("msno"),
        "user_logs": exports.logs().select("msno"),
    }
    return profiling.rows_per_member(
        union_with_source(keys, "dataset"), "msno", "dataset"
    )


def price_plan_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions up to the training snapshot by list price and plan length."""
    return transactions.price_plan_matrix(
        Exports(spark, data_dir).transactions(TRAIN_SNAPSHOT)
    )


def censored_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of age and log-transformed daily seconds, excluding out-of-range values."""
    exports = Exports(spark, data_dir)
    age = F.col("bd")
    seconds = F.col("total_secs")
    valid_age = F.when(age.between(1, MAX_AGE), age)
    valid_log_seconds = F.when(seconds < HISTOGRAM_SECONDS_BELOW, log_seconds(seconds))
    age_hist, seconds_hist = run_concurrently(
        spark,
        lambda: profiling.histogram(
            exports.raw("members_v2"), valid_age, HISTOGRAM_BINS
        ),
        lambda: profiling.histogram(exports.logs(), valid_log_seconds, HISTOGRAM_BINS),
    )
    return union_with_source({"age": age_hist, "log_seconds": seconds_hist}, "measure")


def length_and_songs_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full-range histograms of registration length and distinct songs per log row for labelled members."""
    exports = Exports(spark, data_dir)
    cohort = exports.table("train_v2")
    lengths = registration_lengths(
        exports.transactions(), exports.table("members_v2"), cohort, "msno"
    )
    logs = attach_labels(exports.logs(), cohort, "msno")

    def histogram(df: DataFrame, column: str) -> DataFrame:
        return profiling.histogram(
            materialize_to_parquet(df.select(column), "values"),
            F.col(column),
            HISTOGRAM_BINS,
        )

    length_hist, song_hist = run_concurrently(
        spark, lambda: histogram(lengths, "days"), lambda: histogram(logs, "num_unq")
    )
    return union_with_source(
        {"registration_length": length_hist, "num_unq": song_hist}, "measure"
    )
