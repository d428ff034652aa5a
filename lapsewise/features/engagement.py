"""Engagement features: song completion, replay rate, listening frequency and activity decline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.listening import PARTIAL_PLAY_WEIGHTS, total_plays
from lapsewise.functions.numbers import ratio_or_zero
from lapsewise.operators.joins import assemble_features
from lapsewise.sources.schemas import PLAY_COUNT_COLUMNS

# Activity is declining if the latest period of this length has fewer active days than the previous one.
PERIOD_DAYS = 30


def engagement_features(
    repaired_logs_df: DataFrame, cohort_df: DataFrame, key: str, snapshot: date
) -> DataFrame:
    """Compute non-null engagement features for each cohort member from repaired logs up to the snapshot.

    Members without logs get all zeros. ``cohort_df`` must include ``registration_init_time``, which may be null.
    Logs are pre-aggregated by member and period before the shuffle, with active days encoded as a bitmask.
    """
    days_ago = F.datediff(F.lit(snapshot), "log_date")
    per_period_df = repaired_logs_df.groupBy(
        key, F.floor(days_ago / PERIOD_DAYS).alias("period")
    ).agg(
        *(F.sum(name).alias(name) for name in (*PLAY_COUNT_COLUMNS, "total_secs")),
        F.sum(F.when(F.isnotnull("total_secs"), total_plays())).alias("timed_plays"),
        F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.lit(1), days_ago % PERIOD_DAYS))
        ).alias("active_days"),
        F.min("log_date").alias("first_day"),
    )
    per_member_df = per_period_df.groupBy(key).agg(
        *(
            F.sum(name).alias(name)
            for name in (
                *PLAY_COUNT_COLUMNS,
                "total_secs",
                "timed_plays",
                "active_days",
            )
        ),
        F.sum(F.when(F.col("period") == 0, F.col("active_days")).otherwise(0)).alias(
            "lately"
        ),
        F.sum(F.when(F.col("period") == 1, F.col("active_days")).otherwise(0)).alias(
            "before"
        ),
        F.min("first_day").alias("first_day"),
    )
    plays = total_plays()
    active_days = F.col("active_days")
    recent_days = F.col("lately")
    prior_days = F.col("before")
    tenure_days = (
        F.datediff(F.lit(snapshot), F.least("first_day", "registration_init_time")) + 1
    )
    completion_cols = (*PARTIAL_PLAY_WEIGHTS, "num_100")
    return assemble_features(cohort_df, per_member_df, key=key).select(
        *cohort_df.drop("registration_init_time").columns,
        F.coalesce(active_days, F.lit(0)).alias("active_days"),
        ratio_or_zero(plays, active_days).alias("avg_songs_played"),
        ratio_or_zero(F.col("total_secs"), F.col("timed_plays")).alias(
            "avg_length_played"
        ),
        *(
            ratio_or_zero(F.col(name), plays).alias(name.replace("num", "per_songs"))
            for name in completion_cols
        ),
        ratio_or_zero(plays - F.col("num_unq"), plays).alias("replay_share"),
        ratio_or_zero(active_days, tenure_days).alias("per_days_active"),
        ratio_or_zero(prior_days - recent_days, prior_days + recent_days).alias(
            "activity_decline"
        ),
    )
