"""Queries on the listening logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewise.features import monthly
from lapsewise.features.listening import CURVE_MONTHS, activity_gaps, monthly_activity
from lapsewise.features.repair import repair_seconds
from lapsewise.jobs.feature_tables import (
    Cohort,
    ListeningSummary,
    write_centres,
    write_engagement_features,
    write_usage_features,
)
from lapsewise.jobs.matrices import read_matrix_cells, write_monthly_matrices
from lapsewise.operators.ids import cohort_members
from lapsewise.operators.joins import join_lookup
from lapsewise.operators.rows import union_with_source, sample_members
from lapsewise.parallel import run_concurrently, map_concurrently
from lapsewise.plans.study import ALL_DATES, Study
from lapsewise.snapshots import TEST_SNAPSHOT, TRAIN_SNAPSHOT, months_ending
from lapsewise.sources.exports import Exports
from lapsewise.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_to_parquet,
)

SAMPLE_SIZE = 1_000
SAMPLE_SEED = 27


def _load_all_repaired_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).repaired_logs(ALL_DATES)


def usage_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listening feature table for the training cohort."""
    study = Study(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    summary = study.listening(TRAIN_SNAPSHOT)
    write_centres(summary, output_dir)
    return write_usage_features(summary, study.train, output_dir)


def usage_features_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listening feature table for the test cohort, one month later but using the training centroids."""
    study = Study(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    logs = study.rekeyed_logs(TEST_SNAPSHOT)
    _, summary = run_concurrently(
        spark,
        lambda: write_centres(ListeningSummary.of(logs, TRAIN_SNAPSHOT), output_dir),
        lambda: ListeningSummary.of(logs, TEST_SNAPSHOT),
    )
    return write_usage_features(summary, study.test, output_dir)


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build song completion, replay, listening frequency and activity decline features for both cohorts."""
    study = Study(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    logs = study.rekeyed_logs(TEST_SNAPSHOT)
    members = study.table("members_v2")
    cohorts = [study.train, study.test]

    def build_cohort_features(cohort: Cohort) -> tuple[str, DataFrame]:
        return cohort.name, write_engagement_features(
            logs, members, cohort, output_dir, "msno"
        ).drop("new_id")

    return union_with_source(
        dict(map_concurrently(spark, build_cohort_features, cohorts)), "cohort"
    )


def repair_listening_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort members' logs up to the training snapshot, with invalid listening seconds imputed."""
    study = Study(spark, data_dir)
    members = materialize(cohort_members(*map(study.table, study.population)))
    repaired = repair_seconds(
        materialize_to_parquet(
            join_lookup(study.logs(TRAIN_SNAPSHOT), members, "msno", "semi"), "logs"
        )
    )
    return repaired.select(
        "msno",
        "log_date",
        "num_unq",
        "total_songs",
        "total_secs",
        "repaired",
        "logsecs",
    )


def listening_rhythm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listening frequency, variability and tenure per listener as of the training snapshot."""
    columns = "total_entries", "ul_tenure", "freq_days", "freq_days_mean", "std_logsecs"
    return (
        Study(spark, data_dir).listening_habits(TRAIN_SNAPSHOT).select("msno", *columns)
    )


def listening_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active months, average monthly listening and recency per listener as of the training snapshot."""
    columns = (
        "months_listening",
        "listening_p6",
        "listening_p12",
        "logavg_secs_p12",
        "no_songs_cp6",
    )
    return (
        Study(spark, data_dir).listening_habits(TRAIN_SNAPSHOT).select("msno", *columns)
    )


def listening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the member's previous log row, for each row with a non-null date."""
    return activity_gaps(Exports(spark, data_dir).logs(ALL_DATES), "msno")


def monthly_logsecs_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each listener's median log-transformed seconds into one column per month, up to the training snapshot."""
    study = Study(spark, data_dir)
    months = months_ending(TRAIN_SNAPSHOT, CURVE_MONTHS)
    activity = monthly_activity(study.repaired_logs(TRAIN_SNAPSHOT), "new_id")
    matrix = monthly.monthly_matrix(
        activity, "new_id", "logsecs_median", months, empty=0.0, prefix="m"
    )
    return study.id_map.join(matrix, "new_id").drop("new_id")


def monthly_usage_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort member's monthly sum and median of seconds, songs and distinct songs.

    The results are also written as member-by-month matrices.
    """
    return write_monthly_matrices(
        _load_all_repaired_logs(spark, data_dir),
        "new_id",
        new_scratch_path(spark, "matrices"),
    )


def unpivot_monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the median seconds matrix, then read it back and unpivot it to one row per member and month."""
    output_dir = new_scratch_path(spark, "matrices")
    write_monthly_matrices(
        _load_all_repaired_logs(spark, data_dir), "new_id", output_dir, ["secs_median"]
    )
    return read_matrix_cells(spark, output_dir, "secs_median")


def variety_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct songs per play and seconds per distinct song for each cohort member and month."""
    return monthly.variety_ratios(
        monthly.monthly_usage(_load_all_repaired_logs(spark, data_dir), "new_id"),
        "new_id",
    )


def usage_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each cohort member's monthly median seconds."""
    seconds = monthly.monthly_usage(
        _load_all_repaired_logs(spark, data_dir), "new_id", monthly.SECONDS_ONLY
    )
    return monthly.usage_norm(seconds, "new_id")


def sample_member_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 1,000 listeners and return their monthly median seconds up to the training snapshot."""
    repaired = _load_all_repaired_logs(spark, data_dir)
    sample = materialize(sample_members(repaired, "new_id", SAMPLE_SIZE, SAMPLE_SEED))
    seconds = monthly.monthly_usage(
        join_lookup(repaired, sample, "new_id", "semi"), "new_id", monthly.SECONDS_ONLY
    )
    series = monthly.monthly_series(
        seconds, "new_id", "secs_median", months_ending(TRAIN_SNAPSHOT, CURVE_MONTHS)
    )
    return sample.join(series, "new_id").select(
        "draw_no", "new_id", series["series"].alias("secs_medians")
    )
