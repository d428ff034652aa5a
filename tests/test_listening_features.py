"""Tests for listening features against hand-computed values."""

from datetime import date, timedelta
from math import log, sqrt

import pytest
from pyspark.sql import functions as F

from lapsewise.features.listening import (
    listening_habits,
    monthly_activity,
    usage_features,
)
from lapsewise.features.repair import RepairLimits, fit_repair_limits, repair_seconds
from lapsewise.jobs.matrices import read_matrix_cells, write_monthly_matrices
from lapsewise.plans.listening import sample_member_series
from lapsewise.plans.listening_sql import MONTHLY_USAGE_MATRICES
from lapsewise.snapshots import TRAIN_SNAPSHOT, months_ending
from lapsewise.sources.csv_files import read_header
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal, run_sql

VISITS = [
    (1, date(2016, 11, 1), 100.0),
    (1, date(2016, 11, 3), 200.0),
    (1, date(2016, 11, 4), 100.0),
    (1, date(2016, 12, 4), 200.0),
    (2, date(2017, 2, 28), 50.0),
    (3, date(2015, 5, 1), 80.0),
]

EXPECTED = {
    "total_entries": [4, 1, 1, 0],
    "ul_tenure": [33, 0, 0, 0],
    "freq_days": [1 / 2, 0, 0, 0],
    "freq_days_mean": [1 / 11, 0, 0, 0],
    "std_logsecs": [log(2) / sqrt(3), 0, 0, 0],
    "listening_p6": [2, 1, 0, 0],
    "logavg_secs_p12": [log(601 / 3), log(51 / 2), 0, 0],
    "no_songs_cp6": [2, 0, 6, 6],
    "months_listening": ["0-6"] * 4,
    "cluster9": [0, 0, 0, 9],
}


def logs(spark, entries):
    """Build a user log DataFrame with two fully played songs per entry."""
    play_counts = {
        "num_25": 0,
        "num_50": 0,
        "num_75": 0,
        "num_985": 0,
        "num_100": 2,
        "num_unq": 2,
    }
    df = create_small_dataframe(
        spark, entries, "new_id bigint, log_date date, total_secs double"
    )
    return df.withColumns({name: F.lit(count) for name, count in play_counts.items()})


def make_monthly_activity_df(spark, entries):
    return monthly_activity(
        logs(spark, entries).withColumn("logsecs", F.ln("total_secs")), "new_id"
    )


def habits(spark, entries):
    return listening_habits(
        make_monthly_activity_df(spark, entries), "new_id", TRAIN_SNAPSHOT
    ).first()


@pytest.fixture(scope="module")
def features(spark):
    cohort = create_small_dataframe(
        spark, [(member, 0) for member in (1, 2, 3, 4)], "new_id bigint, is_churn int"
    )
    clusters = cohort.where("new_id < 4").toDF("new_id", "cluster9")
    return sorted(
        usage_features(
            make_monthly_activity_df(spark, VISITS),
            clusters,
            cohort,
            "new_id",
            TRAIN_SNAPSHOT,
        ).collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_feature_matches_hand_computed_values(features, name):
    assert [row[name] for row in features] == pytest.approx(EXPECTED[name])


def test_same_day_entries_count_as_zero_day_gaps(spark):
    first = (1, date(2017, 1, 30), 9.0)
    later = (1, date(2017, 2, 3), 9.0)
    assert habits(spark, [first, first, later]).freq_days == 1 / 2
    result = habits(spark, [first, first, first, later])
    assert (result.freq_days, result.freq_days_mean, result.std_logsecs) == (
        0,
        3 / 4,
        0,
    )


def test_month_with_null_or_zero_seconds_is_inactive_but_ends_no_songs_streak(spark):
    result = habits(spark, [(1, date(2017, 1, 5), None), (1, date(2016, 12, 5), 0.0)])
    assert (result.listening_p6, result.no_songs_cp6, result.logavg_secs_p12) == (
        0,
        1,
        0,
    )


def test_last_months_listening_bin_is_open_ended(spark):
    entries = [(1, TRAIN_SNAPSHOT - timedelta(28 * step), 1.0) for step in range(40)]
    assert habits(spark, entries).months_listening == "25-27"


def test_invalid_seconds_are_imputed_as_capped_song_count_times_song_length(spark):
    df = logs(
        spark,
        [
            (member, TRAIN_SNAPSHOT, seconds)
            for member, seconds in enumerate([-9.2e15, 0.0, 500.0, 500.1, None])
        ],
    )
    repaired = repair_seconds(
        df, RepairLimits(max_songs=1.5, max_seconds=500, song_length=200)
    )
    expected = [
        (0, 300.0, True),
        (1, 300.0, True),
        (2, 500.0, False),
        (3, 300.0, True),
        (4, None, False),
    ]
    assert_rows_equal(repaired.select("new_id", "total_secs", "repaired"), expected)


def test_song_length_is_median_including_outliers(spark):
    df = logs(
        spark,
        [(1, TRAIN_SNAPSHOT, seconds) for seconds in (100.0, 400.0, 9.2e15, None)],
    )
    assert fit_repair_limits(df, seconds_q=0.25) == RepairLimits(
        max_songs=2, max_seconds=250, song_length=200
    )


def test_written_matrices_have_ascending_months_and_null_missing_cells(spark, tmp_path):
    output_dir = str(tmp_path)
    for entries in (VISITS, VISITS[2:5]):
        write_monthly_matrices(
            repair_seconds(logs(spark, entries), RepairLimits()), "new_id", output_dir
        )
    assert len(list(tmp_path.iterdir())) == 6
    assert read_header(spark, f"{output_dir}/unq_sum") == [
        "new_id",
        "201611",
        "201612",
        "201702",
    ]
    sums = {(1, 201611): 100.0, (1, 201612): 200.0, (2, 201702): 50.0}
    expected = [
        (member, month, sums.get((member, month)))
        for member in (1, 2)
        for month in (201611, 201612, 201702)
    ]
    assert_rows_equal(read_matrix_cells(spark, output_dir, "secs_sum"), expected)


def test_sampled_series_match_member_monthly_medians(spark, awkward_dir):
    medians = {
        (row[0], row[1]): row[3]
        for row in run_sql(MONTHLY_USAGE_MATRICES, awkward_dir).fetchall()
    }
    sample = sample_member_series(spark, awkward_dir).collect()
    months = months_ending(TRAIN_SNAPSHOT, 26)
    listeners = {member for member, _ in medians}
    assert sorted(row.draw_no for row in sample) == list(range(1, len(listeners) + 1))
    expected = [
        (member, [medians.get((member, month)) for month in months])
        for member in listeners
    ]
    assert_rows_equal([row[1:] for row in sample], expected)


def test_monthly_medians_ignore_null_and_zero_seconds(spark, either_path):
    seconds = {
        1: [8.0, None, 2.0, 0.0],
        2: [9.0, 3.0, 1.0],
        3: [None],
        4: [4.0] * 15 + [1.0] * 15,
        None: [5.0],
    }
    entries = [
        (member, date(2017, 1, 5), value)
        for member, values in seconds.items()
        for value in values
    ]
    expected = [
        (1, 4, log(4)),
        (2, 3, log(3)),
        (3, 1, None),
        (4, 30, log(2)),
        (None, 1, log(5)),
    ]
    assert_rows_equal(
        make_monthly_activity_df(spark, entries).select(
            "new_id", "entries", "logsecs_median"
        ),
        expected,
    )


def test_monthly_activity_without_hot_keys_shuffles_once_and_avoids_collect_list(
    spark, capsys
):
    make_monthly_activity_df(spark, VISITS).explain()
    plan_text = capsys.readouterr().out
    assert "collect_list" not in plan_text and plan_text.count("Exchange") == 1
