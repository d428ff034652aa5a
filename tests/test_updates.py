"""Tests for incremental update and backfill jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsewise.jobs.backfill import snapshot_backfill
from lapsewise.jobs.updates import merge_log_release, merge_members, upsert_members
from lapsewise.snapshots import BACKTEST_SNAPSHOT, TRAIN_SNAPSHOT
from lapsewise.sources.exports import Exports
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.outputs import COMMIT_METADATA_FILE
from lapsewise.sources.schemas import USER_LOGS_SCHEMA, build_read_schema
from tests.comparing import assert_rows_equal, get_file_mtimes


def test_merge_retains_members_and_columns_missing_from_release(spark):
    existing_rows = [("same", None, 1), ("changed", "f", 2), ("gone", "m", 3)]
    existing_df = create_small_dataframe(
        spark, existing_rows, "msno string, gender string, old int"
    )
    release_df = create_small_dataframe(
        spark,
        [("same", None), ("changed", None), ("new", "f")],
        "msno string, gender string",
    )
    expected = [
        ("same", None, 1, "unchanged"),
        ("changed", None, 2, "updated"),
        ("gone", "m", 3, "retained"),
        ("new", "f", None, "inserted"),
    ]
    assert_rows_equal(merge_members(existing_df, release_df), expected)


def test_upsert_members_is_idempotent(spark, awkward_dir, tmp_path):
    exports = Exports(spark, awkward_dir)
    path = str(tmp_path)
    upsert_members(exports.table("members_v1"), 1, path)
    merged_rows = upsert_members(exports.table("members_v2"), 2, path).collect()
    mtimes_before = get_file_mtimes(tmp_path)
    for release_no in (2, 1):
        assert_rows_equal(
            upsert_members(exports.table(f"members_v{release_no}"), release_no, path),
            merged_rows,
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_log_release_is_idempotent_and_refreshes_only_affected_months(
    spark, tmp_path
):
    def make_release(*monthly_plays):
        rows = [
            ("m", month and date(2017, month, 1), 0, 0, 0, 0, plays, plays, 1.0)
            for month, plays in monthly_plays
        ]
        return create_small_dataframe(
            spark, rows, build_read_schema(USER_LOGS_SCHEMA, dates_as="date")
        )

    output_dir = str(tmp_path)
    january_partition = tmp_path / "summaries" / "year_month=201701"
    late_release_df = make_release((2, 9), (3, 4), (None, 5))
    merge_log_release(make_release((1, 1), (2, 1), (2, 2)), 1, output_dir)
    january_mtimes = get_file_mtimes(january_partition)
    expected = [
        ("m", 201701, 1, 0, 1.0, 1.0, 1, 1.0),
        ("m", 201702, 3, 1, 12.0, 2.0, 12, 2.0),
        ("m", 201703, 1, 1, 4.0, 4.0, 4, 4.0),
    ]
    assert_rows_equal(merge_log_release(late_release_df, 2, output_dir), expected)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(merge_log_release(late_release_df, 2, output_dir), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before

    (tmp_path / "applied" / "release=2" / COMMIT_METADATA_FILE).unlink()
    assert_rows_equal(merge_log_release(late_release_df, 2, output_dir), expected)
    assert get_file_mtimes(january_partition) == january_mtimes != {}


def test_backfill_resumes_and_recomputes_selected_snapshots(
    spark, awkward_dir, tmp_path
):
    exports = Exports(spark, awkward_dir)
    january_partition = tmp_path / f"snapshot_date={BACKTEST_SNAPSHOT}"
    backtest_cohort = {BACKTEST_SNAPSHOT: exports.table("train_v1")}
    train_cohort = {TRAIN_SNAPSHOT: exports.table("train_v2")}

    def backfill_and_count(cohorts, redo=()):
        snapshots_df = snapshot_backfill(
            exports.transactions(), exports.logs(), cohorts, str(tmp_path), redo
        )
        return dict(snapshots_df.groupBy("snapshot_date").count().collect())

    assert backfill_and_count(backtest_cohort) == {BACKTEST_SNAPSHOT: 52}
    january_mtimes = get_file_mtimes(january_partition)
    assert backfill_and_count(backtest_cohort | train_cohort) == {
        BACKTEST_SNAPSHOT: 52,
        TRAIN_SNAPSHOT: 52,
    }
    train_subset = {
        TRAIN_SNAPSHOT: exports.table("train_v2").where(F.col("msno") == "venue")
    }
    assert backfill_and_count(
        backtest_cohort | train_subset, redo=[TRAIN_SNAPSHOT]
    ) == {BACKTEST_SNAPSHOT: 52, TRAIN_SNAPSHOT: 1}
    assert get_file_mtimes(january_partition) == january_mtimes


def test_snapshot_date_must_be_month_end(spark, tmp_path):
    with pytest.raises(ValueError, match="last day of a month"):
        snapshot_backfill(
            spark.range(0),
            spark.range(0),
            {date(2017, 2, 27): spark.range(0)},
            str(tmp_path),
        )
