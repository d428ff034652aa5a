"""Tests for subscription spells, survival curves, gains and other churn reports, using hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from lapsewise.features.engagement import engagement_features
from lapsewise.features.spells import subscription_spells
from lapsewise.operators.profiling import histogram
from lapsewise.reports import churners, retention
from lapsewise.reports.gains import gains_table, add_deciles
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.schemas import (
    TRANSACTIONS_SCHEMA,
    USER_LOGS_SCHEMA,
    build_read_schema,
)
from tests.comparing import assert_rows_equal

EPOCH = date(1970, 1, 1)


def day(offset):
    return date(2016, 1, 1) + timedelta(offset) if isinstance(offset, int) else offset


def payments(spark, *rows):
    """Build 30-day plan transactions from (msno, payment day, expiry day, is_cancel) tuples."""
    records = [
        (msno, 1, 30, 99, 99, 1, day(paid_on), day(expiry), is_cancel)
        for msno, paid_on, expiry, is_cancel in rows
    ]
    return create_small_dataframe(
        spark, records, build_read_schema(TRANSACTIONS_SCHEMA, dates_as="date")
    )


def logs(spark, *rows):
    """Build user logs from (msno, log day, num_25, num_100, num_unq, total_secs) tuples."""
    records = [
        (msno, day(log_day), num_25, 0, 0, 0, num_100, num_unq, total_secs)
        for msno, log_day, num_25, num_100, num_unq, total_secs in rows
    ]
    return create_small_dataframe(
        spark, records, build_read_schema(USER_LOGS_SCHEMA, dates_as="date")
    )


@pytest.mark.usefixtures("either_path")
def test_subscription_spells_and_survival_curve(spark):
    transactions_df = payments(
        spark,
        *[
            ("1970 within", paid_on, expiry, 0)
            for paid_on, expiry in [(0, 30), (30, EPOCH), (60, 90), (121, 151)]
        ],
        *[("1970 last", 0, 30, 0), ("1970 last", 30, EPOCH, 0)],
        *[("cancels", 0, 30, 0), ("cancels", 10, None, 1)],
        *[("censored", 100, 130, 0), *[("censored", 160, 400, 0)] * 20],
    )
    spells_df = subscription_spells(transactions_df, "msno", day(200))
    expected = [
        ("1970 within", 1, day(0), day(90), 30, 3, True),
        ("1970 within", 2, day(121), day(151), 30, 1, True),
        ("1970 last", 1, day(0), day(60), 30, 2, True),
        ("cancels", 1, day(0), day(10), 30, 2, True),
        ("censored", 1, day(100), day(400), 30, 21, False),
    ]
    assert_rows_equal(spells_df, expected)
    survival_df = retention.survival_curves(
        retention.first_subscriptions(spells_df, day(200)), "plan_days"
    )
    assert_rows_equal(
        survival_df, [(30, 10, 4, 1, 0.75), (30, 60, 3, 1, 0.5), (30, 90, 1, 1, 0.0)]
    )


def test_monthly_churn_rates_and_label_agreement(spark):
    label_rows = [
        (day(30), "a", 1),
        (day(30), "b", 0),
        (day(30), "c", 1),
        (day(30), "d", 0),
        (day(59), "a", 0),
    ]
    derived_df = create_small_dataframe(
        spark, label_rows, "snapshot_date date, msno string, is_churn int"
    )
    margin = 1.96 * (1 / 3) ** 0.5 / 2
    expected_rates = [
        (day(30), 4, 2, 0.5, 0.5 - margin, 0.5 + margin),
        (day(59), 1, 0, 0.0, None, None),
    ]
    assert_rows_equal(retention.churn_rate_by_month(derived_df), expected_rates)
    supplied_df = create_small_dataframe(
        spark, [("a", 1), ("b", 1), ("c", 0), ("z", 0)], "msno string, is_churn int"
    )
    assert_rows_equal(
        retention.label_agreement(derived_df, {day(30): supplied_df}, "msno"),
        [(day(30), 4, 0.75, 1, 1, 1)],
    )


def test_listening_weeks_count_from_first_payment_and_cases_share_log_rows(spark):
    cases_df = create_small_dataframe(
        spark,
        [("a", day(14), 0), ("a", day(20), 1), ("b", day(14), 0)],
        "msno string, due_date date, is_churn int",
    )
    transactions_df = payments(spark, ("a", 0, 14, 0), ("b", 7, 14, 0))
    logs_df = logs(
        spark,
        *(
            ("a", log_day, 0, plays, 1, 1.0)
            for log_day, plays in [(7, 2), (7, 2), (13, 1), (14, 10)]
        ),
    )
    expected = [
        (0, 1, 2, 1, 1.0, 5.0),
        (0, 2, 1, 0, 0.0, None),
        (1, 1, 1, 1, 2.0, 11.0),
        (1, 2, 1, 1, 1.0, 4.0),
    ]
    assert_rows_equal(
        retention.listening_before_expiry(cases_df, transactions_df, logs_df, "msno"),
        expected,
    )


def test_engagement_features_for_declining_and_inactive_members(spark):
    logs_df = logs(
        spark,
        ("a", 70, 1, 1, 1, 100.0),
        ("a", 69, 0, 3, 1, 200.0),
        ("a", 40, 0, 3, 2, None),
        ("a", 40, 0, 0, 0, None),
    )
    cohort_df = create_small_dataframe(
        spark,
        [("a", day(0)), ("silent", day(5))],
        "msno string, registration_init_time date",
    )
    expected = [
        ("a", 3, 8 / 3, 60.0, 1 / 8, 0.0, 0.0, 0.0, 7 / 8, 0.5, 0.03, 1 / 3),
        ("silent", 0, *[0.0] * 10),
    ]
    assert_rows_equal(
        engagement_features(logs_df, cohort_df, "msno", day(99)), expected
    )


def test_gains_with_tied_scores(spark):
    scored_df = create_small_dataframe(
        spark,
        [("b", 0, 0.5), ("a", 1, 0.5), ("c", 1, 0.9), ("d", 0, 0.1)],
        "msno string, is_churn int, probability double",
    )
    gains_df = gains_table(add_deciles(scored_df, "msno")).select(
        "decile", "churners", "max_probability", "lift", "captured_share"
    )
    assert_rows_equal(
        gains_df,
        [
            (1, 1, 0.9, 2.0, 0.5),
            (3, 1, 0.5, 2.0, 1.0),
            (6, 0, 0.5, 0.0, 1.0),
            (8, 0, 0.1, 0.0, 1.0),
        ],
    )


def test_listening_volume_by_bin_and_overall(spark):
    rows = [*((0, "0-6", value) for value in (1.0, 2.0, 3.0, 4.0)), (0, "7-12", 20.0)]
    usage_df = create_small_dataframe(
        spark, rows, "is_churn int, months_listening string, logavg_secs_p12 double"
    )
    expected = [
        (0, "0-6", 4, 1.75, 2.5, 3.25, 1.0, 4.0, 0),
        (0, "7-12", 1, 20.0, 20.0, 20.0, 20.0, 20.0, 0),
        (0, "all", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
    ]
    assert_rows_equal(churners.listening_volume_by_label(usage_df), expected)


def test_registration_length_histogram_includes_negative_values(spark):
    transactions_df = payments(
        spark,
        ("a", 0, 20, 0),
        ("a", 5, 10, 1),
        ("b", 0, -20, 0),
        ("c", 0, 0, 0),
        ("unknown", 0, None, 0),
    )
    members_df = create_small_dataframe(
        spark,
        [(msno, day(0)) for msno in ("a", "b", "c", "unknown")],
        "msno string, registration_init_time date",
    )
    lengths_df = churners.registration_lengths(
        transactions_df, members_df, members_df.select("msno"), "msno"
    )
    assert_rows_equal(
        histogram(lengths_df, F.col("days"), 2),
        [(0, -20.0, 0.0, 1, 1 / 60), (1, 0.0, 20.0, 2, 1 / 30)],
    )
