"""Tests for aggregating user logs to one row per listener."""

from datetime import date, timedelta

import numpy as np

from lapsewise.features.listening import listening_habits
from lapsewise.jobs import feature_tables
from lapsewise.snapshots import TRAIN_SNAPSHOT
from tests.comparing import assert_rows_equal
from tests.test_listening_features import VISITS, make_monthly_activity_df, logs


def test_habits_and_series_are_computed_in_one_shuffle(spark, monkeypatch, capsys):
    materialized = []
    monkeypatch.setattr(
        feature_tables, "materialize", lambda df: materialized.append(df) or df
    )
    feature_tables.ListeningSummary.of(logs(spark, VISITS), TRAIN_SNAPSHOT)
    (listeners,) = materialized
    listeners.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(
        listeners.selectExpr("new_id", "total_entries", "size(series)"),
        [(1, 4, 26), (2, 1, 26), (3, 1, 26)],
    )


def test_median_gap_is_computed_over_all_member_rows(spark, either_path):
    rng = np.random.default_rng(0)
    entries = [(-1, None, 1.0)] * 2
    expected = [(-1, 0.0)]
    for member in (None, *range(60)):
        days = np.sort(
            rng.integers(rng.choice([3, 40, 900]), size=rng.integers(1, 20))
        ) - rng.integers(90)
        entries += [
            (member, date(1970, 1, 1) + timedelta(day), 1.0) for day in days.tolist()
        ]
        median_gap = float(np.median(np.diff(days))) if len(days) > 1 else 0
        expected.append((member, 1 / median_gap if median_gap else 0.0))
    habits = listening_habits(
        make_monthly_activity_df(spark, entries), "new_id", TRAIN_SNAPSHOT
    )
    assert_rows_equal(habits.select("new_id", "freq_days"), expected)
