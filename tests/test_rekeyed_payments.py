"""Tests for a study's payment features, which are computed on the surrogate key instead of msno."""

from lapsewise.features import payments
from lapsewise.plans.study import Study
from tests.comparing import assert_rows_equal


def test_payment_history_is_sorted_without_msno_and_yields_same_features(
    spark, awkward_dir, monkeypatch
):
    study = Study(spark, awkward_dir)
    history_inputs = []
    original_history = payments.payment_history
    cohort = study.train
    members = study.table("members_v2")
    expected = payments.transaction_features(
        study.transactions(), members, cohort.rows, "msno", cohort.snapshot
    )
    monkeypatch.setattr(
        payments,
        "payment_history",
        lambda txn, key: history_inputs.append(txn) or original_history(txn, key),
    )
    (tables,) = study.feature_tables(cohort)
    assert ["msno" in txn.columns for txn in history_inputs] == [False]
    assert tables.payments.columns == expected.columns
    assert_rows_equal(tables.payments, expected)
