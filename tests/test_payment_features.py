"""Tests for payment features and churn labels against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsewise.features.labels import derive_churn_labels
from lapsewise.features.payments import transaction_features
from lapsewise.snapshots import TRAIN_SNAPSHOT
from lapsewise.sources import schemas
from lapsewise.sources.exports import Exports
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal

TRANSACTIONS = [
    ("1", 41, 30, 149, 149, 1, 20161001, 20161031, 0),
    ("1", 41, 0, 149, 119, 1, 20161130, 20161231, 0),
    ("1", 38, 30, 0, 0, 0, 20170131, 20170302, 0),
    ("1", 38, 30, 149, 149, 0, 20170302, 20170401, 0),
    ("2", 40, 90, 99, 129, 1, 20170115, 20170415, 0),
    ("2", 40, 0, 99, 99, 1, 20170228, 19700101, 1),
    ("3", 36, 0, 149, 149, 0, 20170210, 20170210, 0),
]
MEMBERS = [
    ("1", 5, 101, "male", 7, 20160228),
    ("2", 1, 100, None, 7, 20160230),
    ("4", 1, 30, "female", 9, 20150101),
]

EXPECTED = {
    "txn_cnt": [3, 2, 1, 0],
    "payment_plan_days": [91, 90, 0, 0],
    "avg_daily_paid": [268 / 91, 228 / 90, 0, 0],
    "list_actual_diff": [30, -30, 0, 0],
    "per_lp_high": [1 / 3, 0, 0, 0],
    "prev_churn_per": [1 / 3, 0, 0, 0],
    "txn_median_gap": [30.5, -46, 0, 0],
    "pmt_change_cnt": [1, 0, 0, 0],
    "mean_ar": [2 / 3, 1, 0, 5 / 9],
    "mean_cancel": [0, 1 / 2, 0, 1 / 6],
    "stopped_ar": [True, False, False, False],
    "lst_free_trial": [True, False, False, False],
    "not_equal": [False, True, False, False],
    "lst_memb_expire_days": [-29, -17256, -49, 0],
    "end_lst_txn_days": [29, 31, 49, 0],
    "memb_tenure_days": [366, 44, 18, 0],
    "bd": [0, 100, 0, 30],
    "gender_male": [1, 0, 0, 0],
    "city_1": [0, 1, 0, 1],
    "missing_txns": [False, False, False, True],
    "missing_memb": [False, False, True, False],
}


def make_typed_df(spark, rows, schema):
    return schemas.parse_dates(
        create_small_dataframe(spark, rows, schemas.build_read_schema(schema)), schema
    )


@pytest.fixture(scope="module")
def features(spark):
    txn = make_typed_df(spark, TRANSACTIONS, schemas.TRANSACTIONS_SCHEMA)
    members = make_typed_df(spark, MEMBERS, schemas.MEMBERS_SCHEMA)
    cohort = make_typed_df(spark, [(key, 0) for key in "1234"], schemas.COHORT_SCHEMA)
    return sorted(
        transaction_features(txn, members, cohort, "msno", TRAIN_SNAPSHOT).collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_feature_matches_hand_computed_values(features, name):
    assert [row[name] for row in features] == pytest.approx(EXPECTED[name])


def test_features_exclude_label(features):
    assert "is_churn" not in features[0]


def test_features_ignore_row_order_and_post_snapshot_transactions(spark, small_dir):
    exports = Exports(spark, small_dir)
    latest_first = (
        exports.transactions()
        .repartition(5)
        .sortWithinPartitions(F.desc("transaction_date"))
    )
    feature_tables = [
        transaction_features(
            txn,
            exports.table("members_v2"),
            exports.table("train_v2"),
            "msno",
            TRAIN_SNAPSHOT,
        )
        for txn in (exports.transactions(TRAIN_SNAPSHOT), latest_first)
    ]
    assert_rows_equal(*feature_tables)


@pytest.mark.parametrize(
    ("later_rows", "final_expiry", "renewed_on", "is_churn"),
    [
        ([], date(2016, 2, 15), None, 1),
        ([(20160316, 20160415, 0)], date(2016, 2, 15), date(2016, 3, 16), 0),
        ([(20160317, 20160416, 0)], date(2016, 2, 15), date(2016, 3, 17), 1),
        (
            [(20160202, 20160203, 1), (20160316, 20160415, 0)],
            date(2016, 2, 3),
            date(2016, 3, 16),
            1,
        ),
        (
            [(20160210, 20160310, 0), (20160211, 20160101, 1)],
            date(2016, 2, 15),
            date(2016, 2, 10),
            0,
        ),
        (
            [(20160210, 20160310, 0), (20160210, 20160101, 1)],
            date(2016, 1, 1),
            date(2016, 2, 10),
            1,
        ),
        (
            [(20160210, 20160101, 0), (20160210, 20160101, 1)],
            date(2016, 2, 15),
            date(2016, 2, 10),
            0,
        ),
        (
            [(20160210, None, 0), (20160210, 20160212, 1)],
            date(2016, 2, 12),
            date(2016, 2, 10),
            0,
        ),
    ],
)
def test_churn_label_for_membership_expiring_in_february(
    spark, later_rows, final_expiry, renewed_on, is_churn
):
    rows = [
        ("m", 1, 30, 99, 99, 1, *fields)
        for fields in [(20160115, 20160215, 0), (20160120, None, 0), *later_rows]
    ]
    snapshot = date(2016, 1, 31)
    labels = derive_churn_labels(
        make_typed_df(spark, rows, schemas.TRANSACTIONS_SCHEMA),
        "msno",
        snapshot,
        snapshot,
    )
    assert_rows_equal(
        labels, [(snapshot, "m", date(2016, 2, 15), final_expiry, renewed_on, is_churn)]
    )
