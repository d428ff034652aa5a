"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest

from lapsewise.features.monthly import monthly_series
from lapsewise.jobs.matrices import STATISTICS, build_monthly_series
from lapsewise.plans.catalog import QUERIES


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "payment_amount_features",
        "renewal_features",
        "payment_history",
        "subscription_spells",
        "listening_gaps",
        "variety_ratios",
        "cohort_presence_flags",
    ],
)
def test_fact_tables_are_shuffled_once_and_processed_in_jvm(plan, name):
    plan_text = plan(name)
    assert count_shuffles(plan_text) == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_snapshot_filter_is_pushed_down_to_scan(plan):
    assert "LessThanOrEqual(transaction_date,20170228)" in plan(
        "payment_amount_features"
    )


def test_coverage_scans_are_pruned_to_key_column(plan):
    assert set(re.findall(r"ReadSchema: (.*)", plan("cohort_presence_flags"))) == {
        "struct<msno:string>"
    }


def test_unused_listening_features_are_not_computed(plan):
    assert "collect_" not in plan("listening_month_features")


def test_all_six_matrices_share_one_shuffle(spark, capsys):
    monthly = spark.range(9).selectExpr(
        "id", "201701 AS year_month", *(f"id AS {name}" for name in STATISTICS)
    )
    build_monthly_series(monthly, "id", STATISTICS, [201701, 201702]).explain(
        "formatted"
    )
    assert count_shuffles(capsys.readouterr().out) == 1


def test_month_map_is_not_rebuilt_for_each_series_element(spark, capsys):
    monthly = spark.range(9).selectExpr("id", "201701 AS year_month", "id AS seconds")
    monthly_series(monthly, "id", "seconds", [201701, 201702]).explain("formatted")
    plan_text = capsys.readouterr().out
    assert "map_from_entries" in plan_text and not re.search(
        "lambdafunction.*map_from_entries", plan_text
    )
