"""Tests for mixing synthetic sources against hand-computed targets."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lapsewise.llm.mixing import apply_mix, plan_mix, repeating_weights
from tests.comparing import assert_rows_equal
from tests.llm.made_up import make_documents_df

WEIGHTS = repeating_weights([5, 2, 1])


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def corpus():
    """Generate sources B, a, é and null (in code point order) with 1,000, 2,000, 6,000 and 11,000 words."""
    rng, rows = Random(4), []
    for source, remaining_words in {
        "a": 2000,
        "B": 1000,
        None: 11_000,
        "é": 6000,
    }.items():
        while remaining_words:
            remaining_words -= (
                size := min(remaining_words, rng.choice([1, 5, 5, 20, 60]))
            )
            rows.append((len(rows), "w\t" * size, source))
    return rows


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        make_documents_with_source(spark, corpus()), WEIGHTS, total_share=1.5
    )


def test_redistributes_excess_over_two_epochs_by_weight(plan):
    expected = [
        ("B", 1000, 2000),
        ("a", 2000, 4000),
        ("é", 6000, 4000),
        (None, 11_000, 20_000),
    ]
    assert_rows_equal(
        plan.select("source", "source_size", F.col("target").cast("long")).distinct(),
        expected,
    )


def test_rounds_expected_copies_and_meets_source_targets_within_one_document(plan):
    for _, source_plan in plan.toPandas().groupby("source", dropna=False):
        expected_copies = source_plan.target.iloc[0] / source_plan.source_size.iloc[0]
        assert set(source_plan.copies) <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(source_plan.copies.sum() - expected_copies * len(source_plan)) < 1
        assert abs(source_plan.taken.sum() - source_plan.target.iloc[0]) < 60


@pytest.mark.usefixtures("at_scale")
def test_plan_ignores_row_order_and_applies_to_full_rows(spark, plan):
    docs_df = make_documents_with_source(spark, corpus()[::-1]).repartition(5)
    assert_rows_equal(plan_mix(docs_df, WEIGHTS, total_share=1.5), plan)
    copies_by_id = dict(plan.select("doc_id", "copies").collect())
    assert_rows_equal(
        apply_mix(docs_df, plan),
        [row for row in docs_df.collect() for _ in range(copies_by_id[row.doc_id])],
    )


def test_plans_and_emits_edge_case_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "a\xa0b " * 50_000, "s"),
        (2, None, "s"),
        (3, "", ""),
        (4, "a", "unwanted"),
    ]
    docs_df = make_documents_with_source(spark, rows)
    plan = plan_mix(
        docs_df, lambda source, _: F.when(source != "unwanted", 1), total_share=9
    )
    assert_rows_equal(
        plan.select("doc_id", "size", "copies"),
        [(1, 4, 2), (None, 50_000, 2), (2, 0, 2), (3, 0, 0), (4, 1, 0)],
    )
    assert Counter(row.doc_id for row in apply_mix(docs_df, plan).collect()) == {
        1: 4,
        None: 2,
        2: 2,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_with_source(spark, [])
    assert apply_mix(docs_df, plan_mix(docs_df, WEIGHTS)).isEmpty()
