"""Tests for profiling cases not covered by the named queries, plus approximate quantiles and distinct counts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapsewise.functions.listening import listening_measures
from lapsewise.operators.profiling import (
    box_stats,
    correlation_matrix,
    group_mean,
    histogram,
)
from lapsewise.plans.distributions import approx_listening_quantiles
from lapsewise.plans.quality import approx_member_counts
from lapsewise.plans.quality_sql import EXACT_MEMBER_COUNTS
from lapsewise.reports.coverage import estimate_members_by_month
from lapsewise.sources.exports import Exports
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_matches_sql, assert_rows_equal


def make_values_df(spark, values):
    return create_small_dataframe(
        spark, [("all", value) for value in values], "g string, value double"
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    data = pd.DataFrame(rng.normal(size=(40, 4)), columns=list("abcd"))
    data = data.assign(constant=3.0, step=[0.0] * 30 + [1.0] * 10)
    data.loc[25:, "c"] = data.loc[:10, "d"] = np.nan
    df = create_small_dataframe(
        spark,
        data.replace(np.nan, None).to_numpy(),
        ", ".join(f"{name} double" for name in data),
    )
    expected = data.corr().stack(future_stack=True).replace(np.nan, None)
    matrix = correlation_matrix(df, {name: F.col(name) for name in data})
    assert_rows_equal(
        matrix, [(*pair, coefficient) for pair, coefficient in expected.items()]
    )


def test_correlation_is_null_for_single_row(spark):
    assert_rows_equal(
        correlation_matrix(spark.range(1), {"id": F.col("id")}), [("id", "id", None)]
    )


def test_histogram_drops_out_of_range_values_and_includes_upper_bound_in_last_bin(
    spark,
):
    bins = histogram(
        make_values_df(spark, [-1.0, 0.0, 0.5, 6.0, 6.0, 7.0, None]),
        F.col("value"),
        3,
        bounds=(0.0, 6.0),
    )
    assert_rows_equal(
        bins, [(0, 0.0, 2.0, 2, 0.25), (1, 2.0, 4.0, 0, 0.0), (2, 4.0, 6.0, 2, 0.25)]
    )


def test_histogram_of_constant_column_has_unit_range(spark):
    assert_rows_equal(
        histogram(make_values_df(spark, [5.0, 5.0]), F.col("value"), 2),
        [(0, 5.0, 5.5, 2, 2.0), (1, 5.5, 6.0, 0, 0.0)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    stats = box_stats(make_values_df(spark, [-1.5, 2.0, 3.0, 4.0, 7.0]), ["g"])
    assert_rows_equal(stats, [("all", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1)])


def test_confidence_interval_is_null_for_single_row_group(spark):
    assert_rows_equal(
        group_mean(make_values_df(spark, [2.0]), ["g"], "value", "mean"),
        [("all", 1, 2.0, None, None)],
    )


def test_approx_quantiles_are_within_rank_error(spark, medium_dir):
    logs = Exports(spark, medium_dir).logs()
    measures = logs.select(
        *(column.alias(name) for name, column in listening_measures().items())
    ).toPandas()
    estimates = approx_listening_quantiles(spark, medium_dir).collect()
    assert len(estimates) == 12
    for measure, q, count, estimate in estimates:
        values = measures[measure].dropna()
        assert count == len(values)
        assert (values < estimate).sum() <= (q + 0.001) * count + 1
        assert (values <= estimate).sum() >= (q - 0.001) * count - 1


def test_approx_member_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    assert_matches_sql(
        approx_member_counts(spark, awkward_dir), EXACT_MEMBER_COUNTS, awkward_dir
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    day = F.make_date(F.lit(2017), (F.col("id") % 2 + 1).cast("int"), F.lit(1))
    df = spark.range(200_000).select(
        F.col("id").cast("string").alias("msno"), day.alias("day")
    )
    baseline = estimate_members_by_month(df, "msno", "day").collect()
    assert all(
        members == pytest.approx(count, rel=0.03) for _, count, members in baseline
    )
    with_duplicates = estimate_members_by_month(
        df.unionByName(df).repartition(3), "msno", "day"
    )
    assert_rows_equal(
        with_duplicates,
        [(month, 2 * count, members) for month, count, members in baseline],
    )
