"""Tests for exact quantiles against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.operators import quantiles
from lapsewise.operators.quantiles import (
    aggregate_with_medians,
    clip_at_quantile,
    exact_quantiles,
    quantile_table,
)
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal

PROBABILITIES = [0, 0.025, 0.5, 0.985, 1]
RNG = np.random.default_rng(0)
SAMPLES = {
    "one value": [4.0],
    "all equal": [2.5] * 50,
    "both signs and outliers": [
        *RNG.normal(0, 100, 500),
        -9.2e15,
        9.2e15,
        1e300,
        -0.0,
        0.0,
    ],
    "mostly one value": [*[7.0] * 400, *RNG.normal(7, 1e-3, 200)],
    "crowded into one band": list(1e9 + RNG.uniform(0, 1, 700)),
    "neighbouring doubles": [1 + step * 2.0**-52 for step in range(40)],
    "near zero": list(RNG.normal(0, 1e-9, 300)),
}


def make_values_df(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "x double"
    ).repartition(3)


@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_match_numpy_regardless_of_pass_count(spark, monkeypatch, sample):
    monkeypatch.setattr(quantiles, "_BUCKETS_PER_BRACKET", 8)
    values = SAMPLES[sample]
    results = exact_quantiles(
        make_values_df(spark, [*values, None, float("nan")]),
        {"x": F.col("x")},
        PROBABILITIES,
    )
    assert {quantile.count for quantile in results} == {len(values)}
    expected = dict(zip(PROBABILITIES, np.quantile(values, PROBABILITIES), strict=True))
    assert {quantile.q: quantile.value for quantile in results} == pytest.approx(
        expected, rel=1e-13, abs=1e-22
    )


def test_integer_rank_returns_exact_value_despite_float_error(spark):
    assert 0.29 * 100 != 29
    (quantile,) = exact_quantiles(spark.range(101), {"id": F.col("id")}, [0.29])
    assert quantile.value == 29


def test_all_null_measure_returns_no_quantiles(spark):
    assert (
        exact_quantiles(make_values_df(spark, [None]), {"x": F.col("x")}, [0.5]) == []
    )


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(make_values_df(spark, [1.0]), {"x": F.col("x")}, [50])


def test_rejects_too_many_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_RANKS", 10)
    with pytest.raises(ValueError, match="too many groups"):
        exact_quantiles(spark.range(6), {"x": F.lit(1)}, [0.5], by=["id"])


def test_quantile_table_supports_groups_and_weights(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 3), ("a", 10, 1), (None, 2, 1), (None, 4, 1)],
        "g string, x int, n int",
    )
    result = quantile_table(
        df, ["g"], {"mid": ("x", 0.5), "upper": ("x", 0.75)}, weight="n"
    )
    assert_rows_equal(result, [("a", 1.0, 3.25), (None, 3.0, 3.5)])


def test_clips_values_between_zero_and_quantile(spark):
    clipped = clip_at_quantile(
        make_values_df(spark, [-3.0, 1.0, 2.0, 100.0, None]), "x", q=0.5
    )
    assert_rows_equal(clipped, [(0.0,), (1.0,), (1.5,), (1.5,), (None,)])


@pytest.mark.usefixtures("either_path")
def test_medians_match_numpy_for_hot_and_regular_keys(spark):
    groups = {
        "hot": list(RNG.normal(5, 2, 300)),
        None: list(RNG.normal(0, 1, 31)),
        "pair": [1.0, 2.0],
        "blank": [],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("hot blank", None)] * 20
    df = create_small_dataframe(spark, rows, "g string, x double")
    result = aggregate_with_medians(df, ["g"], {"mid": "x"}, [F.count("x").alias("n")])
    expected = [
        (key, len(values), float(np.median(values)) if values else None)
        for key, values in groups.items()
    ]
    assert_rows_equal(result, [*expected, ("hot blank", 0, None)])
