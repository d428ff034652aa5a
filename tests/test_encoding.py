"""Tests for one-hot encoding and missing value handling."""

import pytest

from lapsewise.operators import encoding
from lapsewise.operators.encoding import (
    feature_name,
    fit_levels,
    indicator_column,
    one_hot,
    pack_indicators,
)
from lapsewise.operators.missing import fill_statistic, validate_no_missing_values
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal


def test_levels_sort_by_value_and_by_code_point(spark):
    df = create_small_dataframe(
        spark, [(10, "b"), (9, "B"), (10, None), (None, "")], "n int, t string"
    )
    assert fit_levels(df, ["n", "t"]) == {"n": [9, 10], "t": ["", "B", "b"]}


def test_fit_levels_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 5)
    with pytest.raises(ValueError, match="more than 5 levels"):
        fit_levels(spark.range(6), ["id"])


def test_indicator_names_are_case_insensitively_unique_and_reversible():
    levels = ["male", "Male", "male ", "%4dale", "a.b", "`", "é", "", -4]
    columns = [indicator_column("g", level) for level in levels]
    assert len({column.lower() for column in columns}) == len(levels)
    assert [feature_name(column) for column in columns] == [
        f"g_{level}" for level in levels
    ]


def test_one_hot_encodes_null_and_unknown_values_as_zeros(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (2, "A"), (3, None), (4, "z")], "id int, g string"
    )
    packed = pack_indicators(one_hot(df, "g", ["A", "a"], "g"), ["g"])
    assert_rows_equal(packed, [(1, [0, 1]), (2, [1, 0]), (3, [0, 0]), (4, [0, 0])])


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4), ("min", 0), ("max+1", 8), ("mode", 3)]
)
def test_fill_statistic_imputes_each_column_independently(spark, strategy, fill):
    values = 7.0, 7.0, 3.0, 3.0, 0.0, None
    df = create_small_dataframe(
        spark, [(x is None, x, None) for x in values], "gap boolean, x double, y double"
    )
    filled = fill_statistic(df, {"x": strategy, "y": strategy})
    assert_rows_equal(filled.where("gap"), [(True, fill, 0)])


def test_fill_statistic_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="median"):
        fill_statistic(spark.range(1), {"id": "median"})


@pytest.mark.parametrize("value", [None, float("nan"), float("inf"), float("-inf")])
def test_validation_reports_null_and_non_finite_counts_by_column(spark, value):
    with pytest.raises(ValueError, match="{'x': 1}"):
        validate_no_missing_values(
            create_small_dataframe(spark, [(1, 1.0), (2, value)], "id int, x double")
        )
