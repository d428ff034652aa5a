"""Tests for column expressions."""

from datetime import date, datetime
from statistics import median

import pytest
from pyspark.sql import functions as F

from lapsewise.functions.dates import (
    months_before,
    parse_yyyymmdd,
    parse_yyyymmdd_text,
    year_month,
)
from lapsewise.functions.draws import random_fraction, random_index
from lapsewise.functions.listening import (
    log_seconds,
    seconds_per_song,
    total_plays,
    weighted_plays,
)
from lapsewise.functions.members import clean_age
from lapsewise.functions.numbers import (
    bin_right_closed,
    clip,
    ratio_or_zero,
    sorted_median,
)
from lapsewise.snapshots import horizon_end, months_ending
from lapsewise.sources.literals import create_small_dataframe


def apply_column_function(spark, function, values, data_type):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function(F.col("x"))).collect()]


def reference_parse_date(number):
    try:
        return (
            date(number // 10000, number // 100 % 100, number % 100)
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    "year",
    [999, 1000, 1582, 1900, 2000, 2015, 2016, 2018, 2019, 2100, 2200, 9999, 10000],
)
def test_parse_yyyymmdd_matches_reference_parser(spark, year):
    df = spark.range(year * 10000, (year + 1) * 10000).select(F.col("id").cast("int"))
    parsed = df.select("id", parse_yyyymmdd(F.col("id"))).collect()
    assert [
        number for number, day in parsed if day != reference_parse_date(number)
    ] == []


def test_parse_yyyymmdd_returns_null_for_invalid_dates(spark):
    assert (
        apply_column_function(
            spark,
            parse_yyyymmdd,
            [None, 0, -20170101, 201702, 2**31 - 1, -(2**31)],
            "int",
        )
        == [None] * 6
    )


def test_parse_yyyymmdd_text_requires_exactly_eight_ascii_digits(spark):
    # Synthetic date strings, deliberately malformed for this test.
    invalid = [
        None,
        "",
        "2017022",
        " 20170228",
        "20170228\n",
        "+2017022",
        "2017-02-28",
        "00000101",
        "20170229",
    ]
    invalid.append("２０１７０２２８")
    assert apply_column_function(spark, parse_yyyymmdd_text, invalid, "string") == [
        None
    ] * len(invalid)
    valid = ["20160229", "19700101", "09991231"]
    assert apply_column_function(spark, parse_yyyymmdd_text, valid, "string") == [
        datetime.strptime(x, "%Y%m%d").date() for x in valid
    ]


def test_months_before_handles_year_boundaries(spark):
    dates = [date(2017, 2, 1), date(2016, 12, 31), date(2015, 1, 1)]
    assert apply_column_function(spark, year_month, dates, "date") == [
        201702,
        201612,
        201501,
    ]
    assert apply_column_function(
        spark,
        lambda day: months_before(year_month(day), date(2017, 2, 28)),
        dates,
        "date",
    ) == [0, 2, 25]


def test_snapshot_horizon_end_and_trailing_months():
    assert horizon_end(date(2016, 1, 31)) == date(2016, 2, 29)
    assert horizon_end(date(2016, 12, 31)) == date(2017, 1, 31)
    assert months_ending(date(2017, 2, 28), 3) == [201612, 201701, 201702]


def test_bins_are_closed_on_the_right(spark):
    labels = apply_column_function(
        spark,
        lambda x: bin_right_closed(x, [0, 6, 12], ["a", "b"], "-"),
        [0, 1, 6, 7, 12, 13, None],
        "int",
    )
    assert labels == ["-", "a", "a", "b", "b", "-", "-"]


def test_clip_preserves_nulls_and_prioritizes_lower_bound(spark):
    assert apply_column_function(
        spark, lambda x: clip(x, 0, 5), [-1.0, 3.0, 9.0, None], "double"
    ) == [0, 3, 5, None]
    assert apply_column_function(
        spark, lambda x: clip(x, 0, -2), [-5.0, 3.0], "double"
    ) == [0, 0]
    assert apply_column_function(spark, clip, [-5.0], "double") == [-5]


def test_undefined_ratios_are_zero(spark):
    assert apply_column_function(
        spark, lambda x: ratio_or_zero(F.lit(1), x), [4, 0, None], "int"
    ) == [0.25, 0, 0]


@pytest.mark.parametrize("zeros", [0, 1, 2, 5])
def test_sorted_median_includes_implicit_zeros(spark, zeros):
    arrays = [[], [3], [1, 4], [1, 4, 9], [2, 2, 7, 8]]
    expected = [
        median([0] * zeros + values) if values or zeros else None for values in arrays
    ]
    assert (
        apply_column_function(
            spark, lambda values: sorted_median(values, zeros), arrays, "array<int>"
        )
        == expected
    )


def test_clean_age_replaces_out_of_range_values_with_zero(spark):
    assert apply_column_function(spark, clean_age, [-1, 0, 100, 101, 1988], "int") == [
        0,
        0,
        100,
        0,
        0,
    ]


def test_log_seconds_returns_null_for_non_positive_values(spark):
    assert apply_column_function(
        spark, log_seconds, [1.0, 0.0, -2.0, None], "double"
    ) == [0, None, None, None]


def test_partial_plays_are_weighted_by_completion(spark):
    schema = "num_25 int, num_50 int, num_75 int, num_985 int, num_100 int, total_secs double"
    logs = create_small_dataframe(
        spark, [(4, 2, 4, 200, 8, 420.0), (0, 0, 0, 0, 0, 7.0)], schema
    )
    with_plays, without_plays = logs.select(
        total_plays(), weighted_plays(), weighted_plays(0.5), seconds_per_song()
    ).collect()
    assert tuple(with_plays) == (218, 210, 109, 2)
    assert tuple(without_plays) == (0, 0, 0, None)


def test_random_values_are_uniform_and_independent_across_salts(spark):
    fraction = random_fraction("id", 1, "a")
    index = random_index("id", 4, 1, "b")
    samples = spark.range(40_000).select(fraction.alias("u"), index.alias("i"))
    per_index = (
        samples.groupBy("i")
        .agg(F.count("*"), F.avg("u"), F.min("u"), F.max("u"))
        .collect()
    )
    assert sorted(row.i for row in per_index) == [0, 1, 2, 3]
    for _, count, mean, minimum, maximum in per_index:
        assert count == pytest.approx(10_000, abs=400)
        assert mean == pytest.approx(0.5, abs=0.015)
        assert 0 <= minimum < 0.01 and 0.99 < maximum < 1
