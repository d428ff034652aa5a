"""Tests for ordering, numbering and repeating rows against pure Python reference results."""

import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewise.operators.history import order_history
from lapsewise.operators.numbering import number_rows
from lapsewise.operators.rows import union_batches, preview, repeat_rows, sample_members
from lapsewise.operators.skew import detect_hot_keys
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.settings import AQE_DISABLED_SETTINGS, session_settings

ROW_STRATEGY = st.tuples(
    st.sampled_from(["a", "a", "b", None]),
    st.integers(0, 9),
    st.none() | st.integers(0, 2),
)


def reference_ordered_history(rows):
    result = []
    positions = Counter()
    previous_values = {}
    for key, day, value in sorted(
        rows, key=lambda row: (row[1], row[2] is not None, row[2] or 0)
    ):
        positions[key] += 1
        result.append((key, day, value, positions[key], previous_values.get(key)))
        previous_values[key] = value
    return result


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("at_scale")
@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROW_STRATEGY, min_size=40))
def test_order_history_matches_reference_for_hot_and_regular_keys(spark, rows):
    df = create_small_dataframe(spark, rows, "key string, day int, value int")
    assert_rows_equal(
        order_history(df, "key", ["day", "value"], "position", ["value"]),
        reference_ordered_history(rows),
    )


def test_detect_hot_keys_flags_only_high_frequency_keys(spark):
    df = spark.range(900_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key")
    )
    assert_rows_equal(
        df.where(detect_hot_keys(df, ["key"])).groupBy("key").count(), [(-1, 300_000)]
    )
    assert detect_hot_keys(df.where("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("distinct_rows", [1, 400_000])
def test_hot_key_is_split_across_partitions_even_with_duplicate_rows(
    spark, distinct_rows
):
    df = spark.range(400_000).select(
        F.lit("venue").alias("key"), (F.col("id") % distinct_rows).alias("day")
    )
    ordered = order_history(df, "key", ["day"], "position")
    assert max(count_rows_per_partition(ordered)) <= 200_000
    position_stats = ordered.agg(
        F.count_distinct("position"), F.min("position"), F.max("position")
    )
    assert_rows_equal(position_stats, [(400_000, 1, 400_000)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**6), 3000)
    df = create_small_dataframe(spark, [(value,) for value in values], "value int")
    with session_settings(spark, AQE_DISABLED_SETTINGS):
        numbered = number_rows(df, ["value"], "no", start=7)
    assert len(count_rows_per_partition(numbered)) == 8
    assert_rows_equal(
        numbered,
        [
            (value, row_number)
            for row_number, value in enumerate(sorted(values), start=7)
        ],
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "no").collect() == []


def test_repeat_rows_uses_count_column(spark):
    repeated = repeat_rows(
        create_small_dataframe(
            spark, [("none", 0), ("one", 1), ("many", 120_001)], "key string, n int"
        ),
        "n",
    )
    summary = repeated.groupBy("key").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert_rows_equal(summary, [("one", 1, 1, 0), ("many", 120_001, 120_001, 120_000)])


def test_union_batches_matches_columns_by_name(spark):
    first = create_small_dataframe(spark, [(1, "x"), (1, "x")], "a int, b string")
    second = create_small_dataframe(spark, [("y",)], "b string")
    assert_rows_equal(union_batches(first, second), [(1, "x"), (1, "x"), (None, "y")])


def test_preview_preserves_duplicate_rows(spark):
    assert_rows_equal(
        preview(
            create_small_dataframe(spark, [(3,), (1,), (1,), (2,)], "x int"), ["x"], 3
        ),
        [(1, 1), (2, 1), (3, 2)],
    )


def test_sample_members_is_independent_of_key_frequency_and_partitioning(spark):
    members = spark.range(500)
    skewed = members.unionByName(
        spark.range(5000).select(F.col("id") % 2).toDF("id")
    ).repartition(5)
    sampled = sample_members(members, "id", 20, seed=3).collect()
    assert sorted(row.draw_no for row in sampled) == list(range(1, 21))
    assert_rows_equal(sample_members(skewed, "id", 20, seed=3), sampled)
    assert sample_members(members, "id", 20, seed=4).collect() != sampled
