"""Tests for member key joins and the ID map."""

import pytest
from pyspark.sql import functions as F

from lapsewise.operators.ids import build_id_map, decode_ids, encode_ids, extend_id_map
from lapsewise.operators.joins import (
    fits_broadcast,
    flag_membership,
    join_lookup,
    merge_feature_tables,
)
from lapsewise.sources.literals import create_small_dataframe
from tests.awkward import EDGE_CASE_KEYS
from tests.comparing import assert_rows_equal
from tests.settings import AQE_DISABLED_SETTINGS, session_settings


def members(spark, keys):
    return create_small_dataframe(spark, [(key,) for key in keys], "msno string")


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_matches_standard_join(spark, how):
    facts = spark.range(600, numPartitions=6).withColumn(
        "k", F.expr("if(id < 400, id % 2, id)")
    )
    lookup = spark.range(0, 600, 2).select(
        F.col("id").alias("k"), (F.col("id") * 10).alias("v")
    )
    assert_rows_equal(
        join_lookup(facts, lookup, "k", how), facts.join(lookup, "k", how)
    )


@pytest.mark.usefixtures("at_scale")
def test_join_lookup_spreads_duplicate_hot_key_rows_across_partitions(spark):
    facts = spark.range(8000, numPartitions=16).select((F.col("id") * 0).alias("k"))
    with session_settings(spark, AQE_DISABLED_SETTINGS):
        partition_sizes = (
            join_lookup(facts, spark.range(3).toDF("k"), "k")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(count for _, count in partition_sizes) == 8000
    assert max(count for _, count in partition_sizes) <= 3000


def test_fits_broadcast_requires_known_small_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(5_000_000))
    assert not fits_broadcast(
        spark.range(100).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    )
    assert not fits_broadcast(
        spark.range(1).select(F.array("id").alias("of_unknown_length"))
    )


def test_flag_membership_returns_one_row_per_key(spark):
    flags = flag_membership(
        {"left": members(spark, "aab"), "right": members(spark, "bbc")}, "msno"
    )
    assert_rows_equal(
        flags, [("a", True, False), ("b", True, True), ("c", False, True)]
    )


@pytest.mark.parametrize("other", ["ab", "abcd", "abcc"])
def test_feature_tables_must_match_one_to_one(spark, other):
    with pytest.raises(ValueError, match="one to one"):
        merge_feature_tables(members(spark, "abc"), members(spark, other), key="msno")


def test_ids_follow_code_point_order(spark):
    id_map = build_id_map(
        members(spark, EDGE_CASE_KEYS[:9]),
        members(spark, EDGE_CASE_KEYS[5:]).repartition(4),
    )
    assert_rows_equal(
        id_map, [(key, new_id) for new_id, key in enumerate(sorted(EDGE_CASE_KEYS))]
    )


@pytest.mark.parametrize(
    ("known", "added"),
    [("bd", [("a", 2), ("c", 3)]), ("", [("a", 0), ("b", 1), ("c", 2)]), ("abc", [])],
)
def test_extend_id_map_continues_id_sequence(spark, known, added):
    assert_rows_equal(
        extend_id_map(build_id_map(members(spark, known)), members(spark, "cab")), added
    )


@pytest.mark.usefixtures("either_path")
def test_id_encoding_round_trips_and_drops_unmapped_members(spark):
    id_map = build_id_map(members(spark, EDGE_CASE_KEYS))
    keys = [*EDGE_CASE_KEYS, *["ab"] * 30]
    encoded = encode_ids(members(spark, [*keys, "AB"]), id_map)
    assert encoded.columns == ["new_id"]
    assert_rows_equal(decode_ids(encoded, id_map), members(spark, keys))
