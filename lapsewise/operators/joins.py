"""Joins on the member key."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from lapsewise.operators.rows import union_batches
from lapsewise.operators.skew import detect_hot_keys, shuffle_partitions

BROADCAST_BYTES_SETTING = "spark.lapsewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16
_MAX_SALTS = 4096

# A single-column or composite join key.
Key = str | list[str]


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate a DataFrame's current size and return whether it is small enough to broadcast."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    fields = df.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        return False
    varlen_cols = [
        field.name
        for field in fields
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_count, *varlen_bytes = df.agg(
        F.count("*"), *(F.sum(F.octet_length(name)) for name in varlen_cols)
    ).first()
    return (
        row_count * len(fields) * _BYTES_PER_FIELD
        + sum(size or 0 for size in varlen_bytes)
        <= max_bytes
    )


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key; ``how`` is inner, left, semi or anti.

    A small lookup table is broadcast to avoid shuffling the fact table. Otherwise a salted join is used.
    """
    return make_lookup_joiner(lookup_df, key, how)(fact_df)


def make_lookup_joiner(
    lookup_df: DataFrame, key: Key, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``join_lookup``, e.g. for streaming micro-batches. The lookup size is estimated only once."""
    if fits_broadcast(lookup_df):
        return lambda fact_df: fact_df.join(F.broadcast(lookup_df), key, how)
    return lambda fact_df: join_salted(fact_df, lookup_df, key, how)


def join_salted(
    fact_df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``fact_df`` to spread them across tasks.

    The salt is derived from the source partition ID, so even identical rows are spread out. Lookup rows for hot
    keys are replicated for every salt value.
    """
    keys = [key] if isinstance(key, str) else key
    is_hot = detect_hot_keys(fact_df, keys)
    if is_hot is None:
        return fact_df.join(lookup_df, key, how)
    num_salts = min(4 * shuffle_partitions(fact_df.sparkSession), _MAX_SALTS)
    salted_df = fact_df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def attach_labels(fact_df: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Add each member's ``is_churn`` label, keeping only rows for members of the cohort."""
    return join_lookup(fact_df, cohort.select(key, "is_churn"), key)


def assemble_features(
    cohort: DataFrame, *feature_dfs: DataFrame, key: str
) -> DataFrame:
    """Left-join feature tables with one row per member onto the cohort. Unmatched members get null features."""
    return reduce(
        lambda acc, feature_df: acc.join(feature_df, key, "left"), feature_dfs, cohort
    )


def flag_membership(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per distinct key, with a boolean column per table indicating whether it contains the key.

    Uses a single aggregation over all tables instead of one join per table.
    """
    bits = {name: 1 << index for index, name in enumerate(tables)}
    tagged_dfs = (
        table.select(key, F.lit(bits[name]).alias("_bit"))
        for name, table in tables.items()
    )
    bitmask_df = (
        union_batches(*tagged_dfs).groupBy(key).agg(F.bit_or("_bit").alias("_bits"))
    )
    return bitmask_df.select(
        key,
        *(
            (F.col("_bits").bitwiseAND(bit) != 0).alias(name)
            for name, bit in bits.items()
        ),
    )


def count_by_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per distinct key, with a column per table holding the key's row count in that table."""
    tagged_dfs = (
        table.select(key, F.lit(index).alias("_table"))
        for index, table in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return union_batches(*tagged_dfs).groupBy(key).agg(*counts)


def merge_feature_tables(*tables: DataFrame, key: str) -> DataFrame:
    """Join the tables on ``key`` after validating that each contains every member exactly once."""
    tables_by_name = {f"table_{index}": table for index, table in enumerate(tables)}
    is_unmatched = reduce(Column.__or__, (F.col(name) != 1 for name in tables_by_name))
    if unmatched_count := count_by_key(tables_by_name, key).where(is_unmatched).count():
        raise ValueError(
            f"the feature tables do not match one to one: {unmatched_count} members are missing or repeated"
        )
    return reduce(lambda left, right: left.join(right, key), tables)
