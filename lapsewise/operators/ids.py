"""The ID map, ``(msno, new_id)``: a dense integer surrogate key for each member's 44-character key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import fits_broadcast, join_lookup
from lapsewise.operators.numbering import number_rows
from lapsewise.operators.rows import union_batches


def cohort_members(*cohorts: DataFrame) -> DataFrame:
    """Return the distinct ``msno`` values across the cohorts. Keys are case- and whitespace-sensitive."""
    return union_batches(*(cohort.select("msno") for cohort in cohorts)).distinct()


def build_id_map(*cohorts: DataFrame) -> DataFrame:
    """Assign sequential IDs from 0 to the cohorts' members, in code-point order of ``msno``."""
    return number_rows(cohort_members(*cohorts), ["msno"], "new_id")


def extend_id_map(id_map: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return IDs for a cohort's unmapped members, continuing from the highest ID. Existing IDs never change."""
    next_id = id_map.agg(F.coalesce(F.max("new_id") + 1, F.lit(0))).first()[0]
    return number_rows(
        cohort_members(cohort).join(id_map, "msno", "anti"), ["msno"], "new_id", next_id
    )


def encode_ids(
    df: DataFrame, id_map: DataFrame, keep_unmapped: bool = False
) -> DataFrame:
    """Replace ``msno`` with ``new_id`` as the last column. Unmapped rows are dropped, or kept with a null ID.

    The long key accounts for most of the map's size and half of a log row. A map too large to broadcast is therefore
    joined on a 128-bit hash, whose collision probability is below 1 in 10**20 even for a billion members. The narrow
    rows allow a shuffle hash join, so the fact table is neither sorted nor spilled.
    """
    how = "left" if keep_unmapped else "inner"
    if fits_broadcast(id_map):
        return df.join(F.broadcast(id_map), "msno", how).drop("msno")
    hash_cols = {name: F.xxhash64(F.lit(name), "msno") for name in ("_high", "_low")}
    fact_df, lookup_df = (
        side.withColumns(hash_cols).drop("msno")
        for side in (df, id_map.where(F.isnotnull("msno")))
    )
    return join_lookup(
        fact_df, lookup_df.hint("shuffle_hash"), list(hash_cols), how
    ).drop(*hash_cols)


def decode_ids(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace ``new_id`` with the original ``msno`` as the first column."""
    return join_lookup(df, id_map, "new_id").select(
        "msno", *(name for name in df.columns if name != "new_id")
    )
