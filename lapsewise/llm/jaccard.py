"""Exact, partition-based Jaccard similarity self-join of texts on their word shingles.

1. ``jaccard_screen`` deduplicates identical sets and prunes those whose segments rule out any match.
2. ``jaccard_index`` builds an inverted index of the remaining sets on their segment subsets and those subsets'
   one-deletion neighbourhoods, and allocates each set's probes by cost.
3. This module verifies the candidates without materializing them as pairs. Sets that share most of their posting lists
   form a *family*. Candidate family pairs are split into bounded-size tiles, which compute exact intersection sizes.

All functions handle edge cases the same way. A null text, or one without words, has no shingles and matches nothing. A
text shorter than the shingle width is a single shingle, and long texts are never truncated. Rows with a null id are
dropped, and for a duplicate id the row with the most shingles is used. Other columns are ignored, and empty input
gives empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.groups import (
    TALLY_SCHEMA,
    LinkTally,
    label_components,
    with_group_summary,
)
from lapsewise.llm.jaccard_index import CHUNK_SHINGLES, index_sets
from lapsewise.llm.jaccard_screen import find_candidate_sets, group_duplicates
from lapsewise.llm.shingles import SizeBands
from lapsewise.operators.joins import join_lookup, join_salted
from lapsewise.sources.scratch import materialize

TILE_SHINGLES = 2**19

# Each set counts as at least 1/_SETS_PER_SIDE of a tile side, which bounds the number of pairs in a tile of tiny sets.
_SETS_PER_SIDE = 1024
_MATRIX_CELLS = 2**22


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least ``threshold``. Words
    are split on ASCII whitespace, and A to Z are lowercased. Sets linked to their family's leader are already
    connected and are not compared with each other, so a cluster of near-duplicates costs one comparison per set.
    """
    joined = _similarity_join(
        docs,
        width,
        SizeBands(threshold),
        id_col,
        text_col,
        tile_shingles,
        every_link=False,
    )
    return joined.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Like ``jaccard_components``, but also return ``n_links``, the number of other documents each one is linked to.

    Counting requires every link. Exact duplicates still need no comparisons, but all near-duplicates are compared,
    tile by tile.
    """
    joined = _similarity_join(
        docs,
        width,
        SizeBands(threshold),
        id_col,
        text_col,
        tile_shingles,
        every_link=True,
    )
    return joined.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each component. For a duplicate id, keep the longest text."""
    joined = _similarity_join(
        docs,
        width,
        SizeBands(threshold),
        id_col,
        text_col,
        TILE_SHINGLES,
        every_link=False,
    )
    flagged = joined.withColumn("kept", F.col("id") == F.col("component_id"))
    duplicates = materialize(
        flagged.where(~F.col("kept") | (F.col("rows") > 1)).select("id", "kept")
    )
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row")
    ).dropna(subset="id")
    deduped = join_lookup(rows, duplicates.select("id"), "id", "anti")
    if not (repeated_ids := duplicates.where("kept").select("id")).isEmpty():
        longest_row = F.max_by(
            "row", F.struct(F.length(F.col("row")[text_col]), F.col("row")[text_col])
        )
        deduped = deduped.union(
            join_lookup(rows, repeated_ids, "id", "semi").groupBy("id").agg(longest_row)
        )
    return deduped.select("row.*")


def _similarity_join(
    docs: DataFrame,
    width: int,
    bands: SizeBands,
    id_col: str,
    text_col: str,
    tile_shingles: int,
    every_link: bool,
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    ).dropna(subset="id")
    members = group_duplicates(texts, width)
    indexed = index_sets(
        find_candidate_sets(texts, members, width, bands),
        bands,
        min(tile_shingles, CHUNK_SHINGLES),
    )
    return label_components(
        members.drop("fingerprint"),
        _verify_candidates(indexed, bands, tile_shingles, every_link),
    )


def _candidate_family_pairs(indexed: DataFrame) -> DataFrame:
    """Return the family pairs ``low < high`` whose probes match in both directions, as those of similar sets always do.

    Postings are aggregated by family first, so a large cluster counts once and single-family posting lists are dropped.
    """
    postings = indexed.select(
        "family", F.inline(F.arrays_zip("signatures", "lengths", "sought"))
    )
    by_family = postings.groupBy(F.col("signatures").alias("signature"), "family").agg(
        F.max("sought").alias("sought"),
        (F.count("*") < F.max("lengths")).alias("has_others"),
    )
    shared_postings = materialize(
        by_family.where("has_others").drop("has_others"), free_shuffles=True
    )
    probes = shared_postings.where("sought").select(
        "signature", F.col("family").alias("seeker")
    )
    matches = join_salted(shared_postings.drop("sought"), probes, "signature").where(
        "seeker != family"
    )
    pairs = matches.groupBy(
        F.least("seeker", "family").alias("low"),
        F.greatest("seeker", "family").alias("high"),
    )
    mutual_pairs = pairs.agg(
        (F.min("seeker") < F.max("seeker")).alias("is_mutual")
    ).where("is_mutual")
    return mutual_pairs.select("low", "high")


def _verify_candidates(
    indexed: DataFrame, bands: SizeBands, tile_shingles: int, every_link: bool
) -> DataFrame:
    """Verify candidates within each family and between candidate family pairs, and return the link tallies.

    Unless ``every_link`` is set, a set linked to its family's most central set, the *leader*, is marked ``settled``.
    Comparisons between settled sets are skipped if they have the same leader or their leaders are linked.
    """

    def is_connected(left_col: str, right_col: str) -> Column:
        overlap = F.size(F.array_intersect(left_col, right_col)).cast("long")
        return (
            F.lit(False)
            if every_link
            else bands.similar(overlap, F.size(left_col) + F.size(right_col))
        )

    leader = F.max(F.struct("central", "id", "shingles")).alias("leader")
    with_leader = with_group_summary(indexed, "family", "id", leader)
    is_settled = is_connected("shingles", "leader.shingles").alias("settled")
    flagged = with_leader.select(
        "family",
        F.col("leader.id").alias("leader"),
        "id",
        "copies",
        "shingles",
        is_settled,
    )
    sharded = materialize(
        _with_shards(materialize(flagged, free_shuffles=True), tile_shingles),
        free_shuffles=True,
    )
    families = sharded.where("id = leader").select(
        "family", "leader", "shingles", "below", "above"
    )

    pairs = _candidate_family_pairs(indexed)
    for side in ("low", "high"):
        family_details = families.select(
            F.col("family").alias(side), F.struct("*").alias("described")
        )
        pairs = (
            pairs.join(family_details, side)
            .drop(side)
            .withColumnRenamed("described", side)
        )
    pairs = materialize(
        pairs.withColumn("connected", is_connected("low.shingles", "high.shingles"))
    )

    keyed_sets = sharded.select(
        F.struct("family", "shard").alias("side"), "id", "copies", "shingles"
    )
    tiles = (
        keyed_sets.join(_tile_sides(pairs, families), "side")
        .drop("side")
        .groupBy("low", "high")
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, bands), TALLY_SCHEMA
    )
    member_links = sharded.where("settled").select("id", "copies", F.lit(0), "leader")
    leader_links = pairs.where("connected").select(
        "high.leader", F.lit(1), F.lit(0), "low.leader"
    )
    return tile_links.union(member_links).union(leader_links)


def _with_shards(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign each set a ``shard`` in its family: -1 to -``below`` if settled, otherwise 1 to ``above``."""
    is_settled = F.col("settled")
    cost = F.greatest(F.size("shingles"), F.lit(tile_shingles // _SETS_PER_SIDE))
    n_settled_shards = F.ceil(
        F.sum(F.when(is_settled, cost).otherwise(0)) / tile_shingles
    ).alias("below")
    n_unsettled_shards = F.ceil(
        F.sum(F.when(is_settled, 0).otherwise(cost)) / tile_shingles
    ).alias("above")
    id_hash = F.xxhash64("id")
    shard = F.when(is_settled, -1 - F.pmod(id_hash, F.col("below"))).otherwise(
        1 + F.pmod(id_hash, F.col("above"))
    )
    return with_group_summary(
        sets, "family", "id", n_settled_shards, n_unsettled_shards
    ).withColumn("shard", shard)


def _tile_sides(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """Return one row per ``side`` of each tile. A tile is keyed by its shard pair ``low <= high``."""
    self_pairs = families.select(F.struct("*"), F.struct("*"), F.lit(True))
    tiles = pairs.select("low", "high", "connected").union(self_pairs)
    for side in ("low", "high"):
        shards = F.array_remove(F.sequence(-F.col(f"{side}.below"), f"{side}.above"), 0)
        tiles = tiles.withColumn("shard", F.explode(shards)).withColumn(
            side, F.struct(f"{side}.family", "shard")
        )
    tiles = tiles.where(
        "low <= high AND NOT (connected AND low.shard < 0 AND high.shard < 0)"
    )
    sides = tiles.select(
        "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("side")
    )
    return sides.withColumn("is_low", F.col("side") == F.col("low"))


def _compare_tile(tile: pa.Table, bands: SizeBands) -> pa.Table:
    """Tally the links between a tile's two shards, or within the shard if it is paired with itself."""
    tally = LinkTally(tile["id"].to_numpy(), tile["copies"].to_numpy())
    is_low = tile["is_low"].to_numpy()
    is_self_pair = tile["low"][0] == tile["high"][0]
    rows = np.flatnonzero(is_low)
    columns = np.flatnonzero(is_low if is_self_pair else ~is_low)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(
        pc.list_flatten(tile["shingles"]).to_numpy(), sizes, rows, columns
    )
    is_similar = bands.similar(overlaps, sizes[rows, None] + sizes[columns])
    tally.add(rows, columns, np.triu(is_similar, 1) if is_self_pair else is_similar)
    return tally.table()


def _intersection_sizes(
    shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets as a binary matrix product over the non-unique shingles."""
    order = np.argsort(shingles)
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = equals_previous[1:] | equals_previous[:-1]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    codes = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    n_distinct = int(codes[-1]) + 1 if len(codes) else 0

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    block_size = _MATRIX_CELLS // len(sizes) + 1
    for offset in range(0, n_distinct, block_size):
        start, stop = codes.searchsorted([offset, offset + block_size])
        incidence = np.zeros(
            (len(sizes), min(block_size, n_distinct - offset)), np.float32
        )
        incidence[set_indices[start:stop], codes[start:stop] - offset] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlaps
