"""Skew-tolerant group aggregates and connected components, for groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.skew import shuffle_partitions
from lapsewise.sources.scratch import materialize

TALLY_SCHEMA = "id long, copies long, n_links long, root long"
BUCKET_EDGES = 2**19

_EDGE_SCHEMA = "node long, other long"
_COPIES_PER_SALT = 64


def _max_salts(df: DataFrame) -> Column:
    """Return the salt limit: several per shuffle partition, because too few would hash to partitions unevenly."""
    return F.lit(8 * shuffle_partitions(df.sparkSession))


def with_group_summary(
    df: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, like a window function, but without sending a whole group to one task.

    Groups are partially aggregated before the shuffle. The join back is salted by the column ``salt_by``, and a group's
    aggregates are replicated only for the salts its rows use, so a single-row group costs one extra row and a very
    large group is distributed evenly.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), _max_salts(df)))
    groups = salted.groupBy(key).agg(*aggregates, F.collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def with_group_min(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add ``smallest``, the minimum of ``value_col`` per key, and ``copies``, the row count per key."""
    return with_group_summary(
        df,
        key,
        value_col,
        F.min(value_col).alias("smallest"),
        F.count("*").alias("copies"),
    )


def connected_components(
    links: DataFrame, bucket_edges: int = BUCKET_EDGES
) -> DataFrame:
    """Return ``id`` and ``component_id`` (the minimum reachable id) for every linked id except the minimum itself.

    ``links`` is a materialized DataFrame with two id columns. As in Kiveris et al. (2014), small-star and large-star
    steps alternate until every component is a star. Neither adds edges, and together they shorten long chains
    geometrically.
    """
    pairs = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    n_buckets = edges.count() // bucket_edges + 1
    while not _is_star_forest(
        edges := materialize(_small_stars(edges, n_buckets), free_shuffles=True)
    ):
        edges = _large_star(edges)
    return edges.toDF("id", "component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
    return (
        nodes.where((F.col("smallest") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours = with_group_min(_symmetrize_edges(edges), "node", "other").where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("smallest", "node").alias("other")
    )


def _small_stars(edges: DataFrame, n_buckets: int) -> DataFrame:
    """Bucket edges by their larger endpoint and turn each connected component within a bucket into a star.

    Each batch is reduced the same way before the shuffle, leaving at most one edge per node even for high-degree nodes.
    """

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_star_edges(batch).to_batches()

    stars = edges.mapInArrow(to_stars, _EDGE_SCHEMA).withColumn(
        "bucket", F.pmod(F.xxhash64("node"), F.lit(n_buckets))
    )
    return (
        stars.groupBy("bucket")
        .applyInArrow(lambda bucket: _to_star_edges(bucket), _EDGE_SCHEMA)
        .distinct()
    )


def _to_star_edges(edges: pa.Table | pa.RecordBatch) -> pa.Table:
    ids, indices = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()]),
        return_inverse=True,
    )
    roots, (left, right) = np.arange(len(ids)), np.split(indices, 2)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots = _union_roots(roots, left, right)
    return pa.table({"node": ids, "other": ids[roots]}).filter(ids != ids[roots])


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run one union-find step: attach each root to the smallest root it is paired with, then compress paths."""
    endpoint_roots = roots[left], roots[right]
    np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
    while (roots[roots] != roots).any():
        roots = roots[roots]
    return roots


class LinkTally:
    """Accumulates one task's links as per-row counts and a spanning forest, without storing individual pairs.

    ``copies`` is the number of input rows that each row represents.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._roots = np.arange(len(ids))

    def add(self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray) -> None:
        """Record a link between ``rows[i]`` and ``columns[j]`` wherever ``adjacency[i, j]``. Pass each link once."""
        self._links[rows] += adjacency @ self._copies[columns]
        self._links[columns] += adjacency.T @ self._copies[rows]
        while (
            unmerged := adjacency & (self._roots[rows, None] != self._roots[columns])
        ).any():
            row_indices = np.flatnonzero(unmerged.any(axis=1))
            column_indices = np.flatnonzero(unmerged.any(axis=0))
            left = rows[
                np.concatenate([row_indices, unmerged.argmax(axis=0)[column_indices]])
            ]
            right = columns[
                np.concatenate([unmerged.argmax(axis=1)[row_indices], column_indices])
            ]
            self._roots = _union_roots(self._roots, left, right)

    def table(self) -> pa.Table:
        """Return the linked rows in ``TALLY_SCHEMA``; ``root`` is the minimum id reachable within the task."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        tallies = pa.table(
            {
                "id": self._ids,
                "copies": self._copies,
                "n_links": self._links,
                "root": min_ids[self._roots],
            }
        )
        return tallies.filter(self._links > 0)


def label_components(members: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to every row, using the tallies of its duplicate group's representative.

    ``members`` has ``id`` and the columns added by ``with_group_min``, which are dropped. Duplicates count as linked
    to each other.
    """
    tallies = materialize(tallies, free_shuffles=True)
    counts = tallies.groupBy("id").agg(
        F.sum("n_links").alias("n_links"), F.max("copies").alias("copies")
    )
    linked = counts.join(
        connected_components(tallies.select("id", "root")), "id", "left"
    )
    n_salts = F.least(F.ceil(F.col("copies") / _COPIES_PER_SALT), _max_salts(members))
    exploded_salt = F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")
    salted = linked.select(
        F.col("id").alias("smallest"), exploded_salt, "n_links", "component_id"
    )
    labelled = members.withColumn("salt", F.pmod(F.xxhash64("id"), n_salts)).join(
        salted, ["smallest", "salt"], "left"
    )
    return labelled.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
            "component_id": F.coalesce("component_id", "smallest"),
        }
    ).drop("smallest", "copies", "salt")
