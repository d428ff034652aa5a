"""k-nearest-neighbour join using hierarchical Voronoi partitioning (based on Lu, Shen, Chen and Ooi, 2012).

A sample of the candidates is used as pivots, and each candidate is assigned to the cell of its nearest pivot. Cells are
split recursively until they reach a target size. Queries traverse the levels top-down, so the cost per query is
logarithmic in the number of candidates. Pivots are stored as DataFrames and are never collected to the driver.

Approximate search probes the nearest pivots at each level, with the number of probes tuned on a sample of the queries.
Exact search first scans the query's own cell to get an upper bound on the neighbour distance, then scans every cell
whose boundary is within that bound. Each search returns only ``k`` rows per query, so no cross join is materialized.

The cells probed by a query are usually adjacent, so neighbouring cells are grouped into regions. A query is shuffled
once per region, along with the list of cells to probe there, and only its top matches in that region are returned.

Both inputs have a unique ``id`` and a ``point`` (an array of doubles). The output has ``id``, ``neighbour_id``, the
Euclidean ``distance`` and the 1-based rank ``neighbour_no``, with ties broken by the smaller ``neighbour_id``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_order
from lapsewise.operators.joins import count_by_key, make_lookup_joiner
from lapsewise.operators.skew import shuffle_partitions
from lapsewise.sources.scratch import materialize, materialize_to_parquet

# Pickle the executor-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN_OUT = 32
PROBES = 8

# Target recall for approximate search, and the number of queries sampled to measure it.
RECALL = 0.9
RECALL_SAMPLE_ROWS = 2_000

# Exact search probes many cells, so it performs better with larger ones.
EXACT_CELL_ROWS = 384
APPROXIMATE_CELL_ROWS = 32

# Large regions are split into blocks, limiting each task to roughly this many queries or candidates.
BLOCK_ROWS = 20_000

_DISTANCES_PER_TILE = 1_000_000
_VISITS_PER_BATCH = 50_000
_ROUNDING_TOLERANCE = 1e-12
_STANDARD_ERRORS = 3
_DISTANCE_ORDER = ["distance", "neighbour_id"]
_PAIRS_SCHEMA = pa.schema(
    {"id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
)

# Takes a batch of queries and a cell's candidate ids and points; returns the id, neighbour_id and distance columns.
Search = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class CellIndex:
    """Hierarchical Voronoi index of per-level pivots (``levels``) and candidates (``members``), keyed by ``cell``.

    A cell is identified by the id of its pivot and always contains that pivot.
    """

    levels: Sequence[DataFrame]
    members: DataFrame
    block_rows: int

    @classmethod
    def of(
        cls, candidates: DataFrame, k: int, cell_rows: int, block_rows: int = BLOCK_ROWS
    ) -> CellIndex:
        """Build an index with about ``cell_rows`` candidates per cell. Only ``k`` duplicates of a point are needed."""
        points = materialize(
            _top_k_per_group(candidates.select("id", "point"), "point", ["id"], k)
        )
        index = cls([], _assign_single_cell(points), block_rows)
        assignments = _assign_single_cell(points.select("id"))
        depth = math.ceil(math.log(max(points.count() / cell_rows, 1), FAN_OUT))
        for levels_left in range(depth, 0, -1):
            distinct = index.members.where(F.col("neighbour_no") == 1)
            # Oversized cells may get more pivots than the fan-out, so that the last level balances the cell sizes.
            sampled = _top_k_per_group(
                distinct,
                "cell",
                [random_order("id", levels_left, "pivots")],
                16 * FAN_OUT,
            )
            num_pivots = F.ceil((F.col("count") / cell_rows) ** (1 / levels_left))
            with_counts = sampled.join(index.members.groupBy("cell").count(), "cell")
            pivots = materialize_to_parquet(
                with_counts.where(F.col("neighbour_no") <= num_pivots).select(
                    "cell", "id", "point"
                ),
                "pivots",
            )
            assignments = _to_cell_assignments(
                cls(index.levels, pivots, block_rows).search(points, assignments, 1)
            )
            index = cls(
                [*index.levels, pivots], points.join(assignments, "id"), block_rows
            )
        return index

    def undivided(self) -> CellIndex:
        """Return a single-cell index of the same candidates, for a blockwise brute-force search."""
        return CellIndex([], _assign_single_cell(self.members), self.block_rows)

    def nearest(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return ``(id, cell)`` for each cell a query reaches by following its ``probes`` nearest pivots."""
        return self._walk(queries, probes)

    def within_radius(self, queries: DataFrame) -> DataFrame:
        """Return ``(id, cell)`` for each cell that may contain a point within the query's ``radius``."""
        return self._walk(queries, None)

    def _walk(self, queries: DataFrame, probes: int | None) -> DataFrame:
        query_cells = _assign_single_cell(queries.select("id"))
        for depth, pivots in enumerate(self.levels):
            query_cells = _to_cell_assignments(
                CellIndex(self.levels[:depth], pivots, self.block_rows).search(
                    queries, query_cells, probes
                )
            )
        return query_cells

    def search(
        self, queries: DataFrame, query_cells: DataFrame, k: int | None
    ) -> DataFrame:
        """Return each query's ``k`` nearest members in its assigned cells, or overall for a single-cell index.

        If ``k`` is ``None``, treat the members as pivots and return those whose cells are within the query's ``radius``.
        """
        search_fn = partial(_find_nearest, k=k) if k else _find_pivots_within_radius

        def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            if not (len(query_block) and len(candidate_block)):
                return _PAIRS_SCHEMA.empty_table()
            batches = query_block.to_batches(
                1
                + _VISITS_PER_BATCH
                * len(query_block)
                // len(pc.list_flatten(query_block["cells"]))
            )
            by_cell = candidate_block.sort_by("cell")
            matches = (
                pa.Table.from_batches(
                    _search_cells(batch, by_cell, search_fn), _PAIRS_SCHEMA
                )
                for batch in batches
            )
            return pa.concat_tables(
                _top_k_pairs(pairs, k) if k else pairs for pairs in matches
            )

        if self.levels:
            with_region = make_lookup_joiner(self._regions(), "cell")
            query_regions = (
                with_region(query_cells).repartition("id").groupBy("id", "region")
            )
            query_regions = materialize_to_parquet(
                query_regions.agg(F.collect_list("cell").alias("cells")), "trips"
            )
            query_df = queries.join(query_regions, "id")
            candidate_df = with_region(self.members)
        else:
            root_id = F.lit(0).cast("bigint")
            query_regions = query_df = queries.withColumns(
                {"region": root_id, "cells": F.array(root_id)}
            )
            candidate_df = self.members.withColumn("region", root_id)

        partition_keys = ["region", "query_block", "offer_block"]
        sizes = count_by_key(
            {"query_block": query_regions, "offer_block": candidate_df}, "region"
        )
        sizes = sizes.where("query_block > 0 AND offer_block > 0")
        block_counts = sizes.withColumns(
            {name: F.ceil(F.col(name) / self.block_rows) for name in partition_keys[1:]}
        )
        with_block_counts = make_lookup_joiner(materialize(block_counts), "region")

        def partition_into_blocks(
            df: DataFrame, salt_column: str, replica_column: str
        ) -> DataFrame:
            salted = with_block_counts(df).withColumn(
                salt_column, F.pmod(F.xxhash64("id"), F.col(salt_column))
            )
            salted = salted.withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
            return salted.toDF(*salted.columns).repartition(
                shuffle_partitions(df.sparkSession), *partition_keys
            )

        query_groups = partition_into_blocks(
            query_df, "query_block", "offer_block"
        ).groupBy(*partition_keys)
        candidate_groups = partition_into_blocks(
            candidate_df, "offer_block", "query_block"
        ).groupBy(*partition_keys)
        matches = query_groups.cogroup(candidate_groups).applyInArrow(
            search_block, "id bigint, neighbour_id bigint, distance double"
        )
        return _top_k_per_group(matches, "id", _DISTANCE_ORDER, k) if k else matches

    def _regions(self) -> DataFrame:
        """Map each cell to a ``region``: about half a block of rows sharing a grandparent, with sibling cells adjacent."""
        cells = self.members.groupBy("cell").count()
        cells = cells.join(
            self.levels[-1].selectExpr("id AS cell", "cell AS parent"), "cell"
        )
        if len(self.levels) > 2:
            cells = cells.join(
                self.levels[-2].selectExpr("id AS parent", "cell AS grandparent"),
                "parent",
            )
        else:
            cells = cells.withColumn("grandparent", F.lit(0))
        preceding_rows = F.sum("count").over(
            Window.partitionBy("grandparent").orderBy("parent", "cell")
        ) - F.col("count")
        region = F.xxhash64(
            "grandparent", F.floor(2 * preceding_rows / self.block_rows)
        )
        return materialize(cells.select("cell", region.alias("region")))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_rows: int = EXACT_CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact ``k`` nearest candidates for each query, or all candidates if there are fewer than ``k``."""
    index = CellIndex.of(candidates, k, cell_rows, block_rows)
    query_points = queries.select("id", "point")
    primary_cells = index.nearest(query_points, probes=1)
    primary_matches = materialize(index.search(query_points, primary_cells, k))
    if not index.levels:
        return primary_matches
    radii = primary_matches.where(F.col("neighbour_no") == k).select(
        "id", F.col("distance").alias("radius")
    )
    with_radius = materialize_to_parquet(
        query_points.join(radii, "id", "left").fillna(math.inf, "radius"), "bounded"
    )
    other_cells = index.within_radius(with_radius).join(
        primary_cells, ["id", "cell"], "anti"
    )
    return _top_k_per_group(
        primary_matches.unionByName(index.search(query_points, other_cells, k)),
        "id",
        _DISTANCE_ORDER,
        k,
    )


def approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    probes: int = PROBES,
    cell_rows: int = APPROXIMATE_CELL_ROWS,
) -> DataFrame:
    """Return ``k`` approximate neighbours per query, with a fraction ``RECALL`` of all rows within the true k-th distance.

    The search starts with ``max(probes, k)`` cells so that every query gets enough results. The number required depends
    on the count and distribution of the candidates, so the probes per level are doubled until a sample of the queries
    reaches the target recall. There is no upper limit: probing every cell makes the search exact.
    """
    index = CellIndex.of(candidates, k, cell_rows)
    query_points = queries.select("id", "point")
    sample = materialize(
        query_points.orderBy(random_order("id", 0, "recall"), "id").limit(
            RECALL_SAMPLE_ROWS
        )
    )
    exact = _probe_cells(index.undivided(), sample, k, 1)
    radii = materialize(exact.groupBy("id").agg(F.max("distance").alias("radius")))
    probes = max(probes, k)
    while _recall_lower_bound(_probe_cells(index, sample, k, probes), radii) < RECALL:
        probes *= 2
    return _probe_cells(index, query_points, k, probes)


def nearest_other_points(points: DataFrame, k: int) -> DataFrame:
    """Run ``nearest_neighbours`` as a self-join, excluding self-matches."""
    matches = nearest_neighbours(points, points, k + 1)
    return materialize(
        _top_k_per_group(
            matches.where(F.col("id") != F.col("neighbour_id")),
            "id",
            ["neighbour_no"],
            k,
        )
    )


def _probe_cells(
    index: CellIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Return each query's ``k`` nearest candidates from the cells of its nearest pivots."""
    return index.search(queries, index.nearest(queries, probes), k)


def _recall_lower_bound(matches: DataFrame, radii: DataFrame) -> float:
    """Return the fraction of sampled matches within their query's ``radius``, minus a margin for sampling error.

    Misses within a query are correlated, so the standard error is computed across queries. Empty input returns 1.0.
    """
    is_hit = (F.col("distance") <= F.col("radius")).cast("double")
    recall_per_query = (
        matches.join(radii, "id").groupBy("id").agg(F.avg(is_hit).alias("share"))
    )
    mean, stddev, count = recall_per_query.agg(
        F.avg("share"), F.stddev_pop("share"), F.count("*")
    ).first()
    return mean - _STANDARD_ERRORS * stddev / math.sqrt(count) if count else 1.0


def _top_k_per_group(
    df: DataFrame, group_key: str, order_by: list, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies the limit before the shuffle, so large groups are safe."""
    ranked = df.withColumn(
        "neighbour_no",
        F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by)),
    )
    return ranked.where(F.col("neighbour_no") <= k)


def _to_cell_assignments(pivot_matches: DataFrame) -> DataFrame:
    """Materialize ``(id, cell)`` assignments. Only ids are stored; points are joined back in when needed."""
    return materialize_to_parquet(
        pivot_matches.select("id", F.col("neighbour_id").alias("cell")), "visits"
    )


def _assign_single_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.lit(0).cast("bigint"))


def _search_cells(
    query_batch: pa.RecordBatch, block: pa.Table, search_fn: Search
) -> Iterator[pa.RecordBatch]:
    """Run ``search_fn`` on each cell with the queries that list it in ``cells``. ``block`` must be sorted by cell."""
    ids = block["id"].to_numpy()
    points = _to_point_matrix(block)
    candidate_cells = block["cell"].to_numpy()
    probed_cells = pc.list_flatten(query_batch["cells"]).to_numpy()
    order = np.argsort(probed_cells)
    queries = query_batch.drop_columns("cells")
    cells, starts = np.unique(probed_cells[order], return_index=True)
    query_rows_per_cell = np.split(
        pc.list_parent_indices(query_batch["cells"]).to_numpy()[order], starts[1:]
    )
    for cell, rows in zip(cells, query_rows_per_cell, strict=True):
        cell_slice = slice(
            np.searchsorted(candidate_cells, cell),
            np.searchsorted(candidate_cells, cell, "right"),
        )
        if size := len(ids[cell_slice]):
            for tile in np.array_split(
                rows, min(len(rows), math.ceil(len(rows) * size / _DISTANCES_PER_TILE))
            ):
                yield pa.record_batch(
                    search_fn(queries.take(tile), ids[cell_slice], points[cell_slice]),
                    _PAIRS_SCHEMA,
                )


def _top_k_pairs(pairs: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest pairs for each query."""
    ranked = pairs.sort_by([(name, "ascending") for name in ("id", *_DISTANCE_ORDER)])
    query_ids = ranked["id"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _to_point_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["point"])
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances, computed with one matrix product, and a rounding error bound for each."""
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return squared_norms - 2 * left @ right.T, _ROUNDING_TOLERANCE * squared_norms


def _find_nearest(
    tile: pa.RecordBatch, ids: np.ndarray, points: np.ndarray, k: int
) -> list[np.ndarray]:
    """Shortlist candidates within rounding error of the top ``k``, then rerank them by directly computed distance."""
    query_points = _to_point_matrix(tile)
    sq_distances, error = _squared_distances(query_points, points)
    kth = min(k, len(ids)) - 1
    query_idx, candidate_idx = np.nonzero(
        sq_distances - error
        <= np.partition(sq_distances + error, kth, axis=1)[:, [kth]]
    )
    # Sum in ascending order so that the same differences give the same distance regardless of feature order.
    distance = np.sqrt(
        np.sort(np.square(query_points[query_idx] - points[candidate_idx]), axis=1).sum(
            axis=1
        )
    )
    order = np.lexsort((ids[candidate_idx], distance, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return [
        tile["id"].to_numpy()[query_idx[top_k]],
        ids[candidate_idx[top_k]],
        distance[top_k],
    ]


def _find_pivots_within_radius(
    tile: pa.RecordBatch, ids: np.ndarray, pivots: np.ndarray
) -> list[np.ndarray]:
    """Return each query's nearest pivot, plus any pivot whose boundary with it is within the query's radius."""
    sq_distances, error = _squared_distances(_to_point_matrix(tile), pivots)
    nearest = sq_distances.argmin(axis=1)
    radius = tile["radius"].to_numpy()[:, None]
    pivot_distances = np.sqrt(np.add(*_squared_distances(pivots, pivots)))[nearest]
    # The distance to another cell's boundary is (d_other^2 - d_nearest^2) / (2 * distance between the pivots).
    excess = (
        sq_distances
        - error
        - (sq_distances + error)[np.arange(len(nearest)), nearest][:, None]
    )
    query_idx, pivot_idx = np.nonzero(
        excess <= radius * (2 * pivot_distances + _ROUNDING_TOLERANCE * radius)
    )
    return [
        tile["id"].to_numpy()[query_idx],
        ids[pivot_idx],
        np.sqrt(sq_distances[query_idx, pivot_idx].clip(0)),
    ]
