"""Exact cosine similarity self-join of embeddings, using the pigeonhole principle over subspaces.

Unit vectors with cosine similarity ``c`` have squared distance ``2 - 2c``. A random rotation spreads that distance
evenly across the coordinates, which are then split into low-dimensional blocks. Each block gets a squared-distance
budget proportional to its dimensions, and a similar pair must be within budget in at least one block.

Each block is range-joined independently. A k-d tree, fitted on a bounded sample, partitions it into balanced cells.
Each pair of cells forms a tile, which receives the vectors of either cell that are within budget of the other's
bounding box. A tile partitions its vectors further, probes only the boxes in range, and verifies candidates by cosine
similarity in double precision. A pair is counted only in the first block that finds it, so combining the blocks needs
no shuffle to deduplicate pairs.

Identical vectors are deduplicated before the join. Near-duplicates are compared pairwise, in tiles of bounded size,
because exact link counts require it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lapsewise.functions.draws import random_fraction
from lapsewise.llm.groups import (
    TALLY_SCHEMA,
    LinkTally,
    label_components,
    with_group_min,
)
from lapsewise.llm.shipping import broadcast_with_code
from lapsewise.llm.vectors import is_finite, deduplicate_vectors
from lapsewise.sources.scratch import materialize

BLOCK_DIMENSIONS = 12
CELL_ROWS = 16_384
# Approximate cap on the vector components sampled to fit the k-d trees. The trees affect performance, never results.
SAMPLE_COMPONENTS = 2**22

_SAMPLE_PER_CELL = 64
_LEAF_ROWS = 256
# Rotated coordinates are quantized to multiples of 1 / _GRID. This makes squared distances exact in single precision,
# so all tasks agree on which block finds a pair first.
_GRID = 2**10
_FINE_GRID = 2**24


class Subspaces:
    """The rotation, coordinate blocks and squared-distance budgets for vectors of a given dimensionality."""

    def __init__(
        self, dimensions: int, threshold: float, block_dimensions: int, seed: int
    ) -> None:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dimensions, dimensions))
        )
        self._rotation = np.rint(rotation * _FINE_GRID)
        self.blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / block_dimensions)
        )
        # Quantization changes the difference between two coordinates by at most one grid step.
        axis_tolerance = math.sqrt((2 - 2 * threshold) / dimensions) * _GRID + 1.1
        self.budgets = [
            math.ceil(len(block) * axis_tolerance**2) for block in self.blocks
        ]

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors. The rotation sums only integers, so all workers get the same result."""
        scaled, norms = _rescale(vectors)
        rotated = np.rint(scaled / norms[:, None] * _FINE_GRID) @ self._rotation
        return np.rint(rotated * (_GRID / _FINE_GRID**2)).astype(np.float32)

    def within_budget(
        self, block: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking the pairs of points that are within the block's distance budget."""
        augmented = np.column_stack([2 * left, np.full(len(left), -1, np.float32)])
        scores = augmented @ np.column_stack([right, _squared_norms(right)]).T
        return scores >= (_squared_norms(left) - self.budgets[block])[:, None]


class Cells:
    """A block's k-d tree boxes, built by median splits of a sample. Each box is hashed into ``shards`` cells."""

    def __init__(self, sample: np.ndarray, depth: int, shards: int) -> None:
        self.shards = shards
        nodes = [
            (
                sample,
                np.full(sample.shape[1], -np.inf),
                np.full(sample.shape[1], np.inf),
            )
        ]
        for _ in range(depth):
            nodes = [child for node in nodes for child in self._halve(*node)]
        self.boxes = [(low, high) for _, low, high in nodes]

    @staticmethod
    def _halve(
        points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        if len(points) < 2:
            return [(points, low, high)]
        axis = points.var(axis=0).argmax()
        median = np.median(points[:, axis])
        axis_mask = np.arange(len(low)) == axis
        is_below = points[:, axis] < median
        lower = points[is_below], low, np.where(axis_mask, median, high)
        upper = points[~is_below], np.where(axis_mask, median, low), high
        return [lower, upper]

    def tiles(
        self, points: np.ndarray, draws: np.ndarray, budget: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield a source cell, a target cell and the indices of source points that may have a candidate in the target."""
        jittered = _add_jitter(points, draws)
        cell_ids = np.zeros(len(points), np.int64)
        for box, (low, high) in enumerate(self.boxes):
            cell_ids[((low <= jittered) & (jittered < high)).all(axis=1)] = (
                box * self.shards
            )
        cell_ids += (draws * 2**52).astype(np.int64) % self.shards
        cell_order = np.argsort(cell_ids)
        for box, (low, high) in enumerate(self.boxes):
            nearby = cell_order[
                (_box_distances(points, low - 1, high + 1) <= budget)[cell_order]
            ]
            for indices in filter(
                len, np.split(nearby, np.flatnonzero(np.diff(cell_ids[nearby])) + 1)
            ):
                for target_cell in range(box * self.shards, (box + 1) * self.shards):
                    yield int(cell_ids[indices[0]]), target_cell, indices


def cosine_join(
    df: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dimensions: int = BLOCK_DIMENSIONS,
    cell_rows: int = CELL_ROWS,
    sample_components: int = SAMPLE_COMPONENTS,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` (minimum reachable id) and ``kept`` (true for that id).

    Two vectors are linked if their cosine similarity is at least ``threshold``. Vectors that are null, zero or empty,
    or have a null or non-finite component, have no links, and vectors of different lengths are never linked. Rows with
    a null id are dropped; for duplicate ids, the greatest vector is used. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie between -1 and 1")
    is_float32 = df.select(vector_col).schema[0].dataType.elementType == FloatType()
    dtype = np.dtype(np.float32 if is_float32 else np.float64)
    vectors = deduplicate_vectors(
        df,
        id_col,
        F.col(vector_col).cast("array<float>" if is_float32 else "array<double>"),
    )
    valid_vector = F.when(
        is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0),
        F.col("vector"),
    )
    vectors = materialize(vectors.withColumn("vector", valid_vector))

    # Identify duplicates by two hashes. Rows without a valid vector are also keyed by id, so they never match.
    hashes = [F.xxhash64(F.lit(salt), "vector") for salt in range(2)]
    vectors = vectors.withColumn(
        "content", F.concat_ws(" ", F.when(F.isnull("vector"), F.col("id")), *hashes)
    )
    members = materialize(
        with_group_min(vectors.select("id", "content"), "content", "id").drop("content")
    )
    unique_vectors = members.where(F.col("id") == F.col("smallest")).join(
        vectors.dropna(), "id"
    )
    unique_vectors = materialize(
        unique_vectors.select(
            "id", "copies", "vector", random_fraction("id", seed, "cell").alias("draw")
        )
    )

    spaces, cells = {}, {}
    for dimensions, count in unique_vectors.groupBy(F.size("vector")).count().collect():
        spaces[dimensions] = Subspaces(dimensions, threshold, block_dimensions, seed)
        subset = unique_vectors.where(F.size("vector") == dimensions)
        cells[dimensions] = _fit_cells(
            subset,
            spaces[dimensions],
            count,
            cell_rows,
            sample_components // dimensions,
            seed,
        )
    layout = broadcast_with_code(df.sparkSession, (spaces, cells))

    schema = "dimensions long, block long, low long, high long, home long, ids binary, copies binary, vectors binary"
    tile_inputs = unique_vectors.mapInArrow(
        lambda batches: _assign_to_tiles(batches, *layout.value), schema
    )
    tallies = tile_inputs.groupBy("dimensions", "block", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, layout.value[0], threshold, dtype), TALLY_SCHEMA
    )
    is_root = (F.col("id") == F.col("component_id")).alias("kept")
    return label_components(members, tallies).select(
        F.col("id").alias(id_col), "n_links", "component_id", is_root
    )


def _rescale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their norms. Scaling by a power of two avoids overflow without rounding."""
    scaled = np.ldexp(
        vectors.astype(np.float64), -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
    )
    return scaled, np.sqrt(np.square(scaled).sum(axis=1))


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return _squared_norms(points - np.minimum(np.maximum(points, low), high))


def _add_jitter(points: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Shift points by up to half a grid step, so that a median split can also separate identical points."""
    return points + (draws[:, None] - 0.5)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)


def _fit_cells(
    vectors: DataFrame,
    space: Subspaces,
    count: int,
    cell_rows: int,
    sample_rows: int,
    seed: int,
) -> list[Cells]:
    """Partition each block into cells of at most roughly ``cell_rows`` vectors.

    The sample size limits the number of boxes; beyond that limit, boxes are sharded.
    """
    max_boxes = max(sample_rows // _SAMPLE_PER_CELL, 1)
    depth = min(
        math.ceil(math.log2(max(count / cell_rows, 1))), int(math.log2(max_boxes))
    )
    fraction = min(sample_rows, 8 * _SAMPLE_PER_CELL * 2**depth) / count
    sample = (
        vectors.where(random_fraction("id", seed, "sample") < fraction)
        .select("vector", "draw")
        .toArrow()
    )
    coordinates = space.coordinates(
        _to_matrix(sample["vector"], sum(map(len, space.blocks)))
    )
    points = _add_jitter(coordinates, sample["draw"].to_numpy())
    return [
        Cells(points[:, block], depth, math.ceil(count / cell_rows / 2**depth))
        for block in space.blocks
    ]


def _assign_to_tiles(
    batches: Iterator[pa.RecordBatch],
    spaces: Mapping[int, Subspaces],
    cells: Mapping[int, list[Cells]],
) -> Iterator[pa.RecordBatch]:
    """Assign vectors to tiles, packing each batch's vectors into one row per source cell and tile."""
    names = ["dimensions", "block", "low", "high", "home", "ids", "copies", "vectors"]
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimensions in lengths.unique().to_pylist():
            subset = batch.filter(pc.equal(lengths, dimensions))
            space = spaces[dimensions]
            columns = (
                subset["id"].to_numpy(),
                subset["copies"].to_numpy(),
                _to_matrix(subset["vector"], dimensions),
            )
            coordinates = space.coordinates(columns[-1])
            draws = subset["draw"].to_numpy()
            for block, axes in enumerate(space.blocks):
                tiles = cells[dimensions][block].tiles(
                    coordinates[:, axes], draws, space.budgets[block]
                )
                for source, target, indices in tiles:
                    packed = [column[indices].tobytes() for column in columns]
                    buffer.append(
                        (
                            dimensions,
                            block,
                            min(source, target),
                            max(source, target),
                            source,
                            *packed,
                        )
                    )
                    buffered_bytes += len(packed[-1])
                    if buffered_bytes >= 2**24:
                        yield pa.record_batch(
                            [pa.array(column) for column in zip(*buffer, strict=True)],
                            names,
                        )
                        buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(
            [pa.array(column) for column in zip(*buffer, strict=True)], names
        )


def _join_tile(
    tile: pa.Table, spaces: Mapping[int, Subspaces], threshold: float, dtype: np.dtype
) -> pa.Table:
    """Tally the links between a tile's two cells, or within its single cell, that no earlier block finds."""
    dimensions, block, low, high = (
        tile[name][0].as_py() for name in ("dimensions", "block", "low", "high")
    )
    space, tile = spaces[dimensions], tile.sort_by("home")
    ids, copies = (
        np.frombuffer(b"".join(tile[name].to_pylist()), np.int64)
        for name in ("ids", "copies")
    )
    vectors = np.frombuffer(b"".join(tile["vectors"].to_pylist()), dtype).reshape(
        -1, dimensions
    )
    cell_ids = np.repeat(
        tile["home"].to_numpy(),
        pc.binary_length(tile["ids"]).to_numpy() // ids.itemsize,
    )
    scaled, norms = _rescale(vectors)
    coordinates = space.coordinates(vectors)
    points = [
        np.ascontiguousarray(coordinates[:, axes]) for axes in space.blocks[: block + 1]
    ]

    tally = LinkTally(ids, copies)
    for rows, columns, is_candidate in _range_join(
        space, block, points[block], cell_ids == low, cell_ids == high
    ):
        for prior_block in range(block):
            is_candidate &= ~space.within_budget(
                prior_block, points[prior_block][rows], points[prior_block][columns]
            )
        cosines = (
            scaled[rows] @ scaled[columns].T / (norms[rows, None] * norms[columns])
        )
        tally.add(rows, columns, is_candidate & (cosines >= threshold))
    return tally.table()


def _range_join(
    space: Subspaces,
    block: int,
    points: np.ndarray,
    is_indexed: np.ndarray,
    is_probe: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each (indexed point, probe) pair within budget once, as row indices, column indices and a boolean mask."""
    pending = is_probe.copy()
    for leaf in _split_into_leaves(points, np.flatnonzero(is_indexed)):
        leaf_probes = leaf[pending[leaf]]
        pending[leaf] = False
        probes = np.flatnonzero(pending)
        indexed = points[leaf]
        in_range = (
            _box_distances(points[probes], indexed.min(axis=0), indexed.max(axis=0))
            <= space.budgets[block]
        )
        probes = np.concatenate([leaf_probes, probes[in_range]])
        matches = space.within_budget(block, indexed, points[probes])
        matches[:, : len(leaf_probes)] = np.triu(matches[:, : len(leaf_probes)], 1)
        if (column_has_match := matches.any(axis=0)).any():
            matches = matches[:, column_has_match]
            row_has_match = matches.any(axis=1)
            yield leaf[row_has_match], probes[column_has_match], matches[row_has_match]


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
    """Partition the indices into k-d tree leaves by median splits along the axis of highest variance."""
    if len(indices) > _LEAF_ROWS:
        subset = points[indices]
        for half in np.array_split(
            indices[np.argsort(subset[:, subset.var(axis=0).argmax()])], 2
        ):
            yield from _split_into_leaves(points, half)
    elif len(indices):
        yield indices
