"""Feature binning for tree models on large datasets. Blocks of bin indices are built once and reused in every pass."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_order
from lapsewise.ml.training import TrainingSet

# Pickle the task-side helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above this row count, forests and boosted trees are trained on binned blocks instead of with ``pyspark.ml``.
LARGE_DATASET_ROWS = 25_000

# The maximum bins per feature and the sample size for estimating their quantiles, as in ``pyspark.ml``.
BINS = 32
EDGE_SAMPLE_ROWS = 10_000

_BATCHES_PER_BLOCK = 20
_LEVELS_PER_SWEEP = 4

# Task startup takes longer than a pass over a typical partition of binned rows.
_DEFAULT_TASK_ROWS = 40_000
_MAX_TASK_ROWS = 500_000

# The keys, labels and bin indices of a block of samples. The bin matrix has one row per feature.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_bin_edges(train: TrainingSet, seed: int) -> list[list[float]]:
    """Return each feature's candidate split thresholds, ascending. A value equal to an edge falls in the lower bin."""

    def compute_edges(column: np.ndarray) -> list[float]:
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > BINS:
            # Cap the counts so that a very frequent value takes only one bin, leaving the rest for rarer values.
            for _ in range(BINS):
                counts = counts.clip(max=counts.sum() / BINS)
            indices = (
                np.searchsorted(
                    counts.cumsum() - counts / 2,
                    np.arange(1, BINS) * counts.sum() / BINS,
                )
                - 1
            )
            midpoints = midpoints[np.unique(indices.clip(0, len(midpoints) - 1))]
        return midpoints.tolist()

    random_key = random_order(F.struct(*train.identity), seed, "bins")
    sample_df = train.rows.where(
        random_key < (2 * EDGE_SAMPLE_ROWS / train.size - 1) * 2.0**63
    ).select(features_as_struct())
    sample = (
        sample_df.limit(2 * EDGE_SAMPLE_ROWS).toArrow()
        or train.rows.select(features_as_struct()).limit(EDGE_SAMPLE_ROWS).toArrow()
    )
    return [
        compute_edges(column)
        for column in to_feature_major_matrix(sample["inputs"].combine_chunks())
    ]


def features_as_struct() -> Column:
    """Unwrap the ``features`` vector into a struct named ``inputs``, which avoids densifying sparse vectors."""
    return F.unwrap_udt("features").alias("inputs")


def to_feature_major_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert ``features_as_struct`` values to a dense matrix with one row per feature."""
    if not len(vectors):
        return np.zeros((0, 0))
    _, sizes, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    sample_ids = np.arange(len(vectors)).repeat(lengths)
    feature_ids = np.arange(len(sample_ids)) - (lengths.cumsum() - lengths).repeat(
        lengths
    )
    feature_ids[sizes.is_valid().to_numpy(zero_copy_only=False).repeat(lengths)] = (
        indices.flatten().to_numpy()
    )
    matrix = np.zeros((sizes[0].as_py() or lengths[0], len(vectors)))
    matrix.put(feature_ids * len(vectors) + sample_ids, values.flatten().to_numpy())
    return matrix


def tasks_per_pass(
    spark: SparkSession, num_rows: int, rows_per_task: int = _DEFAULT_TASK_ROWS
) -> int:
    """Return the task count for one pass, targeting ``rows_per_task`` rows each.

    Training makes hundreds of passes, so the count exceeds the number of cores only to cap the rows per task.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(num_rows / rows_per_task),
            cores * math.ceil(num_rows / cores / _MAX_TASK_ROWS),
        ),
    )


def build_binned_blocks(
    df: DataFrame, num_rows: int, key: Column, label: Column, edges: list[list[float]]
) -> RDD[Block]:
    """Bin the ``features`` of all ``num_rows`` rows and group them into blocks of bounded size."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pairs = zip(edges, to_feature_major_matrix(batch["inputs"]), strict=True)
            bins = np.array(
                [np.less.outer(*pair).sum(axis=0, dtype=np.uint8) for pair in pairs]
            )
            arrays = {
                "keys": batch["key"].to_numpy(),
                "labels": batch["label"].to_numpy(),
                "bins": bins,
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def merge_batches(batches: Iterable[Row]) -> Iterator[Block]:
        for chunk in batched(batches, _BATCHES_PER_BLOCK):
            keys, labels, bins = zip(*chunk, strict=True)
            bins = np.hstack(
                [
                    np.frombuffer(buffer, np.uint8).reshape(len(edges), -1)
                    for buffer in bins
                ]
            )
            yield np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(
                b"".join(labels), np.uint8
            ), bins

    df = df.select(
        key.alias("key"), label.cast("tinyint").alias("label"), features_as_struct()
    )
    df = df.coalesce(tasks_per_pass(df.sparkSession, num_rows))
    return df.mapInArrow(
        bin_batches, "keys binary, labels binary, bins binary"
    ).rdd.mapPartitions(merge_batches)


@dataclass(frozen=True)
class BitPacking:
    """Packs a sample's bins into ``size`` bytes. ``fields`` holds each feature's byte index, bit offset and mask."""

    size: int
    fields: list[tuple[int, int, int]]

    @classmethod
    def of(cls, edges: list[list[float]]) -> BitPacking:
        """Assign features to bytes using first-fit decreasing on their bit widths."""
        widths = [len(feature_edges).bit_length() for feature_edges in edges]
        used_bits = []
        fields = {}
        for feature_id, width in sorted(enumerate(widths), key=lambda entry: -entry[1]):
            byte = next(
                (byte for byte, bits in enumerate(used_bits) if bits + width <= 8),
                len(used_bits),
            )
            if byte == len(used_bits):
                used_bits.append(0)
            fields[feature_id] = byte, used_bits[byte], 2**width - 1
            used_bits[byte] += width
        return cls(
            len(used_bits), [fields[feature_id] for feature_id in range(len(edges))]
        )

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack a matrix with one row per feature into a matrix with one row per byte."""
        packed = np.zeros((self.size, bins.shape[1]), np.uint8)
        for (byte, shift, _), feature_bins in zip(self.fields, bins, strict=True):
            packed[byte] |= feature_bins << shift
        return packed

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Restore the bin matrix from the output of ``pack``."""
        return np.array(
            [(packed[byte] >> shift) & mask for byte, shift, mask in self.fields]
        )


def rehash_keys(keys: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rehash random keys to 16-bit values. Each result depends only on its key and the generator state."""
    return keys * (rng.integers(2**64, dtype=np.uint64) | 1) >> 48


def find_leaf_indices(
    values: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the node index of each sample's leaf. ``values`` has one row per feature.

    Nodes are stored in breadth-first order. A sample goes right if its value for the node's split feature exceeds the
    threshold; leaves have split feature -1. Every few levels, samples at a leaf are removed from the active set.
    """
    n, is_split = values.shape[1], split_features >= 0
    flat_values = values.ravel()
    sample_ids = np.arange(n)
    nodes = np.zeros(n, int)
    leaves = np.zeros(n, int)
    last_children = 2 * is_split.cumsum()
    left = np.where(is_split, last_children - 1, np.arange(len(split_features)))
    offsets = split_features.clip(0).astype(int) * n
    thresholds = np.where(
        is_split, thresholds, BINS if values.dtype == np.uint8 else np.inf
    )
    level_end = level = 0
    while level_end < len(split_features) - 1:
        nodes = left.take(nodes) + (
            flat_values.take(offsets.take(nodes) + sample_ids) > thresholds.take(nodes)
        )
        level_end = last_children[level_end]
        level = level + 1
        if level > _LEVELS_PER_SWEEP and level % _LEVELS_PER_SWEEP == 0:
            leaves[sample_ids], active = nodes, np.flatnonzero(is_split.take(nodes))
            sample_ids = sample_ids.take(active)
            nodes = nodes.take(active)
    leaves[sample_ids] = nodes
    return leaves
