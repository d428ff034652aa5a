"""Step 2 of the Jaccard join: build an inverted index of segment subsets and allocate probes by cost.

A set is indexed under the signature of each of its subsets (a *whole* posting) and of each subset with one shingle
removed (a *deletion* posting). It then allocates its probe units: the first unit on a segment finds sets with an equal
subset, and the second finds sets whose subset is one deletion away. By the pigeonhole principle, any allocation finds
every similar set, so units go to the shortest posting lists.

A posting list can hold a third of the corpus, so lengths are computed without collecting the lists. Sets are
partitioned into bounded-size *chunks*. Each chunk emits one partial count per signature and receives the totals for
the signatures shared with another posting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewise.llm.bundles import BUNDLE_SCHEMA, bundle, reduce_by, unbundle
from lapsewise.llm.shingles import SizeBands
from lapsewise.sources.scratch import materialize

CHUNK_SHINGLES = 2**17

# first: the smallest id in the signature's posting list.
_TOTAL_DTYPE = np.dtype(
    [(name, "<i8") for name in ("signature", "wholes", "deletions", "first")]
)
_COUNT_DTYPE = np.dtype([*_TOTAL_DTYPE.descr, ("chunk", "<i8")])
_INDEXED_SET_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "copies": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "family": pa.int64(),
        "central": pa.float64(),
        "signatures": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "sought": pa.list_(pa.bool_()),
    }
)


def index_sets(
    sets: DataFrame, bands: SizeBands, chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """Return one row per set with at least one probe match, including its ``id``, ``copies`` and ``shingles``.

    ``signatures`` identifies its shared posting lists, ``lengths`` holds their lengths, and ``sought`` flags the ones
    it probes. ``family`` is the most frequent minimum id across its posting lists, and ``central`` is the mean number
    of other sets with an equal subset per segment.
    """
    n_chunks = (
        sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    ) // chunk_shingles + 1
    chunked = sets.withColumn(
        "chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks))
    ).groupBy("chunk")
    counts = chunked.applyInArrow(
        lambda chunk: _count_postings(chunk, bands, n_chunks), BUNDLE_SCHEMA
    )
    totals = counts.groupBy("bucket").applyInArrow(_merge_posting_counts, BUNDLE_SCHEMA)
    indexed = chunked.cogroup(totals.groupBy("bucket")).applyInArrow(
        lambda chunk, chunk_totals: _index_chunk(chunk, chunk_totals, bands),
        from_arrow_schema(_INDEXED_SET_SCHEMA),
    )
    return materialize(indexed, free_shuffles=True)


def allocate_units(
    exact_counts: np.ndarray, near_counts: np.ndarray, units: int
) -> np.ndarray:
    """Allocate 0, 1 or 2 probe units to each segment, given how many sets its first and second unit would match.

    Units are chosen greedily by cost. A second unit requires the first, so its cost is floored at that of the first.
    """
    costs = np.concatenate([exact_counts, np.maximum(exact_counts, near_counts)])
    return np.bincount(
        np.argsort(costs, kind="stable")[:units] % len(exact_counts),
        minlength=len(exact_counts),
    )


def _distinct_sets(chunk: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    rows = zip(chunk["copies"].to_pylist(), chunk["shingles"].to_numpy(), strict=True)
    for set_id, (copies, shingles) in dict(
        zip(chunk["id"].to_pylist(), rows, strict=True)
    ).items():
        yield set_id, copies, shingles.view(np.uint64)


def _sum_by_signature(postings: pa.Table) -> pa.Table:
    return reduce_by(
        postings, ["signature"], wholes="sum", deletions="sum", first="min"
    )


def _count_postings(chunk: pa.Table, bands: SizeBands, n_buckets: int) -> pa.Table:
    """Return a chunk's partial posting counts, bundled by signature."""
    signatures, ids = [], []
    for set_id, _, shingles in _distinct_sets(chunk):
        for band, _ in bands.of(len(shingles)):
            signatures += bands.neighbourhood(shingles, band)[:2]
            ids += [set_id, set_id]
    sizes = list(map(len, signatures))
    deletions = np.repeat(np.arange(len(signatures)) % 2, sizes)
    counts = _sum_by_signature(
        pa.table(
            [
                np.concatenate(signatures),
                1 - deletions,
                deletions,
                np.repeat(ids, sizes),
            ],
            _TOTAL_DTYPE.names,
        )
    )
    counts = counts.append_column("chunk", pa.repeat(chunk["chunk"][0], len(counts)))
    return bundle(counts, _COUNT_DTYPE, counts["signature"].to_numpy() % n_buckets)


def _merge_posting_counts(bundles: pa.Table) -> pa.Table:
    """Sum the partial counts and bundle the totals by contributing chunk.

    Only posting lists with a whole posting and at least one other posting are kept.
    """
    counts = unbundle(bundles, _COUNT_DTYPE)
    totals = _sum_by_signature(counts).filter(
        (pc.field("wholes") > 0) & (pc.field("wholes") + pc.field("deletions") > 1)
    )
    indices = pc.index_in(counts["signature"], totals["signature"].combine_chunks())
    return bundle(
        totals.take(indices.drop_null()),
        _TOTAL_DTYPE,
        counts["chunk"].filter(indices.is_valid()).to_numpy(),
    )


class _PostingListTotals:
    """Lookup table of one chunk's posting list totals, keyed by signature."""

    def __init__(self, bundles: pa.Table) -> None:
        totals = unbundle(bundles, _TOTAL_DTYPE).sort_by("signature")
        self._signatures, *stats = (
            np.append(column.to_numpy(), 0) for column in totals.columns
        )
        self._figures = np.stack(stats)

    def of(self, signatures: np.ndarray) -> np.ndarray:
        """Return the ``wholes``, ``deletions`` and ``first`` rows for the signatures, with zeros for missing ones."""
        indices = self._signatures[:-1].searchsorted(signatures)
        return self._figures[
            :, np.where(self._signatures[indices] == signatures, indices, -1)
        ]


def _index_chunk(chunk: pa.Table, totals: pa.Table, bands: SizeBands) -> pa.Table:
    lookup, rows = _PostingListTotals(totals), []
    for set_id, copies, shingles in _distinct_sets(chunk):
        per_band = (
            _index_band(*bands.neighbourhood(shingles, band), units, lookup)
            for band, units in bands.of(len(shingles))
        )
        signatures, lengths, is_probed, exact_counts, min_ids = map(
            np.concatenate, zip(*per_band, strict=True)
        )
        if is_probed.any():
            family_ids, frequencies = np.unique(
                min_ids if len(min_ids) else set_id, return_counts=True
            )
            row = (
                set_id,
                copies,
                shingles.view(np.int64),
                family_ids[frequencies.argmax()],
                exact_counts.mean(),
            )
            rows.append(
                dict(
                    zip(
                        _INDEXED_SET_SCHEMA.names,
                        (*row, signatures, lengths, is_probed),
                        strict=True,
                    )
                )
            )
    return pa.Table.from_pylist(rows, _INDEXED_SET_SCHEMA)


def _index_band(
    subsets: np.ndarray,
    deletions: np.ndarray,
    segment_ids: np.ndarray,
    units: int,
    lookup: _PostingListTotals,
) -> tuple[np.ndarray, ...]:
    """Allocate a set's probe units in one band, given its ``SizeBands.neighbourhood`` for that band.

    Returns the signature, length and probe flag of each shared posting list; the number of other sets with an equal
    subset per segment; and the minimum id in the posting list of each such non-empty subset.
    """
    (n_whole, n_longer, min_ids), (n_shorter, n_shared_deletions, _) = lookup.of(
        subsets
    ), lookup.of(deletions)
    exact_counts = np.maximum(n_whole - 1, 0)
    allocation = allocate_units(
        exact_counts,
        n_longer + np.bincount(segment_ids, n_shorter, len(subsets)),
        units,
    )
    is_probed = np.concatenate(
        [
            (allocation >= 1) & (exact_counts > 0) | (allocation == 2) & (n_longer > 0),
            allocation[segment_ids] == 2,
        ]
    )
    lengths = np.concatenate([n_whole + n_longer, n_shorter + n_shared_deletions])
    is_shared = lengths > 0
    is_nonempty = np.bincount(segment_ids, minlength=len(subsets)) > 0
    signatures = np.concatenate([subsets, deletions])
    return (
        signatures[is_shared],
        lengths[is_shared],
        is_probed[is_shared],
        exact_counts,
        min_ids[is_nonempty & (exact_counts > 0)],
    )
