"""Step 1 of the Jaccard join: prune the sets that cannot be similar to any other set.

A set with at least as many unique signatures as probe units differs from every other set in too many segments. This
prunes most of a corpus while shuffling only one small record, a *claim*, per signature. The remaining sets are
*candidates*. Claims store truncated signatures, so collisions can cause false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.bundles import BUNDLE_SCHEMA, bundle, reduce_by, unbundle
from lapsewise.llm.groups import with_group_min
from lapsewise.llm.shingles import SizeBands, ShingleSet, build_shingle_sets
from lapsewise.llm.tokens import slice_text_batches
from lapsewise.operators.joins import join_lookup
from lapsewise.sources.scratch import materialize

_BUCKET_SHINGLES = 2**20
_SLICES_PER_BATCH = 4

# An owner key identifies a (set, band) pair: a prefix of the set's fingerprint, followed by the band number.
_KEY_BYTES = 7
_BAND_BITS = 7
_NO_OWNER = 0
# spare: how many more signatures the owner can share and still be pruned.
_CLAIM_DTYPE = np.dtype([("signature", "<u4"), ("owner", "<i8"), ("spare", "<i2")])


def group_duplicates(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per ``id`` with its number of ``rows``, its set's ``n_shingles`` and ``fingerprint``, and the
    minimum (``smallest``) and count (``copies``) of the ids that have the same set."""

    def fingerprint_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, fingerprints, sets = zip(*build_shingle_sets(batch, width), strict=True)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": list(map(len, sets)),
                    "fingerprint": fingerprints,
                }
            )

    fingerprinted = materialize(
        texts.mapInArrow(
            fingerprint_texts, "id long, n_shingles long, fingerprint binary"
        )
    )
    largest_set = F.max(F.struct("n_shingles", "fingerprint")).alias("set")
    deduped = fingerprinted.groupBy("id").agg(largest_set, F.count("*").alias("rows"))
    return materialize(
        with_group_min(deduped.select("id", "rows", "set.*"), "fingerprint", "id")
    )


def find_candidate_sets(
    texts: DataFrame, members: DataFrame, width: int, bands: SizeBands
) -> DataFrame:
    """Return ``id``, ``copies`` and ``shingles`` for each candidate set, keyed by its smallest id in ``members``.

    Shingles are recomputed from the text, so duplicate rows in ``texts`` produce duplicate output rows.
    """
    representatives = members.where(F.col("id") == F.col("smallest"))
    n_buckets = (
        representatives.agg(F.sum("n_shingles")).first()[0] or 0
    ) // _BUCKET_SHINGLES + 1

    def emit_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in batched(slice_text_batches(batches), _SLICES_PER_BATCH):
            yield from _build_signature_claims(
                (
                    shingle_set
                    for batch in slices
                    for shingle_set in build_shingle_sets(batch, width)
                ),
                bands,
                n_buckets,
            )

    claims = texts.mapInArrow(emit_claims, BUNDLE_SCHEMA).groupBy("bucket")
    by_owner = claims.applyInArrow(
        _count_shared, "owner long, spare short, shared long"
    ).groupBy("owner")
    candidate_owners = by_owner.agg(
        (F.sum("shared") > F.min("spare")).alias("is_short")
    ).where("is_short")
    join_key = F.conv(F.hex(F.substring("fingerprint", 1, _KEY_BYTES)), 16, 10).cast(
        "long"
    )
    candidates = representatives.join(
        candidate_owners, join_key == F.shiftright("owner", _BAND_BITS), "semi"
    )
    return _load_shingle_sets(
        texts,
        materialize(
            candidates.select("id", "copies", "fingerprint"), free_shuffles=True
        ),
        width,
    )


def _build_signature_claims(
    sets: Iterable[ShingleSet], bands: SizeBands, n_buckets: int
) -> list[pa.RecordBatch]:
    """Build the claims for a batch of sets, bundled by signature.

    To avoid skew from frequent signatures, those shared within the batch are subtracted from ``spare`` up front and
    emitted once, with no owner. A set whose ``spare`` goes negative is flagged by an extra claim that uses its owner
    key as the signature.
    """
    by_owner = {}
    for shingle_set in sets:
        for band, units in bands.of(len(shingle_set.shingles)):
            owner = (
                int.from_bytes(shingle_set.fingerprint[:_KEY_BYTES]) << _BAND_BITS
                | band
            )
            by_owner[owner] = bands.split(shingle_set.shingles, band)[0], units
    if not by_owner:
        return []
    parts, units = zip(*by_owner.values(), strict=True)
    owners = np.array(list(by_owner))
    n_segments = np.array(list(map(len, parts)))
    signatures = np.concatenate(parts)
    owner_indices = np.repeat(np.arange(len(owners)), n_segments)
    is_shared = _is_duplicated(signatures)
    spare = (
        n_segments
        - units
        - np.bincount(owner_indices[is_shared], minlength=len(owners))
    ).clip(-1, 2**15 - 1)

    unique_claims = (
        signatures[~is_shared],
        owners[owner_indices[~is_shared]],
        spare[owner_indices[~is_shared]],
    )
    shared_claims = np.broadcast_arrays(np.unique(signatures[is_shared]), _NO_OWNER, 0)
    candidate_claims = owners[spare < 0], owners[spare < 0], spare[spare < 0]
    claims = pa.table(
        [
            np.concatenate(column)
            for column in zip(
                unique_claims, shared_claims, candidate_claims, strict=True
            )
        ],
        _CLAIM_DTYPE.names,
    )
    return bundle(
        claims, _CLAIM_DTYPE, (claims["signature"].to_numpy() >> 32) % n_buckets
    ).to_batches()


def _count_shared(bundles: pa.Table) -> pa.Table:
    """Return ``spare`` and the ``shared`` count for each owner in the bucket with a collision or negative ``spare``."""

    def filter_collisions(claims: pa.Table) -> pa.Table:
        return claims.filter(
            _is_duplicated(claims["signature"].to_numpy())
            | (claims["spare"].to_numpy() < 0)
        )

    # Duplicates of a set emit the same claims from different tasks, which must not count as collisions.
    collisions = filter_collisions(
        reduce_by(
            filter_collisions(unbundle(bundles, _CLAIM_DTYPE)),
            ["signature", "owner"],
            spare="min",
        )
    )
    return reduce_by(
        collisions.append_column("shared", pa.repeat(1, len(collisions))),
        ["owner"],
        spare="min",
        shared="sum",
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(np.diff(values[order]) == 0)
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, fingerprints, sets = zip(*build_shingle_sets(batch, width), strict=True)
            shingles = pa.array([shingle_set.view(np.int64) for shingle_set in sets])
            with_shingles = batch.select(["id", "copies"]).append_column(
                "shingles", shingles
            )
            yield with_shingles.filter(
                pc.equal(batch["fingerprint"], pa.array(fingerprints))
            )

    sets = join_lookup(texts, candidates, "id").mapInArrow(
        compute_shingles, "id long, copies long, shingles array<long>"
    )
    return materialize(sets, free_shuffles=True)
