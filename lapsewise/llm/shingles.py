"""Word shingle sets, and the partitioning of the shingle hash space for a given Jaccard threshold.

Sets are grouped into *bands* by size, and within a band every shingle is hashed to one of a fixed number of *segments*
(Deng, Li, Wen and Feng, 2015). Two similar sets differ in at most ``H`` shingles, so they differ in at most ``H``
segments. Each set therefore has a *probe budget* of ``H + 1`` units. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from lapsewise.llm.tokens import ngram_hashes, split_tokens

_BAND_GROWTH = 1.5
# Having more than the required H + 1 segments lets each set choose which ones to probe.
_SEGMENTS_PER_UNIT = 1.15


class ShingleSet(NamedTuple):
    """A text's distinct ``shingles`` as sorted unsigned hashes. Equal sets have the same 16-byte fingerprint."""

    id: int
    fingerprint: bytes
    shingles: np.ndarray


def build_shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[ShingleSet]:
    """Yield a shingle set per (``id``, ``text``) row. Empty sets are fingerprinted by id so they never match."""
    tokens = split_tokens(pc.ascii_lower(batch["text"]))
    hashes = tokens.hashes()
    ngrams = ngram_hashes(hashes, width)
    for row_id, (start, stop) in zip(
        batch["id"].to_pylist(), pairwise(tokens.bounds.tolist()), strict=True
    ):
        if start == stop:
            yield ShingleSet(
                row_id, xxhash.xxh3_128_digest(f"empty {row_id}".encode()), hashes[:0]
            )
            continue
        is_short = stop - start < width
        row_ngrams = (
            ngram_hashes(hashes[start:stop], stop - start)
            if is_short
            else np.sort(ngrams[start : stop - width + 1])
        )
        shingles = row_ngrams[
            np.concatenate([[True], row_ngrams[1:] != row_ngrams[:-1]])
        ]
        yield ShingleSet(row_id, xxhash.xxh3_128_digest(shingles), shingles)


class SizeBands:
    """The size bands and their segments for one similarity threshold."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        self._tops = [1]
        while self._tops[-1] < 2**40:
            self._tops.append(
                math.ceil(self._tops[-1] * max(_BAND_GROWTH, 1 / threshold))
            )
        self._segments: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def similar(
        self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return overlap * self._whole >= (size_sum - overlap) * self._part

    def of(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each band a set belongs to, with its probe budget. A pair is compared in the band of its larger set."""
        if size:
            max_match_size = size * self._whole // self._part
            for band in range(
                bisect_left(self._tops, size),
                bisect_left(self._tops, max_match_size) + 1,
            ):
                yield band, self._units(size + min(max_match_size, self._tops[band]))

    def split(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition a set into a band's segments and return the *signature* and size of each subset.

        A signature is the XOR of the segment's hash and the subset's shingles.
        """
        lower_bounds, segment_hashes = self._segments_of(band)
        offsets = np.append(shingles.searchsorted(lower_bounds), len(shingles))
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
        boundary_xor = prefix_xor[offsets]
        return (segment_hashes ^ boundary_xor[1:] ^ boundary_xor[:-1]).view(
            np.int64
        ), offsets[1:] - offsets[:-1]

    def neighbourhood(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the signatures from ``split``, plus each shingle's 1-deletion signature and segment index."""
        signatures, sizes = self.split(shingles, band)
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        return (
            signatures,
            signatures[segment_ids] ^ shingles.view(np.int64),
            segment_ids,
        )

    def _units(self, size_sum: int) -> int:
        return size_sum * (self._whole - self._part) // (self._whole + self._part) + 1

    def _segments_of(self, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower bound of each segment's hash range, and a hash that identifies each segment."""
        if band not in self._segments:
            num_segments = math.ceil(
                _SEGMENTS_PER_UNIT * self._units(2 * self._tops[band])
            )
            segment_ids = np.arange(num_segments, dtype=np.uint64)
            segment_hashes = ngram_hashes(segment_ids + np.uint64((band + 1) << 40), 1)
            self._segments[band] = (
                segment_ids * np.uint64(2**64 // num_segments),
                segment_hashes,
            )
        return self._segments[band]
