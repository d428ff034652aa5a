"""Tests for bit-packing the binned rows used to train a large forest's branches."""

import numpy as np

from lapsewise.ml.binning import BitPacking

RNG = np.random.default_rng(1)
BIN_EDGES = [
    list(range(count)) for count in (0, 31, 1, 1, 6, 1, 20, 1, 1, 2, 1, 1, 1, 1)
]
BINS = np.array(
    [RNG.integers(len(edges) + 1, size=9000, dtype=np.uint8) for edges in BIN_EDGES]
)
BLOCK = (
    RNG.integers(2**64, size=9000, dtype=np.uint64),
    (RNG.integers(40, size=9000) < BINS[1]).astype(np.uint8),
    BINS,
)


def test_low_cardinality_features_are_packed_into_shared_bytes():
    packing = BitPacking.of(BIN_EDGES)
    assert packing.pack(BINS).shape == (3, 9000)
    assert np.array_equal(packing.unpack(packing.pack(BINS)), BINS)
