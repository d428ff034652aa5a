"""Deterministic pseudorandom values derived from a seed and a row ID.

``rand`` and ``randomSplit`` depend on row order and partitioning, so their results can change when a task is retried.
Hashing avoids this. ``salt`` keeps different uses of the same seed independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def random_order(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a hash-based sort key that orders rows pseudorandomly."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), row_id)


def random_fraction(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(random_order(row_id, seed, salt), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def random_index(row_id: Column | str, size: int, seed: int, salt: str) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``."""
    return F.pmod(random_order(row_id, seed, salt), F.lit(size))
