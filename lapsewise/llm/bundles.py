"""Pack many small records into a few binary rows to reduce shuffle overhead.

Per-row overhead makes a 12-byte record cost several times its size to write, sort and read. Each task therefore
serializes its records into one binary value per bucket. All columns must be numeric and non-null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BUNDLE_SCHEMA = "bucket long, records binary"


def bundle(records: pa.Table, dtype: np.dtype, buckets: np.ndarray) -> pa.Table:
    """Pack the fields in ``dtype`` into one ``BUNDLE_SCHEMA`` row per non-empty bucket, preserving record order."""
    sort_indices = np.argsort(buckets, kind="stable")
    packed = np.empty(len(sort_indices), dtype)
    for name in dtype.names:
        packed[name] = records[name].to_numpy()[sort_indices]
    sorted_buckets = buckets[sort_indices].astype(np.int64)
    bucket_starts = np.flatnonzero(np.diff(sorted_buckets, prepend=-1))
    offsets = (np.append(bucket_starts, len(sort_indices)) * dtype.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.view(np.uint8))]
    return pa.table(
        {
            "bucket": sorted_buckets[bucket_starts],
            "records": pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers),
        }
    )


def unbundle(bundles: pa.Table, dtype: np.dtype) -> pa.Table:
    """Unpack ``BUNDLE_SCHEMA`` rows into a table with one row per record."""
    packed = np.frombuffer(b"".join(bundles["records"].to_pylist()), dtype)
    return pa.table({name: np.ascontiguousarray(packed[name]) for name in dtype.names})


def reduce_by(records: pa.Table, keys: list[str], **aggregations: str) -> pa.Table:
    """Group by ``keys`` and aggregate each named column with the given function, e.g. ``count="sum"``."""
    aggregated = records.group_by(keys, use_threads=False).aggregate(
        list(aggregations.items())
    )
    return aggregated.rename_columns(
        {f"{name}_{function}": name for name, function in aggregations.items()}
    )
