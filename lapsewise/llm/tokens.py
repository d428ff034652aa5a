"""Vectorized tokenization and token hashing for Arrow text columns."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE, _LETTER, _MARK, _BAR, _OTHER = range(5)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(string.punctuation, _MARK),
    "|": _BAR,
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))

# Maps a text's byte classes to a mask of token boundaries between adjacent bytes, in addition to whitespace.
BoundaryFinder = Callable[[np.ndarray], np.ndarray]


def around_punctuation(kinds: np.ndarray) -> np.ndarray:
    """Mark boundaries so that each run of ASCII punctuation becomes a separate token."""
    is_punctuation = (kinds == _MARK) | (kinds == _BAR)
    return is_punctuation[:-1] != is_punctuation[1:]


def after_letters(kinds: np.ndarray) -> np.ndarray:
    """Mark boundaries where ASCII punctuation follows an ASCII letter. Pipes are exempt to keep ``<|this|>`` intact."""
    return (kinds[:-1] == _LETTER) & (kinds[1:] == _MARK)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every token, in order."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )[self.codes]


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text to bound the memory used by array operations."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)], strict=False):
            yield batch.slice(start, stop - start)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over decoded texts. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def split_tokens(texts: pa.Array, boundary_fn: BoundaryFinder | None = None) -> Tokens:
    """Tokenize each text on ASCII whitespace and any boundaries from ``boundary_fn``. A null text has no tokens."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b" ".join(raw_texts) + b" "
    kinds = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
    is_end = np.diff(kinds == _SPACE)
    run_starts = np.concatenate(
        [
            [0],
            np.flatnonzero(is_end | boundary_fn(kinds) if boundary_fn else is_end) + 1,
        ]
    )
    buffers = [None, pa.py_buffer(run_starts), pa.py_buffer(joined)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(run_starts) - 1, buffers)
    token_runs = np.flatnonzero(kinds[run_starts] != _SPACE)
    encoded = runs.take(token_runs).dictionary_encode()
    text_starts = np.cumsum([0, *(len(raw_text) + 1 for raw_text in raw_texts)])
    bounds = np.searchsorted(run_starts[token_runs], text_starts)
    return Tokens(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        bounds,
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine item hashes into a 64-bit hash for each n-gram of length ``width``."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams += hashes[offset : offset + count]
        ngrams *= _ODD_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams
