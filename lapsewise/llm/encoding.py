"""Encode text as token ids, packed into binary as little-endian unsigned 32-bit integers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lapsewise.llm.tokens import after_letters, split_tokens, iter_strings

TOKEN_ID = np.dtype("<u4")

# A worker sees the common words first, so it stops adding to its cache once this size is reached.
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to bytes."""
    return np.array(ids, TOKEN_ID).tobytes()


class Encoder:
    """Encodes text using a ``tokenizers`` definition file, without adding special tokens.

    Enable ``word_by_word`` only if the tokenizer drops whitespace, splits letters from punctuation and marks the last
    token of a word with a suffix. The ids are then identical, but common words are tokenized once per worker and
    cached, which is several times faster.
    """

    def __init__(self, path: str, word_by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = word_by_word
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        suffix = self._tokenizer.model.end_of_word_suffix
        return np.array([token.endswith(suffix) for token in tokens])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, or empty bytes for a null."""
        if not self._word_by_word:
            return list(map(self._ids, iter_strings(texts)))
        words = split_tokens(texts, after_letters)
        _, offsets, ids = (
            pa.array(self._look_up(words.vocabulary), pa.large_binary())
            .take(words.codes)
            .buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[words.bounds].tolist()
        return [
            ids[start:stop].to_pybytes() if stop > start else b""
            for start, stop in pairwise(bounds)
        ]

    def _ids(self, text: str) -> bytes:
        return pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cached = list(map(self._known.get, words))
        encoded = self._learn(
            [word for word, ids in zip(words, cached, strict=True) if ids is None]
        )
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known |= encoded
        return [
            encoded[word] if ids is None else ids
            for word, ids in zip(words, cached, strict=True)
        ]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Tokenize words and return the packed ids of each.

        Per-call overhead dominates, so alphabetic words are encoded in batches and split at end-of-word tokens.
        """
        encoded: dict[bytes, bytes] = {}
        for batch in batched(
            (word for word in words if word.decode(errors="replace").isalpha()),
            _WORDS_PER_CALL,
        ):
            ids = self._ids(b" ".join(batch).decode())
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, TOKEN_ID)]) + 1
            ) * TOKEN_ID.itemsize
            if len(ends) == len(batch):
                encoded |= zip(
                    batch,
                    [ids[start:stop] for start, stop in pairwise([0, *ends.tolist()])],
                    strict=True,
                )
        return encoded | {
            word: self._ids(word.decode(errors="replace"))
            for word in words
            if word not in encoded
        }
