"""Tests for sequence packing on synthetic documents: exact round trip, low padding and balanced costs."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewise.llm.encoding import Encoder
from lapsewise.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    tokenize_and_split,
    pack_pieces,
)
from lapsewise.llm.queries import TOKENIZER_FILE
from tests.comparing import assert_rows_equal
from tests.llm.made_up import make_documents_df, generate_text

TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
BY_WORD = Encoder(TOKENIZER_PATH, word_by_word=True)
CAPACITY, END, PAD = 128, 2, 0

RANDOM = Random(6)
ROWS = [
    *enumerate(
        [
            None,
            "",
            " \n",
            "a " * 127,
            "a " * 128,
            generate_text(RANDOM, 20_000),
            "same",
            "same",
        ]
    ),
    *(
        (doc_id, generate_text(RANDOM, int(RANDOM.expovariate(0.1))))
        for doc_id in range(10, 600)
    ),
    (7, "same"),
    (None, "no id"),
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def pack(docs_df, encoder):
    return pack_pieces(
        tokenize_and_split(docs_df, encoder, END, CAPACITY, pool_pieces=700), CAPACITY
    )


@pytest.fixture(scope="module")
def packed(spark):
    return pack(
        make_documents_df(spark, ROWS), Encoder(TOKENIZER_PATH, word_by_word=True)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \t\n\x0b\x1c\x85\xa0'sSa,!Σİ9.́", "<|endoftext|>"])
            | st.text()
        ).map("".join),
        min_size=1,
    )
)
def test_word_by_word_encoding_matches_tokenizer(texts):
    assert [
        np.frombuffer(token_ids, "<u4").tolist()
        for token_ids in BY_WORD.encode(pa.array(texts))
    ] == list(map(ids_of, texts))


def test_each_token_appears_in_exactly_one_piece(packed):
    expected = []
    for doc_id, text in ROWS:
        token_ids = [*ids_of(text), END]
        expected += [
            (doc_id, start, len(token_ids), tuple(token_ids[start : start + CAPACITY]))
            for start in range(0, len(token_ids), CAPACITY)
        ]
    actual = [
        (row.doc_id, row.start, row.doc_tokens, tuple(np.frombuffer(row.ids, "<u4")))
        for row in packed.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_sequences_are_contiguous_and_nearly_full(packed):
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, PAD, CAPACITY).collect()
    }
    pieces = packed.toPandas().sort_values("offset")
    for sequence_id, sequence_pieces in pieces.groupby("sequence_id"):
        num_tokens = int(sequence_pieces.length.sum())
        assert (
            num_tokens <= CAPACITY
            and sequence_pieces.offset.tolist()
            == (sequence_pieces.length.cumsum() - sequence_pieces.length).tolist()
        )
        padding = 0 if num_tokens.bit_count() == 1 else CAPACITY - num_tokens
        assert sequences[sequence_id][1:] == (
            b"".join(sequence_pieces.ids) + bytes(4 * padding),
            sequence_pieces.length.tolist(),
        )
    assert pieces.length.sum() > 0.97 * CAPACITY * len(sequences)


def test_plan_is_independent_of_row_order_and_encoding_mode(spark):
    docs_df = make_documents_df(spark, ROWS[:-2])
    assert_rows_equal(
        pack(docs_df.repartition(4), Encoder(TOKENIZER_PATH)),
        pack(docs_df, Encoder(TOKENIZER_PATH, word_by_word=True)),
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_documents_df(spark, []), Encoder(TOKENIZER_PATH)).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    lengths = sorted(lengths, reverse=True)
    bins = [[] for _ in range(-(-sum(lengths) // 32))]
    for length, sequence_id, offset in zip(
        lengths, *assign_to_sequences(lengths, 32, attention_parity=8), strict=True
    ):
        costs = [
            (sum(n + n * n / 8 for n in piece_lengths), i)
            for i, piece_lengths in enumerate(bins)
            if sum(piece_lengths) + length <= 32
        ]
        bins += [[]] * (not costs)
        assert (sequence_id, offset) == (
            min(costs)[1] if costs else len(bins) - 1,
            sum(bins[sequence_id]),
        )
        bins[sequence_id].append(length)
