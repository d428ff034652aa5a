"""Tests that the Jaccard join filter prunes candidates without losing similar pairs. All texts are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewise.llm.jaccard_index import allocate_units, index_sets
from lapsewise.llm.jaccard_screen import find_candidate_sets, group_duplicates
from lapsewise.llm.shingles import SizeBands
from lapsewise.sources.literals import create_small_dataframe
from tests.llm.made_up import generate_text

RANDOM = Random(3)
CROWDED, PAIRED, COPIED = (generate_text(RANDOM, 300) for _ in range(3))


def replace_word(text, position):
    return " ".join(
        "other" if i == position else word for i, word in enumerate(text.split())
    )


TEXTS = {
    **{doc_id: generate_text(RANDOM, 300) for doc_id in range(100)},
    **dict.fromkeys(range(100, 120), COPIED),
    **{doc_id: replace_word(PAIRED, doc_id) for doc_id in (120, 140)},
    **{doc_id: replace_word(CROWDED, 5 * (doc_id - 199)) for doc_id in range(200, 250)},
    250: CROWDED,
}


@settings(deadline=None)
@given(
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    st.integers(1, 3000),
    st.integers(0, 200),
    st.integers(0, 200),
)
def test_similar_sets_share_band_with_more_units_than_differences(
    threshold, overlap, left_only, right_only
):
    bands = SizeBands(threshold)
    if bands.similar(overlap, 2 * overlap + left_only + right_only):
        left_units = dict(bands.of(overlap + left_only))
        right_units = dict(bands.of(overlap + right_only))
        assert any(
            min(left_units[band], right_units[band]) > left_only + right_only
            for band in left_units.keys() & right_units.keys()
        )


def test_deletion_signature_matches_set_with_shingle_removed():
    bands = SizeBands(0.8)
    shingles = np.unique(np.random.default_rng(0).integers(0, 2**64, 60, np.uint64))
    (band, _), *_ = bands.of(len(shingles))
    _, deletion_signatures, part_ids = bands.neighbourhood(shingles, band)
    assert deletion_signatures.tolist() == [
        bands.split(np.delete(shingles, i), band)[0][part_id]
        for i, part_id in enumerate(part_ids)
    ]


def test_allocate_units_prefers_shortest_posting_lists_and_assigns_first_unit_before_second():
    exact_counts = np.array([0, 900, 1, 0])
    near_counts = np.array([0, 0, 50, 7])
    assert [
        allocate_units(exact_counts, near_counts, units).tolist() for units in (3, 5, 7)
    ] == [[2, 0, 0, 1], [2, 0, 1, 2], [2, 1, 2, 2]]


@pytest.fixture(scope="module")
def contested(spark):
    texts_df = create_small_dataframe(
        spark, TEXTS.items(), "id long, text string"
    ).repartition(3, "id")
    return find_candidate_sets(
        texts_df, group_duplicates(texts_df, 5), 5, SizeBands(0.8)
    )


def test_candidates_exclude_unique_texts_and_exact_duplicates(contested):
    assert sorted(row.id for row in contested.collect()) == [120, 140, *range(200, 251)]


def test_near_duplicates_cluster_around_their_source_across_chunks(contested):
    index_rows = index_sets(contested, SizeBands(0.8), chunk_shingles=3000).collect()
    assert {row.id: row.family for row in index_rows} == {
        120: 120,
        140: 120,
        **dict.fromkeys(range(200, 251), 200),
    }
    assert max(index_rows, key=lambda row: row.central).id == 250
