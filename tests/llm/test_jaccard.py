"""Tests for the Jaccard join against a brute-force comparison of synthetic texts."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from lapsewise.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    find_connected_components,
    make_documents_df,
    make_near_duplicate,
    generate_text,
)
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from tests.side_by_side import run_all


def corpus():
    rng = Random(2)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "Éa b c d e f",
        "éa B c d e f",
        "x y " * 40,
        "y x " * 9,
    ]
    for num_words in [*range(3, 60), *range(60, 400, 17), 30_000]:
        text = generate_text(rng, num_words)
        texts += [
            text,
            f"{text} more",
            f"{text} and more",
            make_near_duplicate(rng, text, num_words // 25 + 1),
        ]
    cluster_text, chain_text, shared_prefix = (
        generate_text(rng, 150),
        generate_text(rng, 120),
        generate_text(rng, 90),
    )
    texts += [cluster_text] * 30 + [
        make_near_duplicate(rng, cluster_text, rng.randint(1, 6)) for _ in range(150)
    ]
    texts += [chain_text := make_near_duplicate(rng, chain_text, 2) for _ in range(40)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))


CORPUS = corpus()
EDGE_CASE_ID_ROWS = [
    (1, "a b c d e f"),
    (1, "a b c d e f"),
    (2, "a b c d e f"),
    (3, "g h"),
    (3, "g h i j k l"),
    (None, "a"),
    (4, None),
]
JACCARD_CASES = {
    "links at 0.9": (jaccard_join, CORPUS, {"width": 3, "threshold": 0.9}),
    "links at 0.5 in small tiles": (
        jaccard_join,
        CORPUS,
        {"width": 2, "threshold": 0.5, "tile_shingles": 5000},
    ),
    "components at 0.8 in small tiles": (
        jaccard_components,
        CORPUS,
        {"width": 5, "threshold": 0.8, "tile_shingles": 3000},
    ),
    "odd ids": (jaccard_join, EDGE_CASE_ID_ROWS, {}),
    "dropping": (drop_near_duplicates, EDGE_CASE_ID_ROWS, {}),
    "empty": (jaccard_join, [], {}),
}


@pytest.fixture(scope="module")
def results(spark):
    def run_case(name):
        operator, rows, options = JACCARD_CASES[name]
        return operator(make_documents_df(spark, rows), **options).collect()

    with session_settings(spark, LARGE_SCALE_SETTINGS):
        return run_all(run_case, JACCARD_CASES)


def brute_force_jaccard(rows, width, threshold, **_):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        )

    shingles_by_id = {doc_id: extract_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles_by_id, 2)
        if is_similar(shingles_by_id[a], shingles_by_id[b])
    ]
    roots = find_connected_components(shingles_by_id, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in shingles_by_id.items()
    ]


@pytest.mark.parametrize("name", [name for name in JACCARD_CASES if " at " in name])
def test_join_matches_brute_force(results, name):
    actual = results[name].result()
    assert_rows_equal(
        actual,
        [
            row[: len(actual[0])]
            for row in brute_force_jaccard(CORPUS, **JACCARD_CASES[name][2])
        ],
    )


def test_deduplicates_ids_and_drops_null_ids(results):
    assert_rows_equal(
        results["odd ids"].result(),
        [(1, 2, 1, 1), (2, 2, 1, 1), (3, 2, 3, 0), (4, 0, 4, 0)],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark, results):
    assert_rows_equal(
        results["dropping"].result(),
        make_documents_df(
            spark, [EDGE_CASE_ID_ROWS[0], EDGE_CASE_ID_ROWS[4], EDGE_CASE_ID_ROWS[6]]
        ),
    )


def test_empty_input_returns_no_rows(results):
    assert results["empty"].result() == []
