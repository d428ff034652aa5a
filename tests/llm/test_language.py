"""Tests for language identification on three synthetic languages."""

from random import Random

import numpy as np
import pytest

from lapsewise.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.comparing import assert_rows_equal
from tests.llm.made_up import SYLLABLES, make_documents_df, generate_text

RANDOM = Random(10)
ROWS = [
    (doc_id, generate_text(RANDOM, RANDOM.randint(3, 60), lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 120)
]
EDGE_CASE_ROWS = [
    (900, None, "aa"),
    (901, "12 34", "zz"),
    (902, "kalo", None),
    ROWS[0],
    ROWS[0],
]


def make_labelled_df(spark, rows):
    return make_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(spark, ROWS[:240] + EDGE_CASE_ROWS),
        max_fit_rows=150,
        landmarks=30,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    predictions = identify_language(
        make_labelled_df(spark, ROWS[240:]), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, lang) for doc_id, _, lang in ROWS[240:]],
    )
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def compute_kernel(left_rows, right_rows):
        def extract_ngrams(text):
            return {
                f" {text} "[start : start + size]
                for size in range(1, 5)
                for start in range(len(text) + 3 - size)
            }

        ngram_sets = [
            [extract_ngrams(text) for _, text, _ in rows]
            for rows in (left_rows, right_rows)
        ]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[1]]
                for a in ngram_sets[0]
            ]
        )

    train, test = ROWS[:18], ROWS[18:40]
    expected_scores = compute_kernel(test, train) @ np.linalg.solve(
        compute_kernel(train, train) + 0.5 * np.eye(18), np.tile(np.eye(3), (6, 1))
    )
    fitted_model = fit_language_model(
        make_labelled_df(spark, train), landmarks=18, ridge=0.5
    )
    scores = [
        row.score
        for row in sorted(
            identify_language(make_labelled_df(spark, test), fitted_model).collect()
        )
    ]
    assert scores == pytest.approx(expected_scores.max(axis=1).clip(0, 1), abs=0.01)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = "kalo " * 100_000 + generate_text(Random(0), 200, "cc")
    rows = [
        (1, None, "aa"),
        (2, "", "aa"),
        (2, "", "aa"),
        (None, "1, 2 ²!", None),
        (3, long_text, "aa"),
    ]
    predictions = identify_language(make_labelled_df(spark, rows), model).collect()
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0)] * 4 and predictions[
        4
    ].lang_pred == "cc"
    assert identify_language(make_labelled_df(spark, []), model).isEmpty()


def test_filter_rejects_unseen_script_but_untrained_model_keeps_all_prose(spark, model):
    rows = [
        ROWS[300],
        (1, "これはテストのための文です", "aa"),
        (2, "123", "aa"),
        (3, None, "aa"),
    ]
    assert_rows_equal(
        filter_by_language_score(make_labelled_df(spark, rows), model, 0.3),
        make_labelled_df(spark, rows[:1]),
    )
    untrained_model = fit_language_model(make_labelled_df(spark, []))
    assert_rows_equal(
        filter_by_language_score(make_labelled_df(spark, rows), untrained_model, 0.3),
        make_labelled_df(spark, rows[:2]),
    )
    assert_rows_equal(
        identify_language(make_labelled_df(spark, rows[:1]), untrained_model),
        [(300, "und", 0.0)],
    )
