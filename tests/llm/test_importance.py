"""Tests for importance resampling on synthetic clean and noisy documents."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from lapsewise.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    importance_resample,
    importance_weights,
)
from tests.comparing import assert_rows_equal
from tests.llm.made_up import make_documents_df, generate_text

RANDOM = Random(1)
CLEAN_DOCS = [(doc_id, generate_text(RANDOM, 80)) for doc_id in range(120)]
NOISY_DOCS = [
    (doc_id, generate_text(RANDOM, 80).replace(" ", "!!! "))
    for doc_id in range(120, 160)
]


def test_weights_match_likelihood_ratio_of_unhashed_ngrams(spark):
    raw_docs = [
        (0, "The cat, the HAT."),
        (1, "É é--cat"),
        (2, None),
        (3, " "),
        (4, "the cat " * 50_000),
    ]
    buckets = 200_003

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
        return [*tokens, *pairwise(tokens)]

    raw_counts = Counter(
        ngram for _, text in raw_docs for ngram in extract_ngrams(text)
    )
    target_counts = Counter(extract_ngrams(raw_docs[0][1]))

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + buckets * raw_prob)
            / (target_counts.total() + buckets)
            / raw_prob
        )

    ratios = fit_log_ratios(
        make_documents_df(spark, raw_docs[:1]),
        make_documents_df(spark, raw_docs),
        buckets=buckets,
    )
    expected = [
        (
            doc_id,
            len(extract_ngrams(text)),
            math.fsum(map(log_ratio, extract_ngrams(text))),
        )
        for doc_id, text in raw_docs
    ]
    assert_rows_equal(
        importance_weights(make_documents_df(spark, raw_docs), ratios), expected
    )


def test_resampling_selects_clean_documents_regardless_of_partitioning(spark):
    raw_df = make_documents_df(spark, CLEAN_DOCS + NOISY_DOCS)
    target_df = make_documents_df(spark, CLEAN_DOCS[:60])
    sample = importance_resample(raw_df, target_df, share=0.75).collect()
    assert {row.doc_id for row in sample if row.kept} == set(range(120))
    assert_rows_equal(
        importance_resample(raw_df.repartition(5), target_df, share=0.75), sample
    )


def test_small_sample_is_proportional_to_weights(spark):
    weights_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.log(1 + 2 * (F.col("id") % 2)).alias("log_weight"),
    )
    sample_size, high_weight_fraction = (
        gumbel_top_k(weights_df, 0.02)
        .where("kept")
        .agg(F.count("*"), F.avg(F.col("doc_id") % 2))
        .first()
    )
    assert (sample_size, high_weight_fraction) == (800, pytest.approx(0.75, abs=0.05))


def test_ties_and_duplicates_get_distinct_ranks_and_empty_target_gives_zero_log_weights(
    spark,
):
    rows = [(1, "same")] * 4 + [(None, "same"), (None, None)]
    sample = importance_resample(
        make_documents_df(spark, rows), make_documents_df(spark, []), share=0.5
    ).collect()
    assert sorted((row.rank, row.kept) for row in sample) == [
        (rank, rank <= 3) for rank in range(1, 7)
    ]
    assert [row.log_weight for row in sample] == pytest.approx([0] * 6)


def test_empty_corpus_returns_no_rows(spark):
    assert importance_resample(
        make_documents_df(spark, []),
        make_documents_df(spark, CLEAN_DOCS[:2]),
        share=0.5,
    ).isEmpty()
