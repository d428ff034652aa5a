"""Quality-based data selection with importance resampling (DSIR; Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed word unigrams and bigrams: one on a trusted target corpus and one on
the raw corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log
weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.

Texts are lowercased, and runs of ASCII punctuation are separate tokens. Texts are never truncated, and only bucket
counts and one score per document are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction
from lapsewise.llm.tokens import (
    around_punctuation,
    ngram_hashes,
    split_tokens,
    slice_text_batches,
)
from lapsewise.operators.numbering import number_rows
from lapsewise.parallel import run_concurrently
from lapsewise.sources.scratch import materialize

BUCKETS = 10_000


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, text_col: str = "text", buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of target to raw corpus probability for each hash bucket.

    The target model is smoothed towards the raw model with one pseudocount per bucket, so an empty target gives zeros.
    """
    target_counts, raw_counts = run_concurrently(
        raw.sparkSession,
        lambda: count_buckets(target, text_col, buckets),
        lambda: count_buckets(raw, text_col, buckets),
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def count_buckets(
    docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS
) -> np.ndarray:
    """Count the corpus's unigrams and bigrams per hash bucket. Null texts contribute nothing."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], buckets)[1], minlength=buckets
            )
        yield pa.record_batch({"bucket": np.arange(buckets), "grams": counts})

    partial_counts = docs.select(F.col(text_col).alias("text")).mapInArrow(
        count_partition, "bucket long, grams long"
    )
    totals = np.zeros(buckets, np.int64)
    for bucket, ngram_count in partial_counts.groupBy("bucket").sum("grams").collect():
        totals[bucket] = ngram_count
    return totals


def importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_grams`` and ``log_weight`` (both 0 if it has no words). Other columns are ignored."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row_indices, bucket_ids = _hash_ngrams(batch["text"], len(log_ratios))
            log_weights = np.bincount(
                row_indices, log_ratios[bucket_ids], len(batch)
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_grams": np.bincount(row_indices, None, len(batch)),
                    "log_weight": log_weights,
                }
            )

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    return texts.mapInArrow(
        compute_weights, "id long, n_grams long, log_weight double"
    ).withColumnRenamed("id", id_col)


def gumbel_top_k(
    weights: DataFrame, share: float, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add the perturbed ``key``, its 1-based ``rank``, and ``kept``, true for exactly ``round(share * rows)`` rows.

    The noise is a hash of the seed and the id, so it is deterministic. Duplicate rows get consecutive ranks.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    uniform = F.greatest(random_fraction(id_col, seed, "importance"), F.lit(2.0**-54))
    sort_cols = {
        "key": F.col("log_weight") - F.log(-F.log(uniform)),
        "arrival": F.monotonically_increasing_id(),
    }
    keyed = materialize(weights.withColumns(sort_cols))
    ranked = number_rows(keyed, [F.desc("key"), id_col, "arrival"], "rank", start=1)
    return ranked.drop("arrival").withColumn(
        "kept", F.col("rank") <= round(share * keyed.count())
    )


def importance_resample(
    raw: DataFrame,
    target: DataFrame,
    share: float,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per raw document, with ``kept`` flagging a fraction ``share`` sampled to resemble the target."""
    weights = importance_weights(
        raw, fit_log_ratios(target, raw, text_col), id_col, text_col
    )
    return gumbel_top_k(weights, share, seed, id_col)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens = split_tokens(texts, around_punctuation)
    lowercase_vocab = (
        b" ".join(tokens.vocabulary).decode(errors="replace").lower().encode().split()
    )
    token_hashes = tokens._replace(vocabulary=lowercase_vocab).hashes()
    row_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
    is_same_row = row_indices[1:] == row_indices[:-1]
    hashes = np.concatenate([token_hashes, ngram_hashes(token_hashes, 2)[is_same_row]])
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), (
        hashes % np.uint64(buckets)
    ).view(np.int64)
