"""Exact top-k inner product search using exhaustive term-at-a-time scoring.

A vector is a struct of distinct ``terms`` and their integer ``weights``. The corpus and the queries are
hash-partitioned into blocks of bounded size, and each pair of blocks is processed independently, so neither side has
to fit in memory. For each pair, an inverted index is built over the corpus block, each query term adds its weighted
postings to the query's dense score array, and a partial selection keeps the top ``k``. A final step merges each
query's results across blocks.

Rows with a null vector or id are dropped; duplicate ids are resolved by keeping the greatest vector. An empty vector
scores 0 against every vector. Ties are broken by the smaller id. Scores are clamped to the signed 64-bit range.
Other columns are ignored.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.spans import bind_once
from lapsewise.llm.vectors import is_finite, deduplicate_vectors
from lapsewise.sources.scratch import materialize

BLOCK_ROWS = 4096

# Small enough that a batch's scores stay in the CPU cache while all terms are accumulated.
_QUERY_BATCH_SIZE = 64
_LONG = np.iinfo(np.int64)

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantize(embedding: Column, scale: int) -> Column:
    """Return a sparse vector of ``floor(scale * x)`` keyed by index, or null if any component is null or non-finite."""
    entries = F.transform(
        embedding,
        lambda x, index: F.struct(
            index.cast("long").alias("term"),
            F.floor(x.cast("double") * scale).alias("weight"),
        ),
    )
    nonzero = F.filter(entries, lambda entry: entry["weight"] != 0)
    vector = bind_once(
        nonzero,
        lambda items: F.struct(
            items["term"].alias("terms"), items["weight"].alias("weights")
        ),
    )
    return F.when(is_finite(embedding), vector)


def top_k_search(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    skip_own_id: bool = False,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top matches per query, with ``query_id``, 1-based ``rank``, the matched id and ``score``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = (
        materialize(deduplicate_vectors(df, id_col, F.col(vector_col)).dropna())
        for df in (queries_df, corpus_df)
    )
    num_query_blocks, num_corpus_blocks = (
        df.count() // block_rows + 1 for df in (queries, corpus)
    )
    queries = _replicate_across_blocks(
        queries, "query_block", num_query_blocks, "row_block", num_corpus_blocks
    ).groupBy("query_block", "row_block")
    corpus = _replicate_across_blocks(
        corpus, "row_block", num_corpus_blocks, "query_block", num_query_blocks
    ).groupBy("query_block", "row_block")
    candidates_df = queries.cogroup(corpus).applyInArrow(
        lambda left, right: _search_block(left, right, k, skip_own_id),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_col), "score"
    ).where(F.col("rank") <= k)


def _replicate_across_blocks(
    vectors_df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector into a block and replicate it once per block on the other side of the cogroup."""
    block = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int").alias(block_col)
    other_block = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
        other_block_col
    )
    return vectors_df.select(block, other_block, "id", "vector.*")


def _search_block(
    queries: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(corpus):
        corpus = corpus.sort_by("id")
        ids = corpus["id"].to_numpy()
        dtype = _select_score_dtype(queries, corpus)
        postings = _build_inverted_index(corpus, dtype)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(offset, _QUERY_BATCH_SIZE)
            batch_scores = _accumulate_scores(
                _build_inverted_index(batch, dtype),
                postings,
                np.zeros((len(batch), len(corpus)), dtype),
            )
            for query_id, scores in zip(
                batch["id"].to_pylist(), batch_scores, strict=True
            ):
                top_indices = _top_k_indices(scores, k + skip_own_id)
                top_indices = (
                    top_indices[ids[top_indices] != query_id]
                    if skip_own_id
                    else top_indices
                )[:k]
                results.append(
                    np.stack(
                        [
                            np.full(len(top_indices), query_id),
                            ids[top_indices],
                            scores[top_indices],
                        ]
                    )
                )
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])


def _select_score_dtype(queries: pa.Table, corpus: pa.Table) -> type:
    """Return the narrowest dtype in which no score can overflow."""
    score_bound = pc.max(pc.list_value_length(queries["terms"])).as_py() or 1
    for table in (queries, corpus):
        weights = pc.list_flatten(table["weights"]).to_numpy()
        score_bound *= max(int(weights.max(initial=1)), -int(weights.min(initial=0)))
    return (
        np.int32
        if score_bound < 2**31
        else np.int64 if score_bound <= _LONG.max else object
    )


def _build_inverted_index(vectors: pa.Table, dtype: type) -> Postings:
    """Map each term to its row indices and weights. Terms in more than half of the rows are stored as dense arrays."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    row_indices = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    row_indices = row_indices[order]
    weights = weights[order].astype(dtype)
    postings: Postings = {}
    for term, (start, stop) in zip(
        unique_terms.tolist(), pairwise([*starts.tolist(), len(order)]), strict=True
    ):
        if 2 * (stop - start) > len(vectors):
            dense_weights = np.zeros(len(vectors), dtype)
            dense_weights[row_indices[start:stop]] = weights[start:stop]
            postings[term] = slice(None), dense_weights
        else:
            postings[term] = row_indices[start:stop], weights[start:stop]
    return postings


def _accumulate_scores(
    query_postings: Postings, corpus_postings: Postings, scores: np.ndarray
) -> np.ndarray:
    """For each shared term, scatter-add the outer product of its query and corpus weights into ``scores``."""
    for term in query_postings.keys() & corpus_postings.keys():
        (query_indices, query_weights), (corpus_indices, corpus_weights) = (
            query_postings[term],
            corpus_postings[term],
        )
        both_sparse = isinstance(query_indices, np.ndarray) and isinstance(
            corpus_indices, np.ndarray
        )
        scores[
            (
                np.ix_(query_indices, corpus_indices)
                if both_sparse
                else (query_indices, corpus_indices)
            )
        ] += (query_weights[:, None] * corpus_weights)
    return (
        scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if scores.dtype == object
        else scores
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first with ties broken by index, without a full sort."""
    kth = max(len(scores) - k, 0)
    threshold = np.partition(scores, kth)[kth]
    top_indices = np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
    return top_indices[np.argsort(~scores[top_indices], kind="stable")]
