"""Queries that run each operator on a full table with production settings. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.cosine import cosine_join
from lapsewise.llm.encoding import Encoder
from lapsewise.llm.html_examples import starter_extractor
from lapsewise.llm.html_text import extract_text
from lapsewise.llm.importance import importance_resample
from lapsewise.llm.jaccard import jaccard_components
from lapsewise.llm.language import LanguageModel, fit_language_model, identify_language
from lapsewise.llm.mixing import plan_mix, repeating_weights
from lapsewise.llm.packing import tokenize_and_split, pack_pieces
from lapsewise.llm.pii import find_pii
from lapsewise.llm.pii_examples import starter_pii_model
from lapsewise.llm.search import quantize, top_k_search
from lapsewise.llm.warc import read_archives, resolve_revisits, write_archives
from lapsewise.operators.joins import join_lookup
from lapsewise.sources.files import join_path
from lapsewise.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether importance resampling selected it.

    The target distribution is the documents labelled high-quality and not toxic. The sampling fraction is the share
    of labelled documents that are high-quality, or 1 if none are labelled.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    target_ids_df = labels.where(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return importance_resample(
        docs,
        join_lookup(docs.select("doc_id", "text"), target_ids_df, "doc_id", "semi"),
        fraction,
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity of at least 0.9, and flag one to keep in each."""
    return cosine_join(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with source weights cycling through 5, 2, 1, a budget of 150% of all words and a 2-epoch cap."""
    return plan_mix(docs, repeating_weights([5, 2, 1]), total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``training_mix`` takes from each document."""
    plan_df = training_mix(read_table(spark, data_dir, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted_df = extract_text(
        read_table(spark, data_dir, "pages"), starter_extractor(spark)
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks, each with a CRC32 checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_and_split(
        docs, Encoder(path, word_by_word=True), END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document chunk when packed into 4,096-token sequences."""
    packed_df = pack_pieces(
        token_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files in the shared scratch directory and read the records back."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records_df = resolve_revisits(read_archives(archives, payloads=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    spans_df = find_pii(
        read_table(spark, data_dir, "documents"), starter_pii_model(spark)
    )
    counts = map(count_base_spans, ["email", "ip", "card", "phone"])
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, serialize_spans(F.col("spans")).alias("spans")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top five other embeddings by quantized inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(
        vectors_df.where(F.col("vec_id") % 50 == 0), vectors_df, k=5, skip_own_id=True
    )


def is_holdout() -> Column:
    """Check whether a document is in the one-third holdout split for language identification."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on the labelled documents outside the holdout split."""
    return fit_language_model(docs.where(~is_holdout()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and flag those in the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(docs, fit_corpus_language_model(docs))
    return predictions_df.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )
