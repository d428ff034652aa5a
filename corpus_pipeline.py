"""Convert raw documents into packed training sequences in five stages, each materialized as a Parquet table.

Every stage takes ``(spark, docs, sf_dir)`` and processes all input rows. All but the last preserve the input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.jaccard import drop_near_duplicates
from lapsewise.llm.language import filter_by_language_score
from lapsewise.llm.mixing import apply_mix
from lapsewise.llm.packing import pack_pieces
from lapsewise.llm.pii import redact_pii
from lapsewise.llm.pii_examples import starter_pii_model
from lapsewise.llm.queries import (
    fit_corpus_language_model,
    read_table,
    token_pieces,
    training_mix,
)
from lapsewise.session import build_session
from lapsewise.sources.scratch import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.3


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages, including those whose text is null or has no letters.

    Documents with a null ``lang`` can still pass. If every ``lang`` is null, all documents with a letter are kept.
    """
    return filter_by_language_score(
        docs, fit_corpus_language_model(docs), MIN_LANGUAGE_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    A text with no words forms its own cluster. Rows with a null id are dropped, and only one row is kept per id.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = redact_pii(docs, starter_pii_model(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document up to twice with its original id.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return apply_mix(docs, training_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` and position in a sequence.
    Duplicate rows are each packed, and null text yields only the end-of-document token.
    """
    return pack_pieces(token_pieces(docs))


STAGES = [
    ("language_id", filter_language),
    ("near_duplicates", deduplicate),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("corpus", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
