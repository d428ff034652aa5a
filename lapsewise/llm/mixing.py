"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. These values are summed cumulatively from one
random offset per source, and a document is emitted once for each integer that its interval crosses. Its copy count is
therefore the expected value rounded up or down. Documents are sorted by size, which stratifies the sample: a source
misses its target by less than the size of its largest document.

Sizes are word counts, split on ASCII whitespace; a null text has size 0. A null source is a separate source that
sorts last. Rows with the same source and id, including a null id, count as one document: their sizes are summed and
they get the same number of copies. Neither the sources nor the rows of a source are ever collected on a single node.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_index
from lapsewise.operators.joins import join_lookup, join_salted
from lapsewise.operators.numbering import number_rows
from lapsewise.sources.scratch import materialize

# Maps a source's name and its 0-based index among all sources, in code point order, to its weight.
SourceWeight = Callable[[Column, Column], Column]

_WORD = r"[^\x20\x09-\x0D]+"
# Offsets are multiples of a power of two, so adding one to any realistic prefix sum is exact in double precision.
_OFFSET_STEPS = 2**16


def repeating_weights(weights: Sequence[float]) -> SourceWeight:
    """Return a weight function that assigns ``weights`` to the sources round-robin."""
    return lambda _, index: F.get(
        F.lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeight,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each document's id, source, ``size``, ``source_size``, source ``target``, ``copies`` and words ``taken``.

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. Sources with
    no words or without a positive weight are not sampled.
    """
    word_count = F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0))
    sizes = docs.select(
        _source_key(source_col).alias("source"),
        F.col(id_col).alias("id"),
        word_count.alias("size"),
    )
    sizes = materialize(sizes.groupBy("source", "id").agg(F.sum("size").alias("size")))
    numbered = number_rows(sizes, ["source", "size", "id"], "position")

    totals = numbered.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("first")
    )
    source_name = F.when(
        F.col("source").startswith("+"), F.substr(F.col("source"), F.lit(2))
    )
    sources = number_rows(totals, ["source"], "place").withColumn("name", source_name)
    sources = sources.withColumn(
        "weight",
        F.greatest(weight_fn(F.col("name"), F.col("place")).cast("double"), F.lit(0.0)),
    )
    targets = _allocate_targets(materialize(sources), total_share, max_epochs)

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = random_index("source", _OFFSET_STEPS, seed, "mix") / _OFFSET_STEPS
    doc_index = F.col("position") - F.col("first")
    raw_copies = F.floor(offset + (doc_index + 1) * expected_copies) - F.floor(
        offset + doc_index * expected_copies
    )
    copies = F.least(raw_copies, F.lit(math.ceil(max_epochs)))
    plan = join_lookup(numbered, targets, "source").withColumn("copies", copies)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    key_cols = F.col("id").alias(id_col), F.col("name").alias(source_col)
    return plan.select(
        *key_cols, "size", "source_size", "target", "copies", sampled_words
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, according to its ``copies`` in the plan."""
    join_key = F.struct(
        _source_key(source_col).alias("source"), F.col(id_col).alias("id")
    ).alias("key")
    copy_counts = plan.where(F.col("copies") > 0).select(join_key, "copies")
    joined = join_salted(
        docs.select(join_key, F.struct("*").alias("row")), copy_counts, "key"
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_key(source_col: str) -> Column:
    """Return a non-null source key that sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("-")
    )


def _allocate_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (F.col("weight") * level < cap) & (F.col("weight") > 0)
        total_words, capped_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped & (F.col("weight") > 0), cap).otherwise(0)),
            F.sum(F.when(is_uncapped, F.col("weight"))),
            F.count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max(level, (total_share * total_words - capped_words) / uncapped_weight)
        prev_n_uncapped = n_uncapped
