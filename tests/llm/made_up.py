"""Small test corpora. All words, texts and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.sources.literals import create_small_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "sho"],
    "bb": ["ber", "ung", "sch", "eit", "zü", "ach", "ne"],
    "cc": ["ция", "ост", "пре", "ков", "ни", "да"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "key",
    "salt",
    "copies",
    "size",
    "rank",
    "score",
    "spans",
    "start",
    "length",
    "pool",
    "count",
    "kept",
    "content",
    "label",
    "draw",
    "smallest",
    "component_id",
    "fingerprint",
    "digest",
    "payload",
    "target",
    "odd.name",
]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(rng: Random, text: str, num_edits: int) -> str:
    """Create a near-duplicate of ``text`` by randomly replacing, deleting or inserting words."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and conflicting columns, in up to 3 partitions."""
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, f"doc_id long, text string{extra_schema}"
        ).coalesce(3)
    )


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}
