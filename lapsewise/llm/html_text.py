"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

A node's features cover its subtree's text and link density, the tags and attribute keywords of the node and its
ancestors, its depth, and how it compares with its siblings. The model predicts the log odds that the node contains main
text. Independent predictions can be inconsistent, for example keeping a paragraph inside a discarded comment thread,
so they are decoded jointly: the result is the most probable set of nodes that includes each selected node's parent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction
from lapsewise.llm.dom import (
    ARTICLE,
    CHROME,
    CHROME_NAME,
    CONTENT_NAME,
    FORM,
    HEADER,
    HEADING,
    LIST,
    MARKED,
    PARAGRAPH,
    TABLE,
    TEXT,
    TITLE,
    DomForest,
)
from lapsewise.llm.tokens import iter_strings, slice_text_batches
from lapsewise.llm.trees import BoostedTrees, fit_trees

MAX_FIT_PAGES = 5_000


def fit_extractor(
    labelled_pages: DataFrame,
    html_col: str = "html",
    max_fit_pages: int = MAX_FIT_PAGES,
    seed: int = 0,
) -> BoostedTrees:
    """Train on at most roughly ``max_fit_pages`` pages whose main-text elements have ``dom.MAIN_TEXT_ATTR``."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "html"):
            forest = _parse(batch["html"])
            has_text = forest.below(forest.chars) > 0
            is_main = (
                forest.below(forest.has(TEXT) & forest.has(MARKED)[forest.parents]) > 0
            )
            yield pa.record_batch(
                {
                    "features": list(node_features(forest).T[has_text]),
                    "label": is_main[has_text] * 1.0,
                }
            )

    pages = labelled_pages.select(F.col(html_col).alias("html"))
    sample = pages.where(
        random_fraction("html", seed, "extractor")
        < max_fit_pages / max(pages.count(), 1)
    )
    return fit_trees(
        sample.mapInArrow(label_nodes, "features array<float>, label double"),
        rounds=16,
        depth=5,
        rate=0.5,
        seed=seed,
    )


def extract_text(
    pages: DataFrame,
    model: BoostedTrees,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_col``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. Null or empty HTML and pages without main text yield an empty string. Pages are never truncated.
    """

    @F.arrow_udf("string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        texts = []
        for batch in slice_text_batches(
            iter([pa.record_batch({"html": html})]), "html"
        ):
            forest = _parse(batch["html"])
            blocks = np.flatnonzero(
                decode(forest, model.log_odds(node_features(forest))) & forest.has(TEXT)
            )
            bounds = [*blocks.searchsorted(forest.roots).tolist(), len(blocks)]
            block_texts = [forest.texts[block] for block in blocks.tolist()]
            texts += [
                "\n\n".join(block_texts[start:stop]) for start, stop in pairwise(bounds)
            ]
        return pa.array(texts, pa.string())

    return pages.withColumn(text_col, extract_main_text(html_col))


def node_features(forest: DomForest) -> np.ndarray:
    """Build a matrix with one row per feature and one column per node. Text nodes inherit their parent's tag."""
    n_nodes = len(forest.parents)
    is_text = forest.has(TEXT)
    nodes = np.arange(n_nodes)
    parent = np.where(forest.parents < 0, nodes, forest.parents)
    root = forest.roots[np.cumsum(forest.parents < 0) - 1]
    element = np.where(is_text, parent, nodes)

    chars, link_chars, n_blocks = (
        forest.below(values) for values in (forest.chars, forest.link_chars, is_text)
    )
    link_density = link_chars / np.maximum(chars, 1)
    prose_chars = chars - link_chars
    contains_title, contains_article = (
        forest.below(forest.has(flags)) > 0 for flags in (TITLE, ARTICLE)
    )
    in_article, in_content = (
        forest.above(forest.has(flags)) > 0
        for flags in (ARTICLE, ARTICLE | CONTENT_NAME)
    )

    # A form or an element containing the title is a layout wrapper if it holds much of the page's text, even when its
    # name suggests chrome (boilerplate). The body_* values below exclude chrome.
    is_wrapper = (
        (contains_title | forest.has(FORM))
        & (3 * prose_chars > prose_chars[root])
        & (n_blocks > 1)
    )
    is_chrome = (
        forest.has(CHROME)
        | (forest.has(CHROME_NAME | FORM) | (forest.has(HEADER) & ~in_content))
        & ~is_wrapper
    )
    in_chrome = forest.above(is_chrome) > 0
    body_prose_chars = forest.below((forest.chars - forest.link_chars) * ~in_chrome)
    body_prose_ratio = body_prose_chars / np.maximum(body_prose_chars[root], 1)
    body_titles, body_articles, body_content = (
        forest.below(forest.has(flags) & ~in_chrome & (chars > 0))
        for flags in (TITLE, ARTICLE, ARTICLE | CONTENT_NAME)
    )
    cumulative_titles = np.cumsum(forest.has(TITLE) & ~in_chrome)
    # The innermost element that contains both a title and other text is usually the article.
    is_titled = (body_titles > 0) & (forest.below(is_text & ~in_chrome) > body_titles)
    in_titled = forest.above(is_titled & (forest.below(is_titled) == 1)) > 0

    is_child = (chars > 0) & (forest.parents >= 0)
    n_children = np.maximum(np.bincount(parent, is_child, n_nodes), 1)
    container = parent[element]
    features = [
        is_text,
        *(
            forest.has(flags)[element]
            for flags in (
                TITLE,
                HEADING,
                PARAGRAPH,
                LIST,
                TABLE,
                CONTENT_NAME,
                CHROME_NAME,
            )
        ),
        *(
            forest.above(forest.has(flags))
            for flags in (CHROME, CHROME_NAME, HEADER, FORM, ARTICLE)
        ),
        in_chrome,
        in_content,
        in_titled,
        contains_title,
        contains_article,
        (body_articles[root] > 0) & (body_articles == 0) & ~in_article,
        (body_content[root] > 0) & (body_content == 0) & ~in_content,
        (body_titles[root] > 0) & (body_titles == 0) & ~in_titled,
        np.where(
            body_titles[root] > 0, cumulative_titles > cumulative_titles[root], -1
        ),
        forest.above(np.ones(n_nodes)),
        chars,
        n_blocks,
        link_density,
        chars / np.maximum(forest.below(forest.inline_tags), 1),
        body_prose_ratio,
        n_children[container],
        chars[container] / n_children[container],
        chars / np.maximum(chars[container], 1),
        np.bincount(parent, is_child & forest.has(PARAGRAPH), n_nodes)[container]
        / n_children[container],
        link_density[container],
        body_prose_ratio[container],
        body_prose_ratio[parent[container]],
    ]
    return np.array(features, np.float32)


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the mask of nodes to keep that maximizes total log odds while including every kept node's parent.

    A node's gain is its own log odds plus the positive gains of its children. It is kept if its gain and those of all
    its ancestors are positive. Nodes without text contribute nothing.
    """
    gains = np.where(forest.below(forest.chars) > 0, log_odds, 0).tolist()
    parents = forest.parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] >= 0:
            gains[parents[node]] += gains[node]
    return forest.above(np.array(gains) <= 0) == 0


def _parse(html: pa.Array) -> DomForest:
    return DomForest(
        page.removeprefix("\N{BYTE ORDER MARK}") for page in iter_strings(html)
    )
