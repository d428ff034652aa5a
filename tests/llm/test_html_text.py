"""Tests for main-text extraction on handwritten pages and on synthetic pages unseen during training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewise.llm.dom import MAIN_TEXT_ATTR, MARKED, TEXT, DomForest
from lapsewise.llm.html_examples import generate_synthetic_pages, starter_extractor
from lapsewise.llm.html_text import decode, extract_text
from lapsewise.sources.literals import create_small_dataframe
from tests.llm.made_up import add_conflicting_columns

# The article, comments and surrounding boilerplate are synthetic test data.
TITLE = "River levels fall"
FIRST_PARAGRAPH = (
    "The river fell by two metres overnight, and the lower town was dry again by noon. "
    * 3
    + "Shops reopened."
)
SECOND_PARAGRAPH = (
    "Engineers will inspect the old bridge next week, before buses may cross it again."
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
NAV_LINKS = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'
COMMENT = (
    "I have lived by this river for forty years and nobody has ever asked me about that bridge. "
    * 5
)

PAGES = {
    "semantic": (
        f"<header><h1>The Herald</h1><nav>{NAV_LINKS}</nav></header><main><article>{BODY}</article>"
        f'<section id="comments"><h2>Comments</h2><article><p>{COMMENT}</p></article></section></main>'
        f"<aside><p>{SECOND_PARAGRAPH} Read more.</p></aside><footer>&copy; The Herald</footer>",
        ARTICLE,
    ),
    "named divisions": (
        f'<body class="has-sidebar"><div class="cookie-notice">We use cookies.</div><div id="header">{NAV_LINKS}'
        f'</div><div class="post">{BODY}<div class="shareButtons">Share this</div></div><div class="comments">'
        f'<div class="comment-text"><p>{COMMENT}</p></div></div><div id="footer">All rights reserved.</div></body>',
        ARTICLE,
    ),
    "nameless divisions": (
        f"<div>{NAV_LINKS}</div><div>{BODY}</div><div>{NAV_LINKS}</div><div>Printed daily</div>",
        ARTICLE,
    ),
    "boilerplate inside the article": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="ad">{COMMENT}</div><p>{SECOND_PARAGRAPH}<button>Like</button></p>'
        '<form><label>Your address</label><input name="a"></form><p hidden>Unseen</p></article>',
        ARTICLE,
    ),
    "a form around the page": (
        f"<form><nav>{NAV_LINKS}</nav><article>{BODY}</article></form>",
        ARTICLE,
    ),
    "broken markup": (
        '<title>T</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->'
        f'<ARTICLE><h1 title="a>b">{TITLE}</h1></div><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}',
        ARTICLE,
    ),
    "references and white space": (
        "<article><h1> A &amp; B </h1><p>1 < 2,\n\t&lt;p&gt;<i>in</i>line<br>&#x1F600; &amp;amp;<p>No.</article>",
        "A & B\n\n1 < 2, <p>inline \U0001f600 &amp;\n\nNo.",
    ),
    "lists and tables": (
        f"<article>{BODY}<h2>Levels</h2><ul><li>Monday<li>Friday</ul><table><tr><td>4 m<td>2 m</table></article>",
        f"{ARTICLE}\n\nLevels\n\nMonday\n\nFriday\n\n4 m\n\n2 m",
    ),
    "a tiny article": (
        f"<nav>{NAV_LINKS}</nav><article><h1>A.</h1><p>To.</article><footer>{FIRST_PARAGRAPH}</footer>",
        "A.\n\nTo.",
    ),
    "a bare paragraph": (f"<p>{FIRST_PARAGRAPH}</p>", FIRST_PARAGRAPH),
    "plain text": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "very long": (
        f"<nav>{NAV_LINKS}</nav><article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}</article>",
        "\n\n".join([SECOND_PARAGRAPH] * 20_000),
    ),
    "very deep": (f"{'<div>' * 5000}<article>{BODY}</article>", ARTICLE),
    "nothing but boilerplate": (
        f"<nav>{NAV_LINKS}</nav><footer>All rights reserved.</footer>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def model(spark):
    return starter_extractor(spark)


@pytest.fixture(scope="module")
def extracted(spark, model):
    pages_df = create_small_dataframe(
        spark,
        [(name, html) for name, (html, _) in PAGES.items()],
        "name string, html string",
    )
    return dict(extract_text(pages_df, model).select("name", "text").collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name].split("\n\n") == PAGES[name][1].split("\n\n")


def test_block_classification_accuracy_on_unseen_layouts(spark, model):
    labelled_df = generate_synthetic_pages(spark, 200, seed=1).select(
        F.col("html").alias("marked"),
        F.replace("html", F.lit(MAIN_TEXT_ATTR)).alias("html"),
    )
    is_correct = []
    for row in extract_text(labelled_df, model).collect():
        forest, extracted_blocks = DomForest([row.marked]), set(row.text.split("\n\n"))
        is_main = forest.has(MARKED)[forest.parents]
        is_correct += [
            (forest.texts[node] in extracted_blocks) == is_main[node]
            for node in np.flatnonzero(forest.has(TEXT))
        ]
    assert np.mean(is_correct) > 0.96


def test_decode_drops_descendants_of_discarded_nodes():
    forest = DomForest(["<div><p>a</p></div><div><p>b</p></div>"])
    assert decode(forest, np.array([1, -9, 2, 3, -1, 2, 3.0])).tolist() == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_replaces_oversized_character_reference():
    assert (
        DomForest([f"a &#{'9' * 5000}; b"]).texts[-1] == "a \N{REPLACEMENT CHARACTER} b"
    )


def test_preserves_input_rows_and_columns(spark, model):
    pages_df = add_conflicting_columns(
        create_small_dataframe(
            spark,
            [(None, PAGES["semantic"][0], "old")] * 2,
            "url string, html string, text string",
        )
    )
    assert (
        extract_text(pages_df, model).collect()
        == pages_df.withColumn("text", F.lit(ARTICLE)).collect()
    )
    assert extract_text(pages_df.limit(0), model).isEmpty()
