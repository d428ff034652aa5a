"""Synthetic pages with labelled main text, for training an extractor when no labelled data is available.

Each page is an article surrounded by menus, notices, adverts, forms, sidebars and comments. It uses one of three markup
styles: semantic tags, ``div`` elements with descriptive class names, or opaque class names.
"""

from __future__ import annotations

from functools import lru_cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.dom import BOILERPLATE_NAMES, CONTENT_NAMES, MAIN_TEXT_ATTR
from lapsewise.llm.html_text import fit_extractor
from lapsewise.llm.trees import BoostedTrees

NUM_EXAMPLES = 800

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


@lru_cache(maxsize=1)
def starter_extractor(spark: SparkSession) -> BoostedTrees:
    """Fit an extractor on ``generate_synthetic_pages``. It is corpus-independent, so it is cached per session."""
    return fit_extractor(generate_synthetic_pages(spark))


def generate_synthetic_pages(
    spark: SparkSession, count: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled pages in an ``html`` column, as training data for ``fit_extractor``."""

    @F.arrow_udf("string")
    def generate_html(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                _PageGenerator(f"{seed}:{page_id}").page()
                for page_id in page_ids.to_pylist()
            ],
            pa.string(),
        )

    return spark.range(count, numPartitions=4).select(generate_html("id").alias("html"))


class _PageGenerator:
    """Randomly generates the sections of one page."""

    def __init__(self, seed: str) -> None:
        self._random = Random(seed)
        self._style = self._random.choices(["semantic", "named", "opaque"], [9, 7, 4])[
            0
        ]

    def page(self) -> str:
        body = self._article() + self._some(
            "comments", "sidebar", "advert", "form", chance=0.25
        )
        if self._chance(0.4):
            body = self._content("main", body)
        body = (
            self._some("sidebar", chance=0.2)
            + body
            + self._some("sidebar", "comments", chance=0.25)
        )
        if self._chance(0.3):
            body = f'<div class="{self._random.choice(["row", "container", "with-sidebar"])}">{body}</div>'
        chance = self._random.choice([0, 0.5, 0.5, 0.7, 0.7])
        body = self._some("notice", "header", "menu", "advert", chance=chance) + body
        body += self._some("form", "notice", chance=chance / 3) + self._some(
            "footer", chance=1.4 * chance
        )
        wrapper = self._random.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [12, 7, 1]
        )[0]
        return self._random.choices(["<html><body>{}</body></html>", "{}"], [9, 1])[
            0
        ].format(wrapper.format(body))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(
            "x" * length for length in self._random.choices(range(1, 10), k=count)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 7))]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        )

    def _content(self, tag: str, inner: str) -> str:
        if self._style == "semantic":
            return f"<{tag}>{inner}</{tag}>"
        return f'<div class="{self._random.choice(CONTENT_NAMES) if self._style == "named" else "c1"}">{inner}</div>'

    def _article(self) -> str:
        if self._style != "opaque" and self._chance(0.06):
            return ""
        max_words = self._random.choice([1, 8, 60, 150, 150, 600])
        blocks = [
            self._block(max_words)
            for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 14]))
        ]
        if self._style != "opaque" and self._chance(0.4):
            boilerplate = self._chrome(
                self._random.choice(
                    [kind for kind in BOILERPLATE_NAMES if kind != "header"]
                )
            )
            blocks.insert(self._random.randint(0, len(blocks)), boilerplate)
        title = (
            f"<h1 {MAIN_TEXT_ATTR}>{self._words(1, min(max_words, 14))}</h1>"
            if self._chance(0.8)
            else ""
        )
        if self._style == "semantic" and self._chance(0.2):
            title = f"<header>{title}</header>"
        wrapper = self._random.choices(
            ["{}", "<div>{}</div>", "<section>{}</section>"], [7, 2, 1]
        )[0]
        inner = title + wrapper.format("".join(blocks))
        return inner if self._chance(0.12) else self._content("article", inner)

    def _block(self, max_words: int) -> str:
        tag = self._random.choices(
            ["p", "div", "h2", "blockquote", "pre", "li", "td"], [28, 2, 3, 1, 1, 2, 1]
        )[0]
        if tag in ("li", "td"):
            items = "".join(
                f"<{tag} {MAIN_TEXT_ATTR}>{self._words(1, 20)}</{tag}>"
                for _ in range(self._random.randint(2, 5))
            )
            return (
                f"<ul>{items}</ul>"
                if tag == "li"
                else f"<table><tr>{items}</tr><tr>{items}</tr></table>"
            )
        text = (
            self._words(1, 8)
            if tag == "h2" or self._chance(0.15)
            else self._words(max_words // 8 + 1, max_words)
        )
        if self._chance(0.3):
            text += f" {self._link(5)} <b>{self._words(1, 9)}</b>"
        return f"<{tag} {MAIN_TEXT_ATTR}>{text}</{tag}>"

    def _some(self, *kinds: str, chance: float) -> str:
        return "".join(self._chrome(kind) for kind in kinds if self._chance(chance))

    def _chrome(self, kind: str) -> str:
        inner = self._chrome_content(kind)
        if (
            kind in _SEMANTIC_TAGS
            and (self._style == "semantic" or kind == "form")
            and self._chance(0.85)
        ):
            return f"<{_SEMANTIC_TAGS[kind]}>{inner}</{_SEMANTIC_TAGS[kind]}>"
        class_names = [*BOILERPLATE_NAMES[kind], *["header"] * 3 * (kind == "header")]
        return f'<div class="{"c2" if self._style == "opaque" else self._random.choice(class_names)}">{inner}</div>'

    def _chrome_content(self, kind: str) -> str:
        prose = self._random.choice(["{}", "<p>{}</p>"]).format(self._words(2, 70))
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""
        if kind == "menu":
            return self._links(2)
        if kind == "header":
            template = self._random.choice(["<h1>{}</h1>", "<div>{}</div>"])
            site_title = template.format(
                self._link(3) if self._chance(0.5) else self._words(1, 4)
            )
            return site_title + self._links(2) * self._chance(0.7)
        if kind == "sidebar":
            return heading + (self._links(9) if self._chance(0.7) else prose)
        if kind == "form":
            return f"{heading}<label>{self._words(1, 12)}</label><input>"
        if kind == "comments":
            tag = (
                "article" if self._style == "semantic" and self._chance(0.4) else "div"
            )
            byline = (
                f"<div>{self._link(2)} {self._words(1, 3)}</div>"
                if self._chance(0.7)
                else ""
            )
            count = self._random.randint(1, 6)
            return heading + "".join(
                f"<{tag}>{byline}<p>{self._words(3, 120)}</p></{tag}>"
                for _ in range(count)
            )
        return prose + self._random.choice(
            ["", "", self._link(3), self._links(2) if kind == "footer" else ""]
        )
