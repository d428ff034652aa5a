"""Column expressions that find, score and replace text spans without exploding rows.

Offsets are zero-based code point positions, and ends are exclusive. All operations take O(n log n) time in the text
length, even if the text consists entirely of spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers, doubling the offset at each step."""
    steps = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(numbers) - 1, F.lit(1)))).cast("int")
    )

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.least(F.pow(F.lit(2), step).cast("int"), F.size(acc))
        shifted = F.concat(
            F.array_repeat(F.lit(0), offset), F.slice(acc, 1, F.size(acc) - offset)
        )
        return F.zip_with(acc, shifted, lambda x, y: combine(x, y))

    return F.aggregate(steps, numbers, scan_step)


def find_all(text: Column, pattern: str) -> Column:
    """Find leftmost non-overlapping matches as structs of ``start``, ``end``, ``value``, ``before`` and ``after``.

    The ``before`` and ``after`` context is limited to ``CONTEXT_CHARS`` characters and stops at the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            bind_once(
                strides, lambda lengths: prefix_scan(lengths, lambda x, y: x + y)
            ),
            lambda end, i: F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, pattern, -1))
        return bind_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def strip_span_prefix(span: Column, pattern: str) -> Column:
    """Move the prefix matching ``pattern`` from a ``find_all`` span's value into its ``before`` context."""

    def strip_prefix(prefix: Column) -> Column:
        return F.struct(
            (span["start"] + F.length(prefix)).alias("start"),
            span["end"].alias("end"),
            F.substr(span["value"], F.length(prefix) + 1).alias("value"),
            F.right(F.concat(span["before"], prefix), F.lit(CONTEXT_CHARS)).alias(
                "before"
            ),
            span["after"].alias("after"),
        )

    return bind_once(
        F.regexp_extract(span["value"], f"^(?:{pattern})", 0), strip_prefix
    )


def prefix_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return bind_once(
        F.concat(F.array(F.lit(0)), spans["end"]),
        lambda ends: prefix_scan(ends, F.greatest),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start. Overlapping spans merge and use the first span's replacement."""

    # Slicing UTF-8 scans from the start of the text each time; fixed-width UTF-32 allows random access.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        return F.decode(
            F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def rewrite(utf32: Column, max_ends: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(
                    slice_text(utf32, max_ends[i], span["start"]), replacement(span)
                ),
            )

        tail = slice_text(
            utf32, F.element_at(max_ends, -1), F.shiftright(F.octet_length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, render_span), ""), tail)

    rewritten = bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            prefix_max_ends(spans), lambda ends: rewrite(utf32, ends)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
