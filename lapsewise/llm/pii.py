"""Detect and redact PII using regex candidate generators and gradient-boosted trees.

*Base* patterns with validators detect email addresses, IP addresses, card numbers and international phone numbers;
these matches are always reported. High-recall generators produce many more candidate spans, which may overlap: numbers
with any digit grouping, obfuscated email addresses, IPv6 addresses, long random tokens and any value following a
keyword such as "password". Boosted trees score each candidate on its format and context. The scores are calibrated
into probabilities, and each PII kind has its own threshold.

Detection uses only row-level Spark SQL expressions, so no Python runs on the executors and no text is shuffled.
Null or empty text has no spans. Rows are processed independently, so duplicate rows produce duplicate results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_fraction
from lapsewise.llm.calibration import calibrate
from lapsewise.llm.spans import (
    strip_span_prefix,
    find_all,
    bind_once,
    prefix_max_ends,
    replace_spans,
)
from lapsewise.llm.trees import BoostedTrees, fit_trees
from lapsewise.sources.scratch import materialize

KINDS = ["email", "ip", "card", "phone", "ssn", "iban", "secret"]
MAX_FIT_ROWS = 200_000

# Context keywords (cues) that indicate PII, and those that indicate non-PII numbers and codes.
PERSONAL_CUES = {
    "email": ["email", "e-mail", "mail", "contact", "write", "correo", "courriel"],
    "ip": ["ip", "host", "client", "address"],
    "card": [
        "card",
        "visa",
        "mastercard",
        "amex",
        "account",
        "karte",
        "carte",
        "tarjeta",
    ],
    "phone": [
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ],
    "ssn": ["ssn", "social security"],
    "iban": ["iban", "bank", "konto", "compte", "cuenta"],
    "secret": ["token", "key", "secret", "password", "bearer"],
}
NON_PII_CUES = [
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "ticket",
    "reference",
    "timestamp",
    "total",
    "price",
    "version",
    "release",
    "build",
    "section",
    "commit",
    "checksum",
    "hash",
    "sha1",
    "sha256",
    "md5",
    "file",
]

_COUNTED_CHARS = [
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    "[G-Zg-z]",
    " ",
    "[_-]",
    "[.]",
    "[/:]",
    "[()+]",
]

_SECRET_CUE = f"(?i:{'|'.join(PERSONAL_CUES['secret'])})"
# A cue is a whole word or part of an identifier, as in "db_password" and "apiKey" but not "monkey". The lookbehind
# excludes it from the match, because it may itself be the value of a preceding cue.
_AFTER_SECRET_CUE = (
    rf"(?![a-z])(?<=(?:(?<!\p{{L}})|(?=\p{{Lu}}))(?i:key)|apikey|(?!key){_SECRET_CUE})"
)
_ASSIGNMENT = (
    r"""(?:[\w-]{1,64}+|\h++(?:is|was))?["']?\]?\h*+(?:=>|:=|=++|:)\h*+["']?+"""
)
_MENTION = r"""\h++(?:(?:is|was|number|no\.)\h++)?+(?![=:])["']?+"""
# Matches the contents of a quoted string, or else everything up to the next whitespace, minus trailing punctuation.
_ANY_VALUE = (
    r"""(?:(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
    r"""|[^\s"]*[^\s"'.,;:!?)])"""
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    """Check whether the value has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


class SpanGenerator(NamedTuple):
    """A regex for candidate spans of one PII kind, applied only to texts that pass its ``trigger`` prefilter.

    Base patterns have a ``check`` that validates each match. Patterns that start right after a cue have a ``lead``,
    which matches the separator between the cue and the span and is stripped from the match.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    lead: str | None = None


# Cheap prefilters that rule out nearly all prose, each evaluated once per text.
_TRIGGERS: Mapping[str, Callable[[Column], Column]] = {
    "at": lambda text: text.contains("@"),
    "bracket": lambda text: text.contains("(")
    | text.contains("[")
    | text.contains("{"),
    "digit": lambda text: text.rlike("[0-9]"),
    "secret_cue": lambda text: text.rlike(_SECRET_CUE),
}

# Possessive quantifiers and anchored starts give the same matches as the naive patterns, but in linear time and
# without recursion, even on very long runs of letters or digits.
SPAN_GENERATORS = [
    SpanGenerator(
        "email",
        "at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    SpanGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
    ),
    SpanGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", _passes_luhn),
    SpanGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    SpanGenerator(
        "email",
        "bracket",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[{]at[)\]}] ?[\w-]{1,63}+(?:(?: ?[(\[{]dot[)\]}] ?|\.)[\w-]{1,63}+){1,5}",
    ),
    SpanGenerator(
        "ip",
        "digit",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
    ),
    SpanGenerator(
        "card",
        "digit",
        r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4,6}){2,3})(?!\w)",
    ),
    SpanGenerator(
        "phone",
        "digit",
        r"[(+0-9](?<![\w+(].)(?:[ ()./-]{0,2}[0-9]){6,15}(?!\w|[.-][0-9])",
    ),
    SpanGenerator(
        "ssn", "digit", r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    SpanGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    SpanGenerator("secret", "digit", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
    SpanGenerator(
        "secret",
        "secret_cue",
        _AFTER_SECRET_CUE + _ASSIGNMENT + _ANY_VALUE,
        lead=_ASSIGNMENT,
    ),
    SpanGenerator(
        "secret", "secret_cue", _AFTER_SECRET_CUE + _MENTION + _ANY_VALUE, lead=_MENTION
    ),
]


@dataclass(frozen=True)
class PiiModel:
    """Calibrated PII classifier. A candidate's probability is ``sigmoid(slope * log_odds + intercept)``."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def candidate_spans(text: Column) -> Column:
    """Return all candidate spans with ``start``, ``end``, ``kind``, ``base`` and ``features`` (null for base spans)."""

    def generate_candidates(generator: SpanGenerator, flags: Column) -> Column:
        matches = find_all(
            F.when(flags[generator.trigger], text).otherwise(""), generator.pattern
        )
        if generator.check:
            matches = F.filter(matches, lambda span: generator.check(span["value"]))
        if generator.lead:
            matches = F.transform(
                matches, lambda span: strip_span_prefix(span, generator.lead)
            )
        tags = F.lit(generator.kind).alias("kind"), F.lit(
            generator.check is not None
        ).alias("base")
        has_cue = F.lit(generator.lead is not None).alias("cued")
        is_assignment = F.lit(generator.lead == _ASSIGNMENT).alias("assigned")
        return F.transform(
            matches,
            lambda span: F.struct(span.alias("span"), *tags, has_cue, is_assignment),
        )

    def featurize(candidate: Column) -> Column:
        span = candidate["span"]
        kind = candidate["kind"]
        is_base = candidate["base"]
        features = F.when(
            ~is_base,
            _candidate_features(kind, span, candidate["cued"], candidate["assigned"]),
        ).alias("features")
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            kind.alias("kind"),
            is_base.alias("base"),
            features,
        )

    trigger_flags = F.struct(
        *(predicate(text).alias(name) for name, predicate in _TRIGGERS.items())
    )
    candidates = bind_once(
        trigger_flags,
        lambda flags: F.concat(
            *(generate_candidates(generator, flags) for generator in SPAN_GENERATORS)
        ),
    )
    return F.transform(candidates, featurize)


def _has_preceding_cue(left_context: Column, cues: list[str]) -> Column:
    """Check whether any cue is among the last two words before a span on the same line."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?:[^\p{{L}}\n]+\p{{L}}+)?[^\p{{L}}\n]*\z"
    )


def _candidate_features(
    kind: Column, span: Column, has_cue: Column, is_assignment: Column
) -> Column:
    """Build a candidate's feature vector: one-hot kind, format features, then context features.

    ``has_cue`` and ``is_assignment`` are context flags supplied by the candidate's generator.
    """
    value = span["value"]
    left_context = span["before"]
    right_context = span["after"]
    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit("[0-9A-Za-z]+"), 0),
        lambda group: F.length(group),
    )
    has_kind_cue = F.coalesce(
        *(
            F.when(kind == name, _has_preceding_cue(left_context, cues))
            for name, cues in PERSONAL_CUES.items()
        )
    )
    features = [
        *(kind == name for name in KINDS),
        F.length(value),
        *(F.regexp_count(value, F.lit(char_class)) for char_class in _COUNTED_CHARS),
        F.size(group_lengths),
        F.coalesce(F.get(group_lengths, 0), F.lit(0)),
        F.coalesce(F.try_element_at(group_lengths, F.lit(-1)), F.lit(0)),
        F.coalesce(F.array_min(group_lengths), F.lit(0)),
        F.regexp_count(value, F.lit("[0-9][A-Za-z]")),
        value.startswith("0"),
        value.rlike(
            r"^(?:(?:19|20)[0-9]{2}[ ./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})"
        ),
        _passes_luhn(value),
        value.rlike(
            r"^[\p{P}`]*+\p{L}\p{Ll}*+(?:[\p{Pd}'’/]\p{L}\p{Ll}*+)*+[\p{P}`]*+\z"
        ),
        has_cue | has_kind_cue,
        _has_preceding_cue(left_context, NON_PII_CUES),
        is_assignment,
        left_context.rlike(r"""[=:] ?["']?\z"""),
        left_context.rlike(r"""["']\z""")
        & right_context.startswith(F.right(left_context, F.lit(1))),
        left_context.rlike(r"(?:[$€£#/]|[0-9][ .,:-])\z"),
        right_context.rlike(r"^(?: ?[%$€£](?![%$])|[ .,:-][0-9]|[./][a-z])"),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def fit_pii_model(
    labelled_df: DataFrame,
    max_fit_rows: int = MAX_FIT_ROWS,
    recall_weight: float = 2.0,
    seed: int = 0,
) -> PiiModel:
    """Fit a PII model on texts labelled with all their ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Larger inputs are downsampled to about ``max_fit_rows`` texts. A candidate is positive if it exactly matches a
    labelled span of the same kind. The trees are trained on two thirds of the texts. The holdout is used to calibrate
    them and to select each kind's threshold by F-score, with recall weighted by ``recall_weight``.
    """
    sample_key = random_fraction("text", seed, "pii") / min(
        1.0, max_fit_rows / max(labelled_df.count(), 1)
    )
    sampled_df = labelled_df.select("text", "spans", sample_key.alias("draw")).where(
        F.col("draw") < 1
    )
    candidates_df = (
        materialize(sampled_df)
        .select("spans", "draw", F.inline(candidate_spans(F.col("text"))))
        .where(~F.col("base"))
    )
    is_positive = F.expr(
        "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end)"
    )
    label = F.coalesce(is_positive, F.lit(False)).cast("double").alias("label")
    examples_df = materialize(candidates_df.select("kind", "features", "draw", label))
    trees = fit_trees(
        examples_df.where(F.col("draw") < 2 / 3),
        rounds=12,
        depth=6,
        rate=0.5,
        seed=seed,
    )

    holdout_df = examples_df.where(F.col("draw") >= 2 / 3).withColumn(
        "log_odds", F.expr(_log_odds(trees, "features"))
    )
    return PiiModel(trees, *calibrate(holdout_df, recall_weight))


def _log_odds(trees: BoostedTrees, features_col: str) -> str:
    return trees.as_sql(lambda index: f"{features_col}[{index}]")


def find_pii(
    docs: DataFrame, model: PiiModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and PII ``spans``, with ``start``, ``end``, ``kind``, ``base`` and ``probability``.

    Spans are sorted by start, then by kind in ``KINDS`` order. A non-base span is dropped if another span contains
    it. Other columns are ignored.
    """
    return _with_spans(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model
    ).select(F.col("id").alias(id_col), "spans")


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``, preserving all rows and columns. Null text stays null."""
    spans_df = _with_spans(
        docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model
    )
    redacted = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return spans_df.select(
        *(
            (redacted if name == text_col else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_spans(texts_df: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column with the PII detected in the ``text`` column."""
    calibrated_sql = f"{model.slope!r}D * ({_log_odds(model.trees, 'c.features')}) + {model.intercept!r}D"
    probability_sql = f"IF(c.base, 1D, 1 / (1 + exp(-({calibrated_sql}))))"
    scored_spans = F.expr(
        f"transform(spans, c -> struct(c.start, c.end, c.kind, c.base, {probability_sql} AS probability))"
    )
    thresholds = F.lit([model.thresholds.get(kind, 1.0) for kind in KINDS])

    def get_kind_index(span: Column) -> Column:
        return (F.array_position(F.lit(KINDS), span["kind"]) - 1).cast("int")

    def drop_nested_spans(spans: Column) -> Column:
        return bind_once(
            prefix_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: span["base"] | (span["end"] > max_ends[index]),
            ),
        )

    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["probability"] >= thresholds[get_kind_index(span)],
    )
    sorted_spans = _sorted_by(
        accepted_spans,
        lambda span: [span["start"], -span["end"], ~span["base"], -span["probability"]],
    )
    output_spans = _sorted_by(
        bind_once(sorted_spans, drop_nested_spans),
        lambda span: [span["start"], get_kind_index(span)],
    )
    # Use explode because Spark never inlines a generator into downstream expressions, as it can a projection.
    candidates_df = texts_df.withColumn("spans", candidate_spans(F.col("text")))
    return candidates_df.withColumn("spans", F.explode(F.array(output_spans)))


def _sorted_by(items: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        items,
        lambda item: F.struct(
            F.struct(*key_fn(item)).alias("keys"), item.alias("item")
        ),
    )
    return F.sort_array(keyed)["item"]
