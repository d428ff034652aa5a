"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic test data."""

import re
from random import Random

import pytest

from lapsewise.llm.pii import KINDS, find_pii, fit_pii_model, redact_pii
from lapsewise.llm.pii_examples import generate_synthetic_examples, starter_pii_model
from tests.comparing import assert_rows_equal
from tests.llm.made_up import make_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    checksum_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(checksum_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

REDACTIONS = {
    "Write to jo.doe@mail.example.org, or call +1 (555) 010-9999.": "Write to [EMAIL], or call [PHONE].",
    "﻿\U0001f600 é 10.0.0.7\n4111 1111 1111 1111": "﻿\U0001f600 é [IP]\n[CARD]",
    "mistyped as 4111111111111112 twice": "mistyped as [CARD] twice",
    "reach jo [at] example [dot] org or (555) 010-9999 today": "reach [EMAIL] or [PHONE] today",
    "SSN: 000-12-3456 and IBAN DE00123456781234567890": "SSN: [SSN] and IBAN [IBAN]",
    'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" first': 'set token = "[SECRET]" first',
    "both 10.0.0.7@10.0.0.8.example overlap": "both [EMAIL] overlap",
    "a@b.cd " * 20_000: "[EMAIL] " * 20_000,
}
NON_PII_TEXTS = [
    None,
    "",
    "Nothing personal here at all.",
    "See commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432 for details.",
    "Your order number 4111111111111112 has shipped.",
    "On 2021-03-14 at 12:30:45 it cost $1234567, up from 1 250 000 in 1990-2004.",
    "Pi is about 3.14159265, says ISBN 978-0-123-45678-9. Licensed under version 2.0.",
]


@pytest.fixture(scope="module")
def model(spark):
    return starter_pii_model(spark)


def test_base_spans_match_reference_patterns(spark, model):
    rng = Random(8)
    fragments = [
        *"a_@.-+( )é\U0001f600\n19",
        "b@c.d",
        "0255.",
        "256.",
        "1.2.3.4",
        "4111111111111111",
        "+1 555",
        "0109999",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)
    ] + ["a@b.c_d@e.f"]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = (
            (kind, match)
            for kind, (pattern, _) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        )
        spans = [
            (*match.span(), kind)
            for kind, match in matches
            if REFERENCE_PATTERNS[kind][1](match[0])
        ]
        expected.append(
            (doc_id, sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]))))
        )
    actual = find_pii(make_documents_df(spark, enumerate(texts)), model).collect()
    assert (
        sorted(
            (row.doc_id, [span[:3] for span in row.spans if span.base])
            for row in actual
        )
        == expected
    )


def test_redacts_pii_and_preserves_other_text(spark, model):
    pathological_texts = [
        "7" * 300_000,
        "1 " * 20_000,
        "a" * 300_000 + "@",
        "(" + "a." * 100_000,
    ]
    expected_by_input = {
        **REDACTIONS,
        **{text: text for text in (*NON_PII_TEXTS, *pathological_texts)},
        "x@" + "a." * 100_000: "[EMAIL].",
    }
    input_rows, expected_rows = (
        [(None, text) for text in texts] * 2
        for texts in (expected_by_input, expected_by_input.values())
    )
    assert_rows_equal(
        redact_pii(make_documents_df(spark, input_rows), model),
        make_documents_df(spark, expected_rows),
    )


def test_redacts_value_after_secret_keyword_regardless_of_format(spark, model):
    # These credentials are synthetic test data.
    secrets_by_template = {
        "password = {}": "hunter2",
        "\U0001f600 DB_PASSWORD={}\nnext": "swordfish",
        "password" + " " * 40 + "= {} here": "swordfish",
        "My password is {}, sadly.": "Tr0ub4dor&3",
        "apiKey: {}": "QwErTyUiOpAsDfGhJkLzXcVb",
        "use the secret key {} today": "qwertyuiopasdfghjklzxcvbnm",
        "secret_access_key = {}": "mAdeUp0nlyFor/Th1sTst+nOtReal7AtAllXyZq=",
        "Authorization: Bearer {}": "bWFkZS11cA+dGVzdA/b25seQ==",
        '"user": "jo", "password": "{}", "age": 7': 'plain \\"old\\" words',
        "secret_key_base => '{}' then": "three plain words",
        "key={}": "key=" * 50_000,
    }
    expected_by_input = {
        template.format(value): template.format("[SECRET]")
        for template, value in secrets_by_template.items()
    }
    non_secret_texts = [
        "The key to success is no secret at all, and a password is required.",
        "Key findings: a token gesture in Key West, and the secret well-being of key decision-makers.",
        'monkey = banana, keyboard: black, password = ""',
        "key " * 5_000,
    ]
    expected_by_input |= {text: text for text in non_secret_texts}
    assert_rows_equal(
        redact_pii(make_documents_df(spark, enumerate(expected_by_input)), model),
        make_documents_df(spark, enumerate(expected_by_input.values())),
    )


def test_recall_and_precision_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = [
        row
        for row in find_pii(examples_df, model, id_col="truth").collect()
        if not any(span.base for span in row.spans)
    ]
    true_spans, predicted_spans = (
        [{(span.start, span.end) for span in row[column]} for row in rows]
        for column in ("truth", "spans")
    )
    true_positives = sum(
        len(a & b) for a, b in zip(true_spans, predicted_spans, strict=True)
    )
    assert true_positives > 0.98 * sum(
        map(len, true_spans)
    ) and true_positives > 0.97 * sum(map(len, predicted_spans))


def test_query_plan_has_no_python_udf_or_shuffle(spark, model, capsys):
    redact_pii(make_documents_df(spark, [(1, "a")]), model).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert find_pii(make_documents_df(spark, []), model).isEmpty()


def test_untrained_model_finds_only_base_spans(spark):
    untrained_model = fit_pii_model(generate_synthetic_examples(spark, 0))
    redacted_df = redact_pii(
        make_documents_df(spark, [(1, "a@b.cd (555) 010-9999")]), untrained_model
    )
    assert redacted_df.first().text == "[EMAIL] (555) 010-9999"
