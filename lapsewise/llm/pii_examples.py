"""Generate synthetic sentences with labelled PII, for fitting a model when no labelled data is available.

In a template, ``#`` is a random digit, ``%`` a hexadecimal digit, ``@`` a lowercase letter, ``^`` an uppercase letter
and ``*`` any letter or digit. No real personal data is used.
"""

from __future__ import annotations

import string
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.draws import random_index
from lapsewise.llm.pii import NON_PII_CUES, PERSONAL_CUES, PiiModel, fit_pii_model

NUM_EXAMPLES = 12_000

_ALPHABETS = {
    "#": string.digits,
    "%": string.hexdigits[:16],
    "@": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII unless preceded by a non-PII cue.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "@@@@@ [at] @@@@@@ [dot] com",
        "@@@.@@@@@(at)@@@@@.org",
        "@@@@## {at} @@@@ {dot} @@@ {dot} @@",
    ],
    "ip": [
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ],
    "card": [
        "#" * 16,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "DE" + "#" * 20,
        "GB## ^^^^ #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "ES" + "#" * 22,
    ],
    "secret": [
        "@@_@@@@_#" + "*" * 23,
        "@@@_#" + "*" * 35,
        "^^^^^^#^^^^#^^^^#^^^",
        "#" + "*" * 39,
    ],
}
# Formats that are PII only when preceded by a cue of the same kind.
_AMBIGUOUS_TEMPLATES = {
    "card": ["#" * 13, "#" * 19],
    "phone": ["#" * 10, "0" + "#" * 10, "###-####", "### ### ###", "0###/#######"],
    "ssn": ["#" * 9, "### ## ####"],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"],
}
# Dates, times, amounts, measurements, ISBNs, lists of numbers and file names.
_NON_PII_TEMPLATES = [
    "20##-0#-1#",
    "19##-1#-2#",
    "1#/0#/20##",
    "2#.0#.19##",
    "19##-20##",
    "(19##-19##)",
    "20##-0#-2# 1#:##:##",
    "1#:##:##",
    "$#######",
    "€#######.##",
    "# ### ###",
    "##.###.###",
    "### ### ### ###",
    "#######",
    "########",
    "#.########",
    "###.######",
    "#.##.###.####",
    "3##.4##.###.9##",
    "978-#-###-#####-#",
    "978##########",
    "20## 20## 20## 20##",
    "19## 19## 20##",
    "## ## ## ## ## ##",
    "# # # # # # # #",
    "##.# ##.# ##.#",
    "@@@@@@-@@@@-@@@@@@@-20##",
    "@@@@@@@_@@@@@@_@@@@@_v#",
    "/" + "*" * 24 + "#.html",
    "@" * 23 + "#",
]
# After a secret cue, password-like values are secrets with any separator; plain words only if assigned or quoted.
_PASSWORD_TEMPLATES = [
    "@@@@@@#",
    "^@@@@##",
    "^@#$@@@&#",
    "#***^*",
    "**#*****",
    "@^" + "*" * 10,
    "@^" + "*" * 16,
    "@@@#-@@@#-@@@#",
    "@^@@^^@^@@",
    "^@@^" * 6,
    "@" * 24,
    "@" * 32,
    "^" * 20,
    "@@_" + "@^" * 12,
    "*" * 13 + "/" + "*" * 7 + "+" + "*" * 18,
    "*" * 9 + "+" + "*" * 12 + "==",
    "eyJ*********.eyJ***********.********",
]
_WORD_TEMPLATES = [
    *("@" * length for length in range(2, 19, 2)),
    "@@@",
    "@@@@@",
    "^@@",
    "^@@@@@@@",
    "^" + "@" * 16,
    "@@@@@é@",
    "@@@@-@@@@@",
    "@@@@@@@-@@@@@@@",
    "@@@@@-@@-@@@-@@@",
    "@@@@@@@@@@-@@@@@@@@@",
]
_PHRASE_TEMPLATES = ["@@@@@@@ @@@@@ @@@@@@@ @@@@@@", "^@@@ @@@@@@", "@@ @@@@ ##"]
_COUNT_AND_LABEL_TEMPLATES = [
    "#",
    "##",
    "###",
    "#.#",
    "(#",
    "@",
    "^",
    "^#",
    "^^",
    "^^^",
    "-",
]
_ASSIGNMENT_SEPARATORS = ["=", " = ", ": ", '="', ' = "', '": "']
_MENTION_SEPARATORS = [" ", " ", " is "]
_CUE_SEPARATORS = [" ", " ", ": ", " is ", " number ", " no. ", ' = "', "="]
_SUFFIX_TEMPLATES = [
    " @@@@ @@@@@@",
    " @@ @@@@@@@",
    ". ^@@@@ @@@",
    ", @@@ @@@@",
    "\n^@@@@@ @@",
    '" @@@@@',
    "! ^@@@",
    "",
]


@lru_cache(maxsize=1)
def starter_pii_model(spark: SparkSession) -> PiiModel:
    """Fit a model on ``generate_synthetic_examples``. It is corpus-independent, so it is cached for the session."""
    return fit_pii_model(generate_synthetic_examples(spark))


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``num_rows`` rows of ``text`` with ground-truth ``spans`` for ``fit_pii_model``."""
    cases = []
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        cases += [(kind, templates, [])] * 2 + [
            (kind, templates, PERSONAL_CUES[kind]),
            (None, templates, NON_PII_CUES),
        ]
    for kind, templates in _AMBIGUOUS_TEMPLATES.items():
        cases += [(kind, templates, PERSONAL_CUES[kind])] * 2 + [
            (None, templates, []),
            (None, templates, NON_PII_CUES),
        ]
    cases += [(None, _NON_PII_TEMPLATES, [])] * 10 + [
        (None, _NON_PII_TEMPLATES, NON_PII_CUES)
    ]
    cases = [(*case, _CUE_SEPARATORS, _SUFFIX_TEMPLATES) for case in cases]
    # The final word of a cue determines the label: a "build token" is a secret, but a "key file" is not.
    secret_cues = PERSONAL_CUES["secret"] * 2 + [
        "build token",
        "release key",
        "file password",
    ]
    cases += [
        (
            "secret",
            _PASSWORD_TEMPLATES + _WORD_TEMPLATES + ["####", "######"],
            secret_cues,
            _ASSIGNMENT_SEPARATORS,
            _SUFFIX_TEMPLATES,
        ),
        (
            "secret",
            _PASSWORD_TEMPLATES,
            secret_cues,
            _MENTION_SEPARATORS,
            _SUFFIX_TEMPLATES,
        ),
        (
            None,
            _WORD_TEMPLATES + _COUNT_AND_LABEL_TEMPLATES,
            secret_cues,
            _MENTION_SEPARATORS,
            _SUFFIX_TEMPLATES,
        ),
    ] * 3
    cases += [
        (
            "secret",
            _PHRASE_TEMPLATES * 4 + _WORD_TEMPLATES,
            secret_cues,
            [' = "', ': "', ' "', ' is "'],
            ['" @@@@@', '"'],
        ),
        (
            None,
            _WORD_TEMPLATES + _COUNT_AND_LABEL_TEMPLATES,
            ["key file", "key_file", "token version"],
            _ASSIGNMENT_SEPARATORS,
            _SUFFIX_TEMPLATES,
        ),
    ]

    def random_choice(options: Column, salt: str) -> Column:
        return F.get(
            options,
            F.try_mod(random_index("id", 2**30, seed, salt), F.size(options)).cast(
                "int"
            ),
        )

    def to_string_array(options: list[str]) -> Column:
        return F.split(F.lit("\t".join(options) or None).cast("string"), "\t")

    def fill_template(template: Column, salt: str) -> Column:
        alphabets = F.create_map(
            *(F.lit(item) for pair in _ALPHABETS.items() for item in pair)
        )

        def sample_char(char: Column, position: Column) -> Column:
            alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
            index = F.pmod(
                F.xxhash64(F.lit(f"{salt}:{seed}"), "id", position), F.length(alphabet)
            ).cast("int")
            return F.substring(alphabet, index + 1, 1)

        return F.array_join(
            F.transform(F.regexp_extract_all(template, F.lit("(?s)."), 0), sample_char),
            "",
        )

    def build_case_struct(kind: str | None, *option_lists: list[str]) -> Column:
        fields = zip(["forms", "cues", "links", "endings"], option_lists, strict=True)
        return F.struct(
            F.lit(kind).cast("string").alias("kind"),
            *(to_string_array(options).alias(name) for name, options in fields),
        )

    case_structs = [build_case_struct(*case) for case in cases]
    sampled_df = spark.range(num_rows, numPartitions=4).select(
        "id", F.inline(F.array(random_choice(F.array(*case_structs), "case")))
    )
    cue = F.concat(
        random_choice(F.col("cues"), "cue"), random_choice(F.col("links"), "link")
    )
    parts_df = sampled_df.select(
        "kind",
        F.concat(
            fill_template(F.lit("^@@@@@ @@ @@@@@@@ "), "opening"),
            F.coalesce(cue, F.lit("")),
        ).alias("opening"),
        fill_template(random_choice(F.col("forms"), "format"), "value").alias("value"),
        fill_template(random_choice(F.col("endings"), "ending"), "ending").alias(
            "ending"
        ),
    )
    start = F.length("opening")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.filter(F.array(span), lambda candidate: candidate["kind"].isNotNull())
    return parts_df.select(
        F.concat("opening", "value", "ending").alias("text"), spans.alias("spans")
    )
