"""Synthetic labelled sentences for training a PII detector when no annotated data is available.

Each sentence contains a random value, either PII or a hard negative, optionally preceded by a
context keyword. Some contain several consecutive values, like a table row. The template table thus
defines the redaction policy: a ``bare`` template is classified by its format alone, and any other
by its context.
"""

import random
import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.pii.candidates import CONTEXT_KEYWORDS, iban_remainder


@dataclass(frozen=True)
class _TemplateGroup:
    """Templates for values that follow a keyword from ``CONTEXT_KEYWORDS[cue]``.

    The ``bare`` templates can also appear without a keyword. Placeholders: ``#`` is a digit, ``^``
    an uppercase letter, ``%`` a hexadecimal digit and ``~`` a word.
    """

    cue: str
    is_personal: bool
    bare: tuple[str, ...] = ()
    announced: tuple[str, ...] = ()


_DATE_TEMPLATES = ("19##-0#-1#", "20##-1#-2#", "#/##/19##", "##.0#.20##")
_NUMBER_TEMPLATES = tuple("#" * n for n in range(7, 14))
_PHONE_TEMPLATES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "(##) #####-####",
    "0## #### ####",
)
_CARD_TEMPLATES = ("#" * 15, "#" * 16, "#### #### #### ####", "####-####-####-####")
_IBAN_TEMPLATES = (
    "DE00" + "#" * 18,
    "GB00 ^^^^ #### #### #### ##",
    "FR00 #### #### #### #### #### ###",
)

_TEMPLATE_GROUPS = (
    _TemplateGroup(
        "phone",
        True,
        _PHONE_TEMPLATES + tuple(f"+# {template}" for template in _PHONE_TEMPLATES[:2]),
        ("###-####", "#" * 10, "0###/#######"),
    ),
    _TemplateGroup(
        "mail",
        True,
        (
            "~ (at) ~ (dot) com",
            "~.~[at]~.org",
            "~ at ~ dot net",
            "~# [at] ~ [dot] de",
            "~ @ ~.com",
        ),
        ("~ at ~.com",),
    ),
    _TemplateGroup(
        "identity",
        True,
        ("###-##-####", "###.###.###-##"),
        ("#" * 9, "^########", "^^######"),
    ),
    _TemplateGroup(
        "bank", True, _CARD_TEMPLATES + _IBAN_TEMPLATES, _NUMBER_TEMPLATES[1:]
    ),
    _TemplateGroup(
        "network",
        True,
        (":".join(["%%%%"] * 8), "2001:db8::%%%:%%%%", "fe80::%%%%:%%:%%%"),
    ),
    _TemplateGroup("birth", True, (), _DATE_TEMPLATES),
    _TemplateGroup(
        "commerce",
        False,
        ("978-#-###-#####-#", "^^######", "^########", *_NUMBER_TEMPLATES),
        _CARD_TEMPLATES[:2],
    ),
    _TemplateGroup(
        "technical",
        False,
        (
            "%" * 32,
            "%" * 40,
            "%%%%%%%%-####-####-%%%%-%%%%%%%%%%%%",
            "#.#.####.#####",
            "~::a::b",
        ),
        ("1" + "#" * 15, "1" + "#" * 18, "^^##^^^^####^^^^####"),
    ),
    _TemplateGroup(
        "measure",
        False,
        (
            "#.########",
            "0." + "#" * 16,
            "## ### ###",
            "###.####",
            "## ## ## ## ##",
            "##000000",
        ),
        _NUMBER_TEMPLATES,
    ),
    _TemplateGroup(
        "calendar",
        False,
        (*_DATE_TEMPLATES, "1#:##:##", "19##-20##", "19## 19## 20##", "~ at ~.com"),
    ),
)

_FILLER_WORDS = "the a of and to in is was for with on this that from it we see please our new".split()
_KEYWORD_SEPARATORS = (" ", " ", ": ", " is ", " number ", " no. ", " = ")
_VALUES_PER_SENTENCE = (1, 1, 1, 1, 2, 3)
_PUNCTUATION_TEMPLATES = ("{}", "{}", "{}", "{}.", "{},", '"{}"', "({})", "{}!")
_ALPHABETS = {"#": string.digits, "^": string.ascii_uppercase, "%": "0123456789abcdef"}


def generate_labelled_sentences(
    spark: SparkSession, n_sentences: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans`` (start, end), deterministically per seed."""
    rng = random.Random(seed)
    rows = [_generate_sentence(rng) for _ in range(n_sentences)]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    schema = pa.schema({"text": pa.string(), "spans": spans_type})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice(_VALUES_PER_SENTENCE)):
        is_personal = rng.random() < 0.5
        group = rng.choice(
            [group for group in _TEMPLATE_GROUPS if group.is_personal == is_personal]
        )
        template = rng.choice(group.bare + group.announced)
        if template not in group.bare or rng.random() < 0.4:
            text += rng.choice(CONTEXT_KEYWORDS[group.cue].split()) + rng.choice(
                _KEYWORD_SEPARATORS
            )
        value, (prefix, suffix) = _generate_value(template, rng), rng.choice(
            _PUNCTUATION_TEMPLATES
        ).split("{}")
        if is_personal:
            spans.append(
                {"start": len(text + prefix), "end": len(text + prefix + value)}
            )
        text += f"{prefix}{value}{suffix} "
    return {"text": (text + _generate_filler(rng)).rstrip(), "spans": spans}


def _generate_filler(rng: random.Random) -> str:
    return "".join(
        f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randrange(6))
    )


def _generate_value(template: str, rng: random.Random) -> str:
    value = "".join(_fill_placeholder(char, rng) for char in template)
    if template in _IBAN_TEMPLATES:
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _fill_placeholder(char: str, rng: random.Random) -> str:
    if char == "~":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
    return rng.choice(_ALPHABETS.get(char, char))
