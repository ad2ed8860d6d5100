"""High-confidence and ambiguous PII candidates, and features for classifying the ambiguous ones."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from landfall.llm.spans import Span

MAX_FEATURE_VALUE = 63

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_DIGITS = regex.compile(r"[0-9]+")
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class CandidateGenerator:
    """Defines candidates as the leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    ``hint`` is a simple prefilter regex that must match every text containing a candidate. Arrow
    evaluates it on a whole batch, so most texts are never converted to Python strings. In a pattern,
    ``(*SKIP)`` makes a search that fails beyond it resume from there, which keeps matching linear on
    long runs of letters or digits.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[str], bool] = bool


def passes_luhn(value: str) -> bool:
    """Return whether the digits of ``value`` pass the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if it is valid."""
    remainder = 0
    for char in regex.findall(r"[0-9A-Z]", value[4:] + value[:4]):
        remainder = int(f"{remainder}{int(char, 36)}") % 97
    return remainder


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# Formats that are always redacted, regardless of context.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    CandidateGenerator(
        "ip", r"[0-9]\.[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator(
        "card",
        r"[0-9][ -]?[0-9]",
        r"[0-9]++(?:[ -][0-9]++)*+",
        lambda value: 14 <= len(_extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)

_AT = r"(?: ?[(\[]at[)\]] ?| at | @ )"
_DOT = r"(?: ?[(\[]dot[)\]] ?| dot |\.)"

# Broad patterns with many false positives. Their candidates may overlap, and a span matched by
# several generators takes the kind of the first, so the more specific patterns come first.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"(?i){_AT}[a-z0-9-]+{_DOT}[a-z0-9-]",
        rf"(?i)[a-z0-9._%+-]++(*SKIP){_AT}(?:[a-z0-9-]++{_DOT})+[a-z]{{2,}}+",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7} ?[0-9]{1,4}\b",
    ),
    CandidateGenerator(
        "card_number", r"[0-9]{4}", r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"
    ),
    CandidateGenerator(
        "ipv6",
        r":[0-9A-Fa-f]*:",
        r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    ),
    CandidateGenerator(
        "birth_date",
        r"[0-9][./-][0-9]",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9]{3}",
        r"\b(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
        r"|[A-Z]{1,2}[0-9]{6,9})\b",
    ),
    CandidateGenerator(
        "local_phone",
        r"[0-9]{3}",
        r"(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-])?"
        r"[0-9]{3,5}[ .-]?[0-9]{4,5}(?![0-9])",
    ),
    CandidateGenerator(
        "account", r"[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9]){7,18}(?![0-9])"
    ),
)

# Keywords that often appear near each type of value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "phone": "phone call tel mobile fax cell telefon handy téléphone portable teléfono móvil",
    "mail": "email mail contact write reach kontakt courriel correo",
    "identity": "ssn social passport licence taxpayer cpf ausweis passeport pasaporte",
    "bank": "account iban card visa bank routing konto karte compte carte cuenta tarjeta",
    "network": "ip ipv client login visitor",
    "birth": "born birth birthday dob geboren naissance nacimiento",
    "commerce": "order invoice tracking isbn sku part serial ticket rechnung commande pedido",
    "technical": "version build commit timestamp checksum error line seed",
    "measure": "total population price distance bytes views score ratio summe prix precio",
    "calendar": "published updated released meeting deadline opens datum publié publicado",
}
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]


def generate_candidates(
    texts: pa.Array, generators: Sequence[CandidateGenerator]
) -> Iterator[tuple[int, str, Span]]:
    """Yield (row index, text, span) for every candidate, in generator order."""
    combined_hint = "|".join(f"(?:{generator.hint})" for generator in generators)
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, combined_hint))
    prefiltered = texts.take(row_indices)
    strings = prefiltered.to_pylist()
    for generator in generators:
        pattern = regex.compile(generator.pattern)
        for index in np.flatnonzero(
            pc.match_substring_regex(prefiltered, generator.hint)
        ):
            for match in pattern.finditer(strings[index]):
                if generator.check(match[0]):
                    yield int(row_indices[index]), strings[index], Span(
                        generator.kind, *match.span()
                    )


def features(text: str, span: Span) -> list[int]:
    """Return a candidate's kind, format and context features, each from 0 to ``MAX_FEATURE_VALUE``."""
    kind_one_hot = [span.kind == generator.kind for generator in AMBIGUOUS_GENERATORS]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    raw_features = (
        kind_one_hot
        + _extract_format_features(text[span.start : span.end])
        + _extract_context_features(before, after)
    )
    return [min(int(feature), MAX_FEATURE_VALUE) for feature in raw_features]


def _extract_format_features(value: str) -> list[int]:
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    return [
        len(value),
        sum(map(str.isalpha, value)),
        sum(group_lengths),
        len(group_lengths),
        max(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        len(set(value)),
        len(value) - len(value.rstrip("0")),
        int(_extract_digits(value)[:1] or 0),
        passes_luhn(value),
        iban_remainder(value) == 1,
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "/", ":", "::", "(", "[", "@", "dot")
        ),
    ]


def _extract_context_features(before: str, after: str) -> list[int]:
    words_before = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
    word_after = _WORD.findall(after.lower())[:1]
    return [
        *_extract_boundary_features(before[::-1]),
        *_extract_boundary_features(after),
        *(not keywords.isdisjoint(words_before) for keywords in _CONTEXT_KEYWORD_SETS),
        *(not keywords.isdisjoint(word_after) for keywords in _CONTEXT_KEYWORD_SETS),
    ]


def _extract_boundary_features(context: str) -> list[bool]:
    """Flag whether the span is part of a longer word, code or sequence of numbers.

    ``context`` is ordered outward from the span, so preceding text must be reversed.
    """
    first_char = context[:1]
    second_char = context[1:2]
    return [
        first_char.isalnum(),
        not first_char.isspace() and second_char.isalnum(),
        second_char.isdigit(),
    ]
