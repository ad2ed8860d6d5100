"""Decoding of HTML entities in attribute values, as built-in expressions."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# In an attribute, a name without its semicolon stays as written before "=", as in "?a=1&copy=2".
_ENTITY = r"^&(#[0-9]++;?|#[xX]\p{XDigit}++;?|\p{Alnum}++(?:;|(?!=)))"

# The standard's named entities, joined by two control characters that none of them stands for.
_NAMED_ENTITIES = "\x1e".join(f"{name}\x1f{text}" for name, text in html5.items())

# HTML reads the numbers 128 to 159 as Windows-1252 characters.
_WINDOWS_1252 = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)


def decode_entities(value: Column) -> Column:
    """Replace named, decimal and hexadecimal entities, each once; unknown names stay."""
    pieces = F.transform(
        F.split(value, "(?=&)"),
        lambda text: F.struct(
            text.alias("text"), F.regexp_extract(text, _ENTITY, 1).alias("code")
        ),
    )
    decoded = F.array_join(F.transform(pieces, _decode_entity), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def _decode_entity(piece: Column) -> Column:
    text, code = piece["text"], piece["code"]
    named = F.str_to_map(F.lit(_NAMED_ENTITIES), F.lit("\x1e"), F.lit("\x1f"))
    character = (
        F.when(code == "amp;", "&")
        .when(code.startswith("#"), _decode_numeric_entity(code))
        .when(code != "", F.try_element_at(named, code))
    )
    return F.coalesce(F.concat(character, F.substr(text, F.length(code) + 2)), text)


def _decode_numeric_entity(code: Column) -> Column:
    digits = F.regexp_extract(code, r"^#[xX]?0*(\p{XDigit}{1,7});?$", 1)
    number = (
        F.when(code.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_character = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    return (
        F.when(
            number.between(128, 159),
            F.substr(F.lit(_WINDOWS_1252), number - 127, F.lit(1)),
        )
        .when(is_character, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
