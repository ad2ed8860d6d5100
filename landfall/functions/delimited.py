"""Expressions for parsing delimited text whose encoding and delimiter vary by file.

Spark's CSV reader accepts one encoding and one delimiter per read, and cannot read from a column.
These expressions detect both per row, so the whole store can be read in a single scan.
"""

import codecs
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (";", ",", "|", "\t")

# Contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def has_bom(content: Column) -> Column:
    """Check whether the content starts with a UTF-8 byte-order mark."""
    return F.startswith(content, F.lit(codecs.BOM_UTF8))


def strip_bom(content: Column) -> Column:
    """Remove a leading UTF-8 byte-order mark, if present."""
    stripped = F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1))
    return F.when(has_bom(content), stripped).otherwise(content)


def is_binary(content: Column) -> Column:
    """Check for a NUL byte, which does not occur in text in any supported encoding."""
    return F.contains(content, F.lit(b"\x00"))


def is_utf8(content: Column) -> Column:
    """Check whether the content is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_text(content: Column, as_utf8: Column | None = None) -> Column:
    """Decode as UTF-8 if valid, otherwise as Latin-1. ``as_utf8`` overrides the validity check."""
    as_utf8 = is_utf8(content) if as_utf8 is None else as_utf8
    return F.when(as_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def first_line_bytes(content: Column) -> Column:
    """Return the bytes before the first carriage return or line feed, regardless of encoding."""
    line = F.substring_index(content.cast("string"), "\n", 1)
    return F.substring_index(line, "\r", 1).cast("binary")


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def detect_delimiter(header: Column) -> Column:
    """Return the most frequent candidate delimiter in the header, or null if none occurs."""
    counts = F.array(*[occurrences(header, delimiter) for delimiter in DELIMITERS])
    max_count = F.array_max(counts)
    position = F.array_position(counts, max_count).cast("int")
    return F.when(max_count > 0, F.element_at(F.lit(list(DELIMITERS)), position))


def first_record(text: Column, delimiter: Column) -> Column:
    """Return the first non-empty raw record. Quoted line breaks do not end a record."""
    return _branch_on_delimiter(
        delimiter, lambda sep: F.regexp_extract(text, record_pattern(sep), 0)
    )


def split_records(text: Column, delimiter: Column) -> Column:
    """Split the text into non-empty raw records."""

    def extract_records(separator: str) -> Column:
        return F.regexp_extract_all(text, F.lit(record_pattern(separator)), 0)

    return _branch_on_delimiter(delimiter, extract_records)


def split_blocks(text: Column, delimiter: Column, n_records: int) -> Column:
    """Split the text into blocks of ``n_records`` non-empty records; the last may have fewer."""

    def extract_blocks(separator: str) -> Column:
        return F.regexp_extract_all(text, F.lit(block_pattern(separator, n_records)), 0)

    return _branch_on_delimiter(delimiter, extract_blocks)


def block_pattern(separator: str, n_records: int) -> str:
    """Build a Java/Python-compatible regex for up to ``n_records`` records with line breaks."""
    return rf"(?:{record_pattern(separator)}[\r\n]*){{1,{n_records}}}+"


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted field values. Text after a closing quote is kept."""

    def extract_fields(separator: str) -> Column:
        pattern = F.lit(f"{re.escape(separator)}({_field_pattern(separator)})")
        return F.regexp_extract_all(F.concat(F.lit(separator), record), pattern, 1)

    unquoted = F.transform(_branch_on_delimiter(delimiter, extract_fields), _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(
        split_plain(record, delimiter)
    )


def split_plain(line: Column, delimiter: Column) -> Column:
    """Split a line on the delimiter, treating quotes as ordinary characters."""
    return _branch_on_delimiter(
        delimiter, lambda separator: F.split(line, re.escape(separator))
    )


def _branch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Build one branch per candidate delimiter so each regex is a literal, compiled only once."""
    return F.coalesce(
        *[F.when(delimiter == sep, build_expr(sep)) for sep in DELIMITERS]
    )


def record_pattern(separator: str) -> str:
    """Build a regex for one record. An opening quote is special only at the start of a field."""
    field_start = rf"(?<![^{re.escape(separator)}\r\n])"
    return rf'(?:[^"\r\n]+|{field_start}"{_QUOTED_TEXT}"?|")++'


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT}"?)?[^{re.escape(separator)}\r\n]*'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
