"""Report and redact the text spans detected by a scanner."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from landfall.llm.texts import BLOCK_BYTES, map_texts


class Span(NamedTuple):
    """A match at code point offsets ``[start, end)``. Rule-based matches have a score of 1."""

    kind: str
    start: int
    end: int
    score: float = 1.0


# Returns the spans of each text, sorted by start offset.
Scanner = Callable[[pa.Array], list[list[Span]]]

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


def find_spans(
    text: Column | str, scanner: Scanner, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Return an array column with one struct per :class:`Span` found in the text."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scanner(texts), _SPANS_ARROW_TYPE)

    return map_texts(text, scan, _SPANS_SCHEMA, block_bytes)


def redact_spans(
    text: Column | str, scanner: Scanner, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Replace each span with a placeholder such as ``[EMAIL]``, or return null if there are none.

    Most texts have no matches, so returning null avoids serializing them back to the JVM.
    """

    def redact(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, scanner(texts))
        redacted = [
            replace_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return map_texts(text, redact, "string", block_bytes)


def replace_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans merge and use the first one's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
