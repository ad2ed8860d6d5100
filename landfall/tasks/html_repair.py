"""Extract anchors from HTML, matching the behavior of a lenient tree-building parser."""

from collections import Counter
from html import escape
from html.parser import HTMLParser

import pyarrow as pa

# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ANCHORS_TYPE = pa.list_(
    pa.struct([("href", pa.string()), ("inner_html", pa.string())])
)


def parse_pages(pages: pa.Array) -> pa.Array:
    """Return each page's anchors as a list of ``(href, inner_html)`` structs."""
    return pa.array([parse_page(page.as_py() or "") for page in pages], _ANCHORS_TYPE)


def parse_page(html: str) -> list[tuple[str | None, str]]:
    """Return all anchors in start tag order, with their inner HTML normalized."""
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.anchors


class _AnchorParser(HTMLParser):
    """Tracks open elements and serializes the content of each anchor.

    An end tag closes every element opened after its start tag. Unmatched end tags are ignored.
    Anchors nest like any other element.
    """

    def __init__(self) -> None:
        super().__init__()
        self.anchors: list[tuple[str | None, str]] = []
        self._text: list[str] = []
        self._written: list[str] = []
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        # For each open anchor: its index in `anchors` and its content's start index in `_written`.
        self._begun: list[tuple[int, int]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if self._begun:
            self._write(_format_start_tag(tag, attributes))
        if tag == "a":
            self._begun.append((len(self.anchors), len(self._written)))
            self.anchors.append((attributes.get("href"), ""))
        if tag not in _VOID_ELEMENTS:
            self._stack.append(tag)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            innermost = self._stack.pop()
            self._open[innermost] -= 1
            if innermost == "a":
                self._write("")
                index, start = self._begun.pop()
                self.anchors[index] = self.anchors[index][0], "".join(
                    self._written[start:]
                )
            self._write(f"</{innermost}>")

    def handle_data(self, data: str) -> None:
        if self._begun:
            self._text.append(data if self.cdata_elem else escape(data, quote=False))

    def handle_comment(self, data: str) -> None:
        self._write(f"<!--{data}-->")

    def close(self) -> None:
        super().close()
        while self._begun:
            self.handle_endtag("a")

    def _write(self, markup: str) -> None:
        """Append the buffered text, followed by ``markup``, to any open anchors."""
        if not self._begun:
            return
        text, self._text = "".join(self._text), []
        if text and not text.strip(" \t\n\r\f"):
            text = "\n" if "\n" in text else " "
        self._written.append(text + markup)


def _format_start_tag(tag: str, attributes: dict[str, str]) -> str:
    attrs_html = "".join(
        f" {name}={_quote_attribute(value)}"
        for name, value in sorted(attributes.items())
    )
    return f"<{tag}{attrs_html}/>" if tag in _VOID_ELEMENTS else f"<{tag}{attrs_html}>"


def _quote_attribute(value: str) -> str:
    text = escape(value, quote=False)
    if '"' in text and "'" not in text:
        return f"'{text}'"
    return '"' + text.replace('"', "&quot;") + '"'
