"""Array expressions that extract anchors and file links from HTML.

Each page stays in a single row, so no shuffle is needed. Repeated regex groups use possessive
quantifiers, which keeps matching linear and non-recursive even on long or malformed pages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.entities import decode_entities
from landfall.tasks.html_repair import parse_pages

# Matches hrefs that link to files. ZIP is tried first, and the unescaped dots match any character.
FILE_LINK_PATTERN = r"https.*.zip|https.*.csv"

_TAG_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTES = rf"(?:[^>=]+|=\s*{_VALUE})*+"
_START_TAG = rf"<a{_TAG_NAME_END}{_ATTRIBUTES}>"
_END_TAG = rf"</a{_TAG_NAME_END}[^>]*+>"

# Markup after "<" in which anchors are ignored: comments, scripts, styles and tag attributes.
_IGNORED_MARKUP = "|".join(
    [
        r"!--.*?(?:-->|\z)",
        rf"script{_TAG_NAME_END}.*?(?:</script{_TAG_NAME_END}|\z)",
        rf"style{_TAG_NAME_END}.*?(?:</style{_TAG_NAME_END}|\z)",
        rf"[a-z]{_ATTRIBUTES}",
    ]
)

# Matches everything up to the next <a> or </a> outside ignored markup.
_CONTENT = rf"(?:[^<]+|<(?!/?a{_TAG_NAME_END})(?:{_IGNORED_MARKUP})?)*+"

# Captures a closed anchor without its end tag. The capture is empty for an unpaired tag.
_NEXT_ANCHOR = (
    rf"(?is){_CONTENT}(?:({_START_TAG}{_CONTENT}){_END_TAG}|</?a{_ATTRIBUTES}|\z)"
)

_INNER_HTML = rf"(?is)^{_START_TAG}(.*)"
_HREF = (
    rf"(?i)^<a(?:[\s/]+|(?!href[\s/=>])[^\s/=>]+|=\s*{_VALUE})*+"
    r"""href(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*))?"""
)

_ANCHORS_TYPE = "array<struct<href:string,inner_html:string>>"


def closed_anchors(html: Column) -> Column:
    """Extract a page's anchors in document order as ``(href, inner_html)`` structs.

    An anchor is included if it is outside comments, scripts and styles and is closed before the
    next one starts. ``href`` is entity-decoded and null if absent; ``inner_html`` is unmodified.
    """
    elements = F.array_remove(F.regexp_extract_all(html, F.lit(_NEXT_ANCHOR), 1), "")
    raw_anchors = F.transform(
        elements,
        lambda element: F.struct(
            F.get(F.regexp_extract_all(element, F.lit(_HREF), 1), 0).alias("href"),
            F.regexp_extract(element, _INNER_HTML, 1).alias("inner_html"),
        ),
    )
    return F.transform(
        raw_anchors, lambda a: a.withField("href", decode_entities(a["href"]))
    )


def repaired_anchors(html: Column) -> Column:
    """Extract anchors like :func:`closed_anchors`, using a lenient tree-building HTML parser.

    Unclosed anchors end with their parent element, and ``inner_html`` is serialized in normalized
    form. This requires a stack of open elements, so it runs as a Python Arrow UDF.
    """
    return F.arrow_udf(parse_pages, _ANCHORS_TYPE)(html)


def extract_file_links(anchors: Column, pattern: str = FILE_LINK_PATTERN) -> Column:
    """Return the anchors whose href matches ``pattern`` as ``(pos, url, display_name)`` structs.

    ``pos`` is the index among all anchors and ``url`` is the leftmost match. ``display_name`` is
    null if no name can be extracted.
    """
    # With (?d), only line feeds are line terminators, so "." matches CR and Unicode separators.
    regex = F.lit(f"(?d){pattern}")
    links = F.transform(
        anchors,
        lambda anchor, pos: F.struct(
            pos.alias("pos"),
            F.get(F.regexp_extract_all(anchor["href"], regex, 0), 0).alias("url"),
            display_name(anchor["inner_html"]).alias("display_name"),
        ),
    )
    return F.filter(links, lambda link: link["url"].isNotNull())


def display_name(inner_html: Column) -> Column:
    """Return the link text. If multiline, use the last line after its first ``>``, or null."""
    last_line = F.substring_index(inner_html, "\n", -1)
    tag_end = F.instr(last_line, ">")
    return F.when(~inner_html.contains("\n"), inner_html).when(
        tag_end > 0, F.substr(last_line, tag_end + 1)
    )


def filter_named_links(links: Column) -> Column:
    """Return the links with a display name. Discovery passes only these downstream."""
    return F.filter(links, lambda link: link["display_name"].isNotNull())


def nameless(links: Column) -> Column:
    """Return the links with a null display name."""
    return F.filter(links, lambda link: link["display_name"].isNull())


def deduplicate_by_url(links: Column) -> Column:
    """Keep the link with the lowest ``pos`` for each URL."""
    sortable_links = F.transform(
        links,
        lambda link: F.struct(
            *[link[f].alias(f) for f in ("url", "pos", "display_name")]
        ),
    )

    def keep_first_per_url(sorted_links: Column) -> Column:
        return F.filter(
            sorted_links,
            lambda link, i: ~link["url"].eqNullSafe(F.get(sorted_links, i - 1)["url"]),
        )

    # Passing the sorted array as a lambda argument sorts it once instead of once per element.
    return F.transform(F.array(F.sort_array(sortable_links)), keep_first_per_url)[0]
