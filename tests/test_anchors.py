"""Tests for HTML anchor and link extraction. All pages are synthetic and most are malformed."""

import html
from html.entities import html5

from pyspark.sql import functions as F

from landfall.functions.anchors import (
    closed_anchors,
    extract_file_links,
    deduplicate_by_url,
    repaired_anchors,
)
from landfall.functions.entities import decode_entities
from tests.support import anchor

ZIP = "https://x.example/a.zip"


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


def links(text):
    return extract_file_links(closed_anchors(text))


def test_extracts_closed_anchors(spark):
    expected = {
        None: None,
        "": [],
        "<a>x</a><a href>y</a><a href=''></a>": [(None, "x"), ("", "y"), ("", "")],
        "<A\nHREF = 'u'\n>x</A >": [("u", "x")],
        "<a href=u/v>x</a>": [("u/v", "x")],
        '<a href=" u ">x</a>': [(" u ", "x")],
        '<a href="it\'s">x</a><a href=\'"u"\'>y</a>': [("it's", "x"), ('"u"', "y")],
        '<a data-href="no" hreflang=pt title="href=no >" href="u">x</a>': [("u", "x")],
        '<a class="c"href="u">x</a>': [("u", "x")],
        "<a title=it's href=u>x's</a>": [("u", "x's")],
        '<abbr href="u">x</abbr><article>y</article></a>': [],
        '<a href="open">x<a href="u">y</a></a>': [("u", "y")],
        '<a href="u">x<abbr>y</abbr>&amp;\n</a>': [("u", "x<abbr>y</abbr>&amp;\n")],
        '<a href="u">x<!-- </a><a> -->y</a>': [("u", "x<!-- </a><a> -->y")],
        "<!-- <a>x</a> --><SCRIPT a=b><a>x</a></script ><style><a>x</a></style>": [],
        "<script>'<!--'</script><a>x</a><!-- <script> --><a>y</a>": [
            (None, "x"),
            (None, "y"),
        ],
        '<img alt="<a href=no>x</a>"> 1 < 2 <a>y</a>': [(None, "y")],
        "<a>x</a><!-- cut <a>y</a>": [(None, "x")],
        "<a>x</a><script> cut <a>y</a>": [(None, "x")],
        '<a>x</a><a href="cut': [(None, "x")],
    }
    assert evaluate_expression(spark, closed_anchors, expected) == expected


def test_extracts_urls_matching_default_pattern(spark):
    expected = {
        f"/go?u={ZIP}&amp;t=1": ZIP,
        "https://x/a.csv?b=.zip&z": "https://x/a.csv?b=.zip",
        "https://x/a.zip.csv": "https://x/a.zip",
        "https://x/foozip": "https://x/foozip",
        "https://x/\ra.zip": "https://x/\ra.zip",
        "https://x/\N{LINE SEPARATOR}a.zip": "https://x/\N{LINE SEPARATOR}a.zip",
        "https://x/\na.zip": None,
        "https://x/A.ZIP": None,
        "http://x/a.zip": None,
        "httpszip": None,
    }
    actual = evaluate_expression(
        spark, lambda text: F.get(links(text), 0)["url"], map(anchor, expected)
    )
    assert actual == {anchor(href): url for href, url in expected.items()}


def test_extracts_display_names(spark):
    expected = {
        "": "",
        " T <b>q</b> ": " T <b>q</b> ",
        "a\rb": "a\rb",
        "\n <span>T</span>": "T</span>",
        "<b>\nT</b>": "",
        "<b>T</b>\n T": None,
    }
    pages = {anchor(ZIP, inner_html): name for inner_html, name in expected.items()}
    assert (
        evaluate_expression(spark, lambda text: links(text)[0]["display_name"], pages)
        == pages
    )


def test_deduplication_keeps_first_link_per_url_with_custom_pattern(spark):
    page = (
        anchor("b.pdf", "first")
        + anchor(ZIP)
        + anchor("a.pdf")
        + anchor("b.pdf", "again")
    )
    actual = evaluate_expression(
        spark,
        lambda t: deduplicate_by_url(extract_file_links(closed_anchors(t), ".*pdf")),
        [page],
    )
    assert actual[page] == [("a.pdf", 2, "name"), ("b.pdf", 0, "first")]


def test_decodes_all_named_entities(spark):
    texts = [f"a&{name} b" for name in html5]
    assert evaluate_expression(spark, decode_entities, texts) == {
        text: html.unescape(text) for text in texts
    }


def test_handles_numeric_and_ambiguous_entities(spark):
    numeric_entities = [
        "&#47;&#x2F;&#X2f&#0047z",
        "&#x1F4C1;",
        "&#128;&#129;",
        "&#0;&#xD800;&#x110000;",
    ]
    expected = {
        text: html.unescape(text)
        for text in [*numeric_entities, "&#99999999999999999999;"]
    }
    expected |= {"&amp;lt;": "&lt;", "&&amp&": "&&&"}
    expected |= {
        text: text for text in ["?a=1&copy=2", "&ampx", "&nosuch;", "&#;&#x;", "", None]
    }
    assert evaluate_expression(spark, decode_entities, expected) == expected


def test_large_pages_are_fully_parsed(spark):
    n = 200_000
    pages = {
        anchor(ZIP) * n: n,
        '<a href="open">' * n + anchor(ZIP): 1,
        anchor(ZIP, "<b>x</b>" * n): 1,
        f'<a {"k=v " * n} href="{ZIP}">x</a>': 1,
        anchor(ZIP) + "<!--" * n: 1,
        anchor(ZIP) + "<a " * n: 1,
        "<" * n + anchor(ZIP): 1,
    }
    link_counts = evaluate_expression(
        spark, lambda text: F.array_size(links(text)), pages
    )
    assert [link_counts[page] for page in pages] == list(pages.values())


def test_repaired_anchors(spark):
    expected = {
        None: [],
        '<li><a href="u">x</li><li>y</li>': [("u", "x")],
        '<a href="u">x<b>y<a href="v">z': [
            ("u", 'x<b>y<a href="v">z</a></b>'),
            ("v", "z"),
        ],
        "<a>pr&eacute;via&nbsp;&amp; a & b &#60; c</a>": [
            (None, "prévia\xa0&amp; a &amp; b &lt; c")
        ],
        "<a><IMG SRC=i.png alt='a \"b\"' ismap><BR/></a>": [
            (None, '<img alt=\'a "b"\' ismap="" src="i.png"/><br/>')
        ],
        "<a><b>x</i></a>": [(None, "<b>x</b>")],
        "<a>\n   <b>x</b>   </a>": [(None, "\n<b>x</b> ")],
        "<a>  < 2</a>": [(None, "  &lt; 2")],
        '<a href="no" href="u">x<!-- c --></a>': [("u", "x<!-- c -->")],
        "<script><a>x</a></script><!-- <a>y</a> -->": [],
    }
    assert evaluate_expression(spark, repaired_anchors, expected) == expected
