"""Tests for the side outputs that link discovery jobs write in addition to their result."""

import pytest

from landfall.operators.skip import find_unrecorded_links
from landfall.plans.discovery import (
    discover_links,
    discover_links_repaired_html,
    discover_links_strict,
    read_stored_links,
)
from landfall.plans.outputs import get_quarantine
from landfall.storage.versioned import read_saved_table
from tests.brute_force import pages as brute_pages
from tests.support import anchor, load_tables, page, values

A = "https://x.example/a.zip"
B = "https://x.example/b.csv"
PAGES = [
    page(1, anchor(A) + anchor(B, "\nnameless")),
    page(2, anchor(A), status=503),
    page(3, anchor(B) * 2, datasource="schools"),
]


def test_links_rejects_and_counts_are_written_idempotently(spark, tables, out):
    data_dir = tables(catalog_pages=PAGES)
    for _ in range(2):
        discover_links(spark, data_dir, out)
    links_df = read_stored_links(spark, f"{out}/links")
    assert values(links_df, "fetch_id", "pos") == [(1, 0), (3, 0), (3, 1)]
    assert values(read_saved_table(spark, f"{out}/link_counts")) == [
        ("census", 1, 2),
        ("schools", 2, 0),
    ]
    assert values(
        get_quarantine(spark, out).read("discovery"), "fetch_id", "url", "reason"
    ) == [
        (1, B, "no_display_name"),
        (2, None, "bad_status"),
    ]


def test_strict_discovery_stores_links_from_valid_pages_only(spark, tables, out):
    discover_links_strict(spark, tables(catalog_pages=PAGES), out)
    assert values(read_stored_links(spark, f"{out}/links"), "fetch_id", "pos") == [
        (3, 0),
        (3, 1),
    ]


def test_repair_finds_unclosed_anchors_and_normalizes_display_names(spark, tables):
    html = f'<li><a href="{A}">Open</li>' + anchor(B, "<B>pr&eacute;via</B>")
    links_df = discover_links_repaired_html(
        spark, tables(catalog_pages=[page(1, html)])
    )
    assert values(links_df) == [
        (1, 0, "census", A, "Open"),
        (1, 1, "census", B, "<b>prévia</b>"),
    ]


def test_repair_preserves_well_formed_links(spark, sample_dir):
    columns = ("fetch_id", "url", "display_name")
    well_formed_links = {
        tuple(link[name] for name in columns)
        for link in brute_pages.discover_links(load_tables(sample_dir))
        if "&" not in link["display_name"]
    }
    assert well_formed_links < set(
        values(discover_links_repaired_html(spark, sample_dir), *columns)
    )


def test_repaired_names_match_ledger_with_nested_anchors(spark, tables):
    html = f'<p><a href="{A}">2022 <A HREF={B}>2023</a> data</p>more'
    links_df = discover_links_repaired_html(
        spark, tables(catalog_pages=[page(1, html)])
    )
    ledger_rows = [(A, f'2022 <a href="{B}">2023</a> data'), (B, "2023")]
    ledger_df = spark.createDataFrame(ledger_rows, ["url", "display_name"])
    assert links_df.count() == 2
    assert find_unrecorded_links(
        links_df.withColumnRenamed("fetch_id", "link_id"), ledger_df
    ).isEmpty()


def test_read_stored_links_raises_when_table_is_missing(spark, out):
    with pytest.raises(FileNotFoundError):
        read_stored_links(spark, out)
