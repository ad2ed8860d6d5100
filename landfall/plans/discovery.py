"""Jobs that extract file links from fetched catalogue pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.anchors import closed_anchors, nameless, repaired_anchors
from landfall.functions.names import file_format
from landfall.functions.responses import is_status_ok
from landfall.functions.times import month_start
from landfall.operators.discovery import (
    DEFAULT_RULE,
    LinkRule,
    select_datasources,
    get_latest_pages,
    find_links,
    count_links_per_datasource,
)
from landfall.operators.rejects import accepted, filter_rejected
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.runtime.workspace import checkpoint
from landfall.schemas import INT, LONG, STRING, schema
from landfall.sources.tables import read_for_parsing, read_table
from landfall.storage.versioned import VersionedTable, save_table

log = logging.getLogger(__name__)

_FINDINGS_SCHEMA = schema(
    fetch_id=LONG,
    pos=INT,
    datasource=STRING,
    url=STRING,
    display_name=STRING,
    reason=STRING,
)


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all anchors from every page, including failed fetches, as input for any link rule.

    ``pos`` is the anchor's index on its page. See :func:`closed_anchors` for the matching rules.
    """
    pages = read_for_parsing(spark, data_dir, "catalog_pages")
    anchors = F.posexplode(closed_anchors(F.col("html"))).alias("pos", "anchor")
    return pages.select("fetch_id", anchors).select("fetch_id", "pos", "anchor.*")


def discover_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LinkRule = DEFAULT_RULE,
) -> DataFrame:
    """Extract link records for the zip and csv files listed on the pages.

    Results are written once to ``links``, partitioned by ``reason``. Counts per datasource are
    written to ``link_counts``. Failed pages and links without a display name are quarantined.
    Returns the stored records, as :func:`read_stored_links` reads them.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    links = find_links(read_for_parsing(spark, data_dir, "catalog_pages"), rule)
    table = _link_table(spark, f"{output_dir}/links")
    stored_links = table.read(table.rewrite(lambda _: links))
    get_quarantine(spark, output_dir).add("discovery", filter_rejected(stored_links))
    save_table(count_links_per_datasource(stored_links), f"{output_dir}/link_counts")
    log.info("links found per datasource are in %s/link_counts", output_dir)
    return accepted(stored_links)


def read_stored_links(spark: SparkSession, path: str) -> DataFrame:
    """Read the link records a discovery job wrote to ``path``. Raises if there is no commit."""
    table = _link_table(spark, path)
    if not table.commit().version:
        raise FileNotFoundError(f"no link records have been stored at {path}")
    return accepted(table.read())


def discover_links_repaired_html(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run :func:`discover_links` for ledgers whose display names came from a lenient HTML parser.

    Unclosed anchors are included, and link text is normalised to match that parser's output:
    lower-case tags, sorted attributes and no entities except ``&amp;``, ``&lt;`` and ``&gt;``.
    Otherwise, every link whose raw text differs from the ledger would be downloaded again.

    An unclosed anchor extends to the end of its parent element or the page. Unlike in a browser, a
    later anchor does not close it, but becomes part of its name and is also a separate link.
    """
    return discover_links(spark, data_dir, out_dir, LinkRule(anchors=repaired_anchors))


def discover_links_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Discover links, rejecting the whole page on a bad status or any missing display name.

    Writes the link records of valid pages to ``links`` and returns a validation result per fetch.
    """
    pages = read_for_parsing(spark, data_dir, "catalog_pages")
    failed_pos = F.get(nameless(F.col("links")), 0)["pos"]
    verdict = (
        F.when(~is_status_ok(), reasons.BAD_STATUS)
        .when(F.col("failed_pos").isNotNull(), reasons.NO_DISPLAY_NAME)
        .otherwise("ok")
    )
    classified_pages = checkpoint(
        pages.withColumn("links", F.when(is_status_ok(), DEFAULT_RULE.links()))
        .withColumn("failed_pos", failed_pos)
        .select(
            "fetch_id", "datasource", "links", "failed_pos", verdict.alias("verdict")
        )
    )
    is_valid = F.col("verdict") == "ok"
    valid_links = classified_pages.where(is_valid).select(
        "fetch_id", "datasource", F.inline("links")
    )
    save_table(
        valid_links.select("fetch_id", "pos", "datasource", "url", "display_name"),
        f"{resolve_output_folder(spark, out_dir)}/links",
    )
    n_written = F.zeroifnull(F.when(is_valid, F.array_size("links"))).cast("long")
    return classified_pages.select(
        "fetch_id", "verdict", "failed_pos", n_written.alias("n_released")
    )


def discovery_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine failed pages, links without a display name, and links with unsupported formats.

    A failed page produces one row with ``pos`` -1. The ingest job cannot route a link whose URL
    matches the link pattern but contains neither ``.csv`` nor ``.zip``, e.g. ``https://x/foozip``.
    """
    links = find_links(read_for_parsing(spark, data_dir, "catalog_pages"))
    format_reason = F.when(
        file_format("url") == "unsupported", reasons.UNSUPPORTED_FORMAT
    )
    rejects = filter_rejected(
        links.withColumn("reason", F.coalesce("reason", format_reason))
    )
    quarantine = get_quarantine(spark, resolve_output_folder(spark, out_dir))
    quarantine.add("discovery", rejects)
    return quarantine.read("discovery").drop("display_name")


def discovery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, failed and empty pages, plus links and files, per datasource and month.

    ``n_links`` counts all links and ``n_urls`` counts distinct URLs. A page is empty if it returned
    status 200 but has no links, which often means that its layout has changed.
    """
    urls = F.when(is_status_ok(), DEFAULT_RULE.named_links()["url"])
    page_links = read_for_parsing(spark, data_dir, "catalog_pages").select(
        "datasource",
        month_start("fetched_at").alias("run_month"),
        is_status_ok().alias("ok"),
        F.posexplode_outer(urls).alias("place", "url"),
    )
    return page_links.groupBy("datasource", "run_month").agg(
        F.count_if(F.zeroifnull("place") == 0).alias("n_pages"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.count_if(F.col("ok") & F.col("url").isNull()).alias("n_empty"),
        F.count("url").alias("n_links"),
        F.count_distinct("url").alias("n_urls"),
    )


def page_link_lists(spark: SparkSession, data_dir: str, pick: int = 1) -> DataFrame:
    """Return the ordered download URLs from each page's latest fetch, for active datasources.

    Pages whose latest fetch failed are excluded. The link at the 0-based index ``pick`` is also
    returned as ``picked_url`` and ``picked_name``, which are null if the index is out of range.
    """
    pages = read_table(spark, data_dir, "catalog_pages")
    active_datasources = select_datasources(read_table(spark, data_dir, "datasources"))
    links = F.col("links")
    return (
        get_latest_pages(pages, active_datasources)
        .where(is_status_ok())
        .withColumn("links", F.coalesce(DEFAULT_RULE.named_links(), F.array()))
        .select(
            "page_url",
            "fetch_id",
            "datasource",
            F.array_size(links).cast("long").alias("n_links"),
            links["url"].alias("urls"),
            F.get(links, pick)["url"].alias("picked_url"),
            F.get(links, pick)["display_name"].alias("picked_name"),
        )
    )


def _link_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, _FINDINGS_SCHEMA, partition_by=["reason"])
