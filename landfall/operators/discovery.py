"""Extract link records from fetched catalogue pages."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.anchors import (
    FILE_LINK_PATTERN,
    closed_anchors,
    extract_file_links,
    deduplicate_by_url,
    filter_named_links,
)
from landfall.functions.responses import is_status_ok
from landfall.operators.joins import lookup, filter_by_ids
from landfall.operators.keyed import last_per_key
from landfall.operators.rejects import accepted
from landfall.runtime.sizes import Measured, measured_checkpoint

FETCH_ORDER = ("fetched_at", "fetch_id")

# Sentinel ``pos`` for page-level findings.
WHOLE_PAGE_POS = -1


@dataclass(frozen=True)
class LinkRule:
    """Defines how anchors are parsed from a page and which of them count as file links."""

    pattern: str = FILE_LINK_PATTERN
    anchors: Callable[[Column], Column] = closed_anchors

    def links(self) -> Column:
        """Extract the matching anchors from ``html``, including those without a display name."""
        return extract_file_links(self.anchors(F.col("html")), self.pattern)

    def named_links(self) -> Column:
        """Extract the links in ``html`` that have a display name, which discovery passes downstream."""
        return filter_named_links(self.links())

    def distinct_links(self) -> Column:
        """Deduplicate the named links in ``html`` by URL, keeping the first occurrence."""
        return deduplicate_by_url(self.named_links())


DEFAULT_RULE = LinkRule()


def find_links(pages: DataFrame, rule: LinkRule = DEFAULT_RULE) -> DataFrame:
    """Return one finding per file link and per failed page, in a single pass with no shuffle.

    Failed pages and links without a display name have a rejection ``reason``.
    """
    is_failed = ~is_status_ok()
    findings = pages.select(
        "fetch_id",
        "datasource",
        is_failed.alias("failed"),
        F.inline_outer(F.when(~is_failed, rule.links())),
    ).where(F.col("failed") | F.col("url").isNotNull())
    reason = F.when(F.col("failed"), reasons.BAD_STATUS).when(
        F.col("display_name").isNull(), reasons.NO_DISPLAY_NAME
    )
    return findings.select(
        "fetch_id",
        F.coalesce("pos", F.lit(WHOLE_PAGE_POS)).alias("pos"),
        "datasource",
        "url",
        "display_name",
        reason.alias("reason"),
    )


def to_link_records(findings: DataFrame) -> DataFrame:
    """Convert accepted findings to ingest link records, whose sort key is fetch ID and position."""
    return accepted(findings).withColumnRenamed("fetch_id", "link_id")


def count_links_per_datasource(findings: DataFrame) -> DataFrame:
    """Count the accepted links and rejected findings for each datasource."""
    return findings.groupBy("datasource").agg(
        F.count_if(F.col("reason").isNull()).alias("n_links"),
        F.count("reason").alias("n_rejected"),
    )


def filter_snapshots(pages: DataFrame) -> DataFrame:
    """Return the valid page snapshots: fetches with status 200 and non-null, possibly empty, HTML."""
    return pages.where(is_status_ok() & F.col("html").isNotNull())


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the ID and datasource of the latest fetch per ``page_url``, without shuffling HTML."""
    fetch_metadata = pages.select("page_url", *FETCH_ORDER, "datasource")
    return last_per_key(fetch_metadata, ["page_url"], FETCH_ORDER)


def get_latest_pages(
    pages: DataFrame, datasources: Measured | None = None
) -> DataFrame:
    """Return the full latest row for each page, optionally filtering those rows to ``datasources``."""
    latest = get_latest_fetches(pages)
    if datasources is not None:
        latest = filter_by_datasources(latest, datasources)
    return filter_by_ids(pages, latest.select("fetch_id"))


def select_datasources(
    datasources: DataFrame, names: Sequence[str] | None = None
) -> Measured:
    """Select configured datasources by name, defaulting to the active ones."""
    is_selected = F.col("active") if names is None else F.col("datasource").isin(*names)
    return measured_checkpoint(datasources.where(is_selected).select("datasource"))


def filter_by_datasources(pages: DataFrame, datasources: Measured) -> DataFrame:
    """Return the pages fetched for any of the given datasources."""
    return lookup(
        pages, datasources, ["datasource"], spread_by=["fetch_id"], how="left_semi"
    )
