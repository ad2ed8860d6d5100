"""Jobs that track changes to the portal's catalogue and measure ingestion coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.discovery import (
    DEFAULT_RULE,
    FETCH_ORDER,
    get_latest_pages,
    get_latest_fetches,
    filter_snapshots,
)
from landfall.operators.editions import change_type, diff_editions
from landfall.operators.ordered import Next, RunningSum, with_window_measures
from landfall.operators.skip import get_recorded_urls
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_for_parsing, read_table


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, removed or renamed between consecutive snapshots of a page.

    Only successful fetches count as snapshots, so an outage is not mistaken for a removal. A file
    takes the display name of its first link on the page. Moving a link is not a change.
    """
    listings = _read_listings(spark, data_dir)
    display_names = listings.select("fetch_id", F.inline("links")).select(
        "fetch_id", "url", F.col("display_name").alias("value")
    )
    changes = diff_editions(
        listings.drop("links"), display_names, "page_url", FETCH_ORDER, "url"
    )
    return changes.select(
        "fetch_id",
        "url",
        "page_url",
        change_type("renamed").alias("change"),
        F.col("old").alias("old_name"),
        F.col("new").alias("new_name"),
    )


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per interval of consecutive snapshots in which a page listed a file.

    ``listed_until`` is the timestamp of the first snapshot without the file, or null if it is
    still listed. A file that is removed and later relisted has a row for each interval.
    """
    listings = _read_listings(spark, data_dir)
    snapshots = with_window_measures(
        listings.drop("links"),
        ["page_url"],
        FETCH_ORDER,
        snapshot_no=RunningSum(F.lit(1)),
        next_fetched_at=Next(F.col("fetched_at")),
    )
    snapshot_urls = snapshots.join(listings.select("fetch_id", "links.url"), "fetch_id")
    occurrences = with_window_measures(
        snapshot_urls.withColumn("url", F.explode("url")),
        ["page_url", "url"],
        ["snapshot_no"],
        sighting_no=RunningSum(F.lit(1)),
    )
    # Gaps and islands: the difference between the two row numbers is constant within an interval.
    intervals = occurrences.groupBy(
        "page_url", "url", F.col("snapshot_no") - F.col("sighting_no")
    ).agg(
        F.min_by("fetch_id", "snapshot_no").alias("first_fetch_id"),
        F.min("fetched_at").alias("listed_from"),
        F.max_by("next_fetched_at", "snapshot_no").alias("listed_until"),
        F.count("*").alias("n_snapshots"),
    )
    return intervals.select(
        "page_url",
        "url",
        "first_fetch_id",
        "listed_from",
        "listed_until",
        "n_snapshots",
    )


def withdrawn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files in the ledger that are no longer listed, whose stored copy may be the only one.

    A file is withdrawn if it appears in an earlier snapshot but not in any page's latest snapshot.
    Failed fetches do not count as snapshots, so they never mark a file as withdrawn.
    """
    listings = _read_listings(spark, data_dir)
    latest_fetches = get_latest_fetches(listings).select(
        "fetch_id", F.lit(True).alias("is_current")
    )
    withdrawn = (
        listings.select("fetch_id", "fetched_at", "links.url")
        .join(latest_fetches, "fetch_id", "left")
        .withColumn("url", F.explode("url"))
        .groupBy("url")
        .agg(
            F.max("fetched_at").alias("last_listed_at"),
            F.count("is_current").alias("n_current"),
        )
        .where(F.col("n_current") == 0)
    )
    latest_downloads = (
        current_ledger(spark, data_dir)
        .groupBy("url")
        .agg(F.max("downloaded_at").alias("last_downloaded_at"))
    )
    return withdrawn.join(latest_downloads, "url").drop("n_current")


def datasource_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of listed files recorded in a ledger, per configured datasource.

    Listed files come from each page's latest snapshot. A URL counts as recorded if it is in either
    ledger, under any name or datasource. ``coverage`` is null when no files are listed.
    """
    pages = get_latest_pages(
        filter_snapshots(read_table(spark, data_dir, "catalog_pages"))
    )
    listings = checkpoint(
        pages.select("datasource", DEFAULT_RULE.named_links()["url"].alias("urls"))
    )
    recorded_urls = get_recorded_urls(
        current_ledger(spark, data_dir), read_table(spark, data_dir, "legacy_ledger")
    )
    file_counts = (
        listings.select("datasource", F.explode("urls").alias("url"))
        .distinct()
        .join(recorded_urls.withColumn("recorded", F.lit(True)), "url", "left")
        .groupBy("datasource")
        .agg(F.count("*").alias("n_listed"), F.count("recorded").alias("n_recorded"))
    )
    page_counts = listings.groupBy("datasource").agg(F.count("*").alias("n_pages"))
    return (
        read_table(spark, data_dir, "datasources")
        .select("datasource", "active")
        .join(page_counts, "datasource", "left")
        .join(file_counts, "datasource", "left")
        .fillna(0)
        .withColumn("n_pending", F.col("n_listed") - F.col("n_recorded"))
        .withColumn("coverage", F.try_divide("n_recorded", "n_listed"))
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each snapshot with the first link per URL, checkpointed to parse the HTML only once."""
    pages = filter_snapshots(read_for_parsing(spark, data_dir, "catalog_pages"))
    links = DEFAULT_RULE.distinct_links().alias("links")
    return checkpoint(pages.select("page_url", *FETCH_ORDER, "datasource", links))
