"""Run planning from the link queue: new links, skipped links and target object keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.names import basename, file_format, object_key
from landfall.functions.responses import is_successful_download
from landfall.functions.times import month_start
from landfall.operators.joins import lookup, prefilter_by_keys
from landfall.operators.keyed import first_n_per_key, first_per_key
from landfall.operators.skip import (
    link_pair,
    queued_links,
    get_recorded_urls,
    find_unrecorded_links,
)
from landfall.runtime.sizes import measured_checkpoint
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_table


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated queued links that are not yet in the ledger.

    Links are matched exactly on URL and display name, so a recorded URL with a different name is
    new. Deduplication keeps the row with the lowest ``link_id``.
    """
    links = queued_links(read_table(spark, data_dir, "link_queue"))
    return find_unrecorded_links(links, current_ledger(spark, data_dir)).drop("pos")


def seen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued links that a run skips, with a summary of their ledger records.

    ``n_records`` counts the ledger rows matching the link's URL and name, and
    ``last_downloaded_at`` is their latest timestamp.
    """
    links = (
        read_table(spark, data_dir, "link_queue")
        .select("link_id", link_pair())
        .distinct()
    )
    ledger_stats = (
        current_ledger(spark, data_dir)
        .groupBy(link_pair())
        .agg(
            F.count("*").alias("n_records"),
            F.max("downloaded_at").alias("last_downloaded_at"),
        )
    )
    matched = lookup(links, ledger_stats, ["pair"], spread_by=["link_id"], how="inner")
    return matched.select("link_id", "pair.*", "n_records", "last_downloaded_at")


def new_links_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued URLs missing from both the current and legacy ledgers, matching on URL only.

    Each URL is returned with its first link and the number of links that reference it.
    """
    links = read_table(spark, data_dir, "link_queue").drop("queued_at").distinct()
    first_links = first_per_key(
        links, ["url"], ["link_id"], F.count("*").alias("n_links")
    )
    recorded_urls = get_recorded_urls(
        current_ledger(spark, data_dir), read_table(spark, data_dir, "legacy_ledger")
    )
    return first_links.join(recorded_urls, "url", "left_anti")


def renamed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that will be downloaded again only because of a rename, with their old names.

    These are the new links whose URL is already in the ledger. A change in case, whitespace or
    Unicode normalization form counts as a rename.
    """
    unrecorded = measured_checkpoint(new_links(spark, data_dir))
    recorded_names = (
        prefilter_by_keys(current_ledger(spark, data_dir), unrecorded, ["url"])
        .groupBy("url", "display_name")
        .agg(F.max("downloaded_at").alias("downloaded_at"))
        .join(unrecorded.rows.select("url").distinct(), "url")
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_set("display_name")).alias("recorded_names"),
            F.max("downloaded_at").alias("last_downloaded_at"),
        )
    )
    renamed = lookup(
        unrecorded.rows, recorded_names, ["url"], spread_by=["link_id"], how="inner"
    )
    return renamed.select(
        "link_id", "url", "display_name", "recorded_names", "last_downloaded_at"
    )


def link_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each queued link to the plain or archive branch and derive keys for plain files.

    A URL containing ``.csv`` anywhere is plain, even ``a.csv.zip``. Archives have a null
    ``object_key`` because their keys are derived from their members.
    """
    format_col = file_format("url")
    filename = basename("url")
    routed = read_table(spark, data_dir, "link_queue").select(
        "link_id",
        format_col.alias("file_format"),
        filename.alias("filename"),
        F.when(format_col == "csv", object_key("datasource", filename)).alias(
            "object_key"
        ),
    )
    return routed.distinct()


def cross_listed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs queued under multiple datasources, listing the datasources with no ledger record.

    The skip rule ignores the datasource, so only the first datasource gets a copy of the file.
    """
    listings = (
        read_table(spark, data_dir, "link_queue")
        .groupBy("url", "datasource")
        .agg(F.min("link_id").alias("link_id"))
    )
    recorded = current_ledger(spark, data_dir).select("url", "datasource").distinct()
    unrecorded_datasource = F.when(F.col("recorded").isNull(), F.col("datasource"))
    return (
        listings.join(
            recorded.withColumn("recorded", F.lit(True)), ["url", "datasource"], "left"
        )
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_list("datasource")).alias("queued_under"),
            F.min_by("datasource", "link_id").alias("first_datasource"),
            F.sort_array(F.collect_list(unrecorded_datasource)).alias(
                "unrecorded_under"
            ),
        )
        .where(F.array_size("queued_under") > 1)
    )


def replay_monthly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly runs from an empty ledger, counting skipped, new and re-downloaded links.

    A link is skipped if it was in the ledger at the start of the month. Otherwise it succeeds if
    its URL has a successful download that month in a supported format. The last successful link for
    a URL overwrites its name in the ledger, so a link with the old name is downloaded again if it
    reappears.

    URLs are independent, so each URL's months are folded in a single pass instead of running one
    Spark job per month.
    """
    links = checkpoint(_read_monthly_links(spark, data_dir))
    monthly_counts = links.groupBy("url", "run_month", "can_succeed").agg(
        F.count("*").alias("n_links")
    )
    recorded_names = _get_names_at_month_start(links)
    skip_candidates = links.select(
        "url", "run_month", F.col("name").alias("held"), F.lit(1).alias("skips")
    )
    runs = monthly_counts.join(recorded_names, ["url", "run_month"]).join(
        skip_candidates, ["url", "run_month", "held"], "left"
    )

    n_attempted = F.col("n_links") - F.zeroifnull("skips")
    is_new = F.col("can_succeed") & F.col("held").isNull()
    is_redownload = F.col("can_succeed") & F.col("held").isNotNull()
    totals = runs.groupBy("run_month").agg(
        F.count("skips").alias("n_skipped"),
        F.sum(F.when(~F.col("can_succeed"), n_attempted).otherwise(0)).alias(
            "n_failed"
        ),
        F.sum(F.when(is_new, n_attempted).otherwise(0)).alias("n_new"),
        F.sum(F.when(is_redownload, n_attempted).otherwise(0)).alias("n_again"),
        F.count_if(is_new).alias("n_added"),
    )
    # The unpartitioned window is safe because there is only one row per calendar month.
    n_ledger = F.sum("n_added").over(Window.orderBy("run_month"))
    return totals.withColumn("n_ledger", n_ledger).drop("n_added")


def _read_monthly_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links per month. ``name`` is a struct so comparisons are null-safe."""
    successful_downloads = (
        read_table(spark, data_dir, "downloads")
        .where(is_successful_download() & (file_format("url") != "unsupported"))
        .select("url", month_start("fetched_at").alias("run_month"))
        .distinct()
    )
    return (
        read_table(spark, data_dir, "link_queue")
        .groupBy(
            "url",
            month_start("queued_at").alias("run_month"),
            F.struct("display_name").alias("name"),
        )
        .agg(F.min("link_id").alias("link_id"))
        .transform(
            lookup,
            successful_downloads.withColumn("can_succeed", F.lit(True)),
            ["url", "run_month"],
            spread_by=["link_id"],
        )
        .fillna(False)
    )


def _get_names_at_month_start(links: DataFrame) -> DataFrame:
    """Return each URL's ledger name (``held``) at the start of each month in which it was queued.

    At most one link per URL and month is skipped, so the last two determine the resulting name.
    """
    last_two = first_n_per_key(
        links, ["url", "run_month"], [F.desc("link_id")], 2, "rank"
    )

    def get_name_at_rank(rank: int) -> Column:
        return F.max(
            F.when(F.col("can_succeed") & (F.col("rank") == rank), F.col("name"))
        )

    def append_month_end_name(names: Column, month: Column) -> Column:
        previous_name = F.element_at(names, -1)
        new_name = F.when(
            month["last"] == previous_name, month["second_last"]
        ).otherwise(month["last"])
        return F.array_append(names, F.coalesce(new_name, previous_name))

    initial_names = F.array(F.lit(None).cast(links.schema["name"].dataType))
    return (
        last_two.groupBy("url", "run_month")
        .agg(
            get_name_at_rank(1).alias("last"), get_name_at_rank(2).alias("second_last")
        )
        .groupBy("url")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("run_month", "last", "second_last"))
            ).alias("m")
        )
        .withColumn("held", F.aggregate("m", initial_names, append_month_end_name))
        .select(
            "url",
            F.inline(F.arrays_zip(F.col("m.run_month").alias("run_month"), "held")),
        )
    )
