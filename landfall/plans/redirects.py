"""Redirect chain resolution and detection of URLs that are aliases of the same file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.graphs import connected_components, follow
from landfall.operators.joins import lookup
from landfall.operators.keyed import last_per_key
from landfall.operators.skip import get_recorded_urls
from landfall.plans.queue import new_links_by_url
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_table

MAX_HOPS = 30
PERMANENT_STATUSES = (301, 308)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each URL's latest redirect to its final URL, for at most 30 hops.

    The outcome is ``resolved``, ``broken`` (a hop has no target), ``loop`` or ``too_long``.
    """
    redirects = read_table(spark, data_dir, "redirects").drop("status")
    hops = last_per_key(redirects, ["url"], ["seen_at", "hop_id"])
    # Follow one extra hop to distinguish chains that end at the limit from those that exceed it.
    chains = follow(hops.select("url", "target_url").toDF("node", "next"), MAX_HOPS + 1)

    chain_length = F.array_size("trail")
    # Each URL has one outgoing edge, so no new URL can appear after the first repeat.
    n_distinct_urls = F.array_size(
        F.array_distinct(F.array_prepend("trail", F.col("node")))
    )
    n_hops = F.least(chain_length, n_distinct_urls)
    last_url = F.element_at("trail", -1)
    outcome = (
        F.when(n_hops > MAX_HOPS, "too_long")
        .when(n_distinct_urls <= chain_length, "loop")
        .when(last_url.isNull(), "broken")
        .otherwise("resolved")
    )
    return chains.withColumn("outcome", outcome).select(
        F.col("node").alias("url"),
        "outcome",
        F.when(F.col("outcome") == "resolved", last_url).alias("final_url"),
        F.least(n_hops, F.lit(MAX_HOPS)).alias("n_hops"),
    )


def redirected_to_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued URLs that are in neither ledger but redirect to a URL recorded in one.

    The skip rule checks only the queued URL, so these files would be downloaded again.
    """
    resolved = resolve_redirects(spark, data_dir).where(F.col("outcome") == "resolved")
    unrecorded = new_links_by_url(spark, data_dir).select("url", "link_id")
    recorded = get_recorded_urls(
        current_ledger(spark, data_dir), read_table(spark, data_dir, "legacy_ledger")
    ).toDF("final_url")
    links = unrecorded.join(resolved, "url")
    matched = lookup(
        links, recorded, ["final_url"], spread_by=["link_id"], how="left_semi"
    )
    return matched.select("url", "link_id", "final_url", "n_hops")


def url_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs connected by permanent redirects and count the recorded URLs in each group.

    More than one recorded URL in a group means the same file was downloaded more than once.
    """
    permanent_redirects = read_table(spark, data_dir, "redirects").where(
        F.col("status").isin(*PERMANENT_STATUSES) & F.col("target_url").isNotNull()
    )
    components = connected_components(
        permanent_redirects.select("url", "target_url").toDF("a", "b")
    )
    components = components.withColumnRenamed("node", "url")
    recorded = current_ledger(spark, data_dir).select("url").distinct()
    groups = (
        components.join(recorded.withColumn("recorded", F.lit(True)), "url", "left")
        .groupBy("root")
        .agg(
            F.min("url").alias("group_url"),
            F.count("*").alias("group_size"),
            F.count("recorded").alias("n_recorded"),
        )
    )
    return lookup(components, groups, ["root"], spread_by=["url"]).drop("root")
