"""Skip links whose url and display name are already recorded together in the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.keyed import first_per_key

# Link processing order: by queue id, or by page fetch and then position on the page.
LINK_ORDER = ("link_id", "pos")


def link_pair() -> Column:
    """Return a link's composite key as a ``pair`` struct, so null display names compare equal."""
    return F.struct("url", "display_name").alias("pair")


def queued_links(queue: DataFrame) -> DataFrame:
    """Convert queue rows to link records with the columns needed for ordering and ingestion."""
    return queue.select(
        "link_id", F.lit(0).alias("pos"), "url", "display_name", "datasource"
    )


def get_recorded_pairs(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct (url, display name) pairs, excluding null urls."""
    return ledger.where(F.col("url").isNotNull()).select(link_pair()).distinct()


def find_unrecorded_links(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the first link for each pair missing from the ledger, scanning the ledger once.

    Both sides are deduplicated by pair before the join, so repeated links do not cause skew.
    """
    keyed_links = links.select(link_pair(), *LINK_ORDER, "datasource")
    deduped = first_per_key(keyed_links, ["pair"], LINK_ORDER)
    unrecorded = deduped.join(get_recorded_pairs(ledger), "pair", "left_anti")
    return unrecorded.select(*LINK_ORDER, "pair.*", "datasource")


def get_recorded_urls(ledger: DataFrame, legacy_ledger: DataFrame) -> DataFrame:
    """Return the distinct urls in either ledger, regardless of display name."""
    return ledger.select("url").union(legacy_ledger.select("link")).dropna().distinct()
