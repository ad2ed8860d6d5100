"""Run the full ingest pipeline incrementally on pages that arrived since the last run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.discovery import (
    select_datasources,
    find_links,
    to_link_records,
    filter_by_datasources,
)
from landfall.operators.joins import prefilter_by_keys
from landfall.operators.landing import LandingRules
from landfall.operators.rejects import raise_on_reject, filter_rejected
from landfall.operators.skip import find_unrecorded_links
from landfall.plans.ingest import REJECT_EXISTING_KEYS, ingest
from landfall.runtime.sizes import measured_checkpoint
from landfall.sources.tables import read_responses, read_table
from landfall.storage.lake import Lake, Locations
from landfall.storage.versioned import ProgressMarker, VersionedTable
from landfall.streaming.inbox import process_available_batches, read_inbox
from landfall.streaming.links import PAIRS_SCHEMA


def ingest_arrived_pages(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    run_time: datetime,
    rules: LandingRules = REJECT_EXISTING_KEYS,
) -> Lake:
    """Discover and land new files from newly arrived pages, and record them in the ledger.

    Pages are expected in fetch order. The datasources, the responses, and the initial ledger and
    store are read from the tables in ``data_dir``.
    """
    lake = Lake.open(spark, Locations.below(out_dir), inherit_from=data_dir)
    active_datasources = select_datasources(read_table(spark, data_dir, "datasources"))
    downloads = read_responses(spark, data_dir, rules.path_table)
    # The ledger keeps only one name per URL, so processed (URL, name) pairs need a separate table.
    processed_links = VersionedTable(spark, f"{out_dir}/handled_links", PAIRS_SCHEMA)
    processed_links.append(lake.ledger.read(), ProgressMarker("starting ledger", 0))

    def ingest_batch(pages: DataFrame, mark: ProgressMarker) -> None:
        discovered = measured_checkpoint(
            find_links(filter_by_datasources(pages, active_datasources))
        )
        if rules.strict:
            raise_on_reject(discovered.rows)
        lake.quarantine.add("discovery", filter_rejected(discovered.rows), mark)
        known_pairs = prefilter_by_keys(processed_links.read(), discovered, ["url"])
        links = measured_checkpoint(
            find_unrecorded_links(to_link_records(discovered.rows), known_pairs)
        )
        ingest(links, downloads, lake, run_time, rules, batch=mark)
        # Commit this last, so that a replayed batch finds the same links.
        processed_links.append(links.rows, mark)

    pages = read_inbox(spark, inbox, "catalog_pages")
    process_available_batches(pages, f"{out_dir}/progress/ingest", ingest_batch)
    return lake
