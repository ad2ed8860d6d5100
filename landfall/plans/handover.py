"""Ingest jobs that consume the output of an upstream job or an external tool."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.landing import LandingRules
from landfall.operators.skip import find_unrecorded_links
from landfall.plans.discovery import discover_links, read_stored_links
from landfall.plans.ingest import REJECT_EXISTING_KEYS, ingest, ingest_queue
from landfall.plans.outputs import DEFAULT_RUN_TIME, resolve_output_folder
from landfall.runtime.folders import HadoopFolder
from landfall.sources.ledgers import read_any_ledger
from landfall.sources.tables import read_responses, read_table
from landfall.storage.lake import Lake, Locations
from landfall.storage.ledger import Ledger


def ingest_discovered_links(
    spark: SparkSession,
    links_path: str,
    data_dir: str,
    lake: Lake,
    run_time: datetime,
    rules: LandingRules = REJECT_EXISTING_KEYS,
) -> DataFrame:
    """Ingest the link records that discovery wrote to ``links_path`` and return the recorded files.

    Catalog pages are not read. All records are considered regardless of fetch age, ordered by fetch
    and position on the page.
    """
    records = read_stored_links(spark, links_path).withColumnRenamed(
        "fetch_id", "link_id"
    )
    links = find_unrecorded_links(records, lake.ledger.read())
    downloads = read_responses(spark, data_dir, rules.path_table)
    return ingest(links, downloads, lake, run_time, rules).landed


def ingest_stored_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run discovery and then ingestion as two jobs that share only the stored link records.

    Returns the landed files, each with the fetch ID and page position of its source link.
    """
    output_root = resolve_output_folder(spark, out_dir)
    discover_links(spark, data_dir, output_root)
    lake = Lake.open(spark, Locations.below(output_root), inherit_from=data_dir)
    ingest_discovered_links(spark, f"{output_root}/links", data_dir, lake, run_time)
    link_cols = F.col("link_id").alias("fetch_id"), "pos", "datasource", "url"
    return lake.store.files().select(
        "object_key", *link_cols, "filename", "n_bytes", "sha256"
    )


def import_ledger(
    ledger: Ledger, external_path: str, file_format: str = "parquet"
) -> None:
    """Import all records from an external ledger that uses either schema or a mix of both.

    The source folder is not modified. Importing it again adds only its new records.
    """
    records = read_any_ledger(ledger.spark, external_path, file_format)
    ledger.adopt(records, source=HadoopFolder(ledger.spark, external_path).uri())


def migrate_and_ingest(
    spark: SparkSession,
    external_path: str,
    data_dir: str,
    locations: Locations,
    run_time: datetime,
    rules: LandingRules = REJECT_EXISTING_KEYS,
) -> Lake:
    """Import an external ledger in place of ``file_ledger``, then ingest the unrecorded links."""
    lake = Lake.at(spark, locations, read_table(spark, data_dir, "bronze_objects"))
    import_ledger(lake.ledger, external_path)
    ingest_queue(spark, data_dir, lake, run_time, rules)
    return lake
