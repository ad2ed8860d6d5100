"""The end-to-end monthly pipeline: discover links, land and record new files, report metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.discovery import (
    DEFAULT_RULE,
    LinkRule,
    select_datasources,
    get_latest_pages,
    find_links,
    to_link_records,
)
from landfall.operators.joins import prefilter_by_keys
from landfall.operators.landing import LandingRules
from landfall.operators.rejects import raise_on_reject, filter_rejected
from landfall.operators.skip import find_unrecorded_links
from landfall.plans.ingest import REJECT_EXISTING_KEYS, IngestResult, ingest
from landfall.plans.outputs import DEFAULT_RUN_TIME, resolve_output_folder
from landfall.runtime.sizes import measured_checkpoint
from landfall.sources.tables import read_responses, read_table
from landfall.storage.lake import Lake, Locations
from landfall.storage.ledger import Ledger
from landfall.storage.versioned import save_table


def run_monthly(
    spark: SparkSession,
    data_dir: str,
    locations: Locations,
    run_time: datetime,
    datasources: Sequence[str] | None = None,
    *,
    link_rule: LinkRule = DEFAULT_RULE,
    rules: LandingRules = REJECT_EXISTING_KEYS,
) -> DataFrame:
    """Ingest new links from the latest pages of ``datasources`` (default: all active ones).

    All datasources are processed in one plan. Unless ``rules.strict`` is set, a failed page, link
    or archive is quarantined without failing the run.

    Returns per-datasource metrics: ``n_links`` found, ``n_files`` and ``n_bytes`` landed, and this
    run's reject counts: ``n_failed_pages``, ``n_rejected_links`` (including unnamed links) and
    ``n_refused_files`` (corrupt files and key conflicts).
    """
    lake = Lake.open(spark, locations, inherit_from=data_dir)
    selected = select_datasources(
        read_table(spark, data_dir, "datasources"), datasources
    )
    pages = get_latest_pages(read_table(spark, data_dir, "catalog_pages"), selected)
    discovered = measured_checkpoint(find_links(pages, link_rule))
    if rules.strict:
        raise_on_reject(discovered.rows)
    lake.quarantine.add("discovery", filter_rejected(discovered.rows))

    recorded = prefilter_by_keys(lake.ledger.read(), discovered, ["url"])
    links = find_unrecorded_links(to_link_records(discovered.rows), recorded)
    downloads = read_responses(spark, data_dir, rules.path_table)
    return _compute_metrics(
        selected.rows, discovered.rows, ingest(links, downloads, lake, run_time, rules)
    )


def monthly_run_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the monthly pipeline, then save and return its per-datasource metrics."""
    output_root = resolve_output_folder(spark, out_dir)
    report = run_monthly(spark, data_dir, Locations.below(output_root), run_time)
    return save_table(report, f"{output_root}/report")


def monthly_bronze_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the monthly pipeline, save its metrics to ``report``, and return the updated ledger."""
    output_root = resolve_output_folder(spark, out_dir)
    monthly_run_report(spark, data_dir, output_root, run_time)
    return Ledger(spark, Locations.below(output_root).ledger).read()


def _compute_metrics(
    datasources: DataFrame, discovered: DataFrame, ingested: IngestResult
) -> DataFrame:
    """Aggregate metrics per datasource, counting each discovery result, reject and file once."""
    discovery_kind = F.when(F.isnull("reason"), "links").when(
        F.isnull("url"), "failed_pages"
    )
    reject_kind = F.when(F.isnotnull("member_pos"), "refused_files")
    files = ingested.landed.select(
        "datasource", F.lit("files").alias("kind"), "n_bytes"
    )
    events = (
        discovered.select(
            "datasource", discovery_kind.otherwise("rejected_links").alias("kind")
        )
        .union(
            ingested.rejects.select(
                "datasource", reject_kind.otherwise("rejected_links")
            )
        )
        .unionByName(files, allowMissingColumns=True)
        .unionByName(datasources, allowMissingColumns=True)
    )
    kinds = ("links", "failed_pages", "rejected_links", "refused_files", "files")
    return events.groupBy("datasource").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
        F.zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
    )
