"""Landing jobs that bypass the skip rule: two refreshes, a repair, and the legacy notebook flow."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import (
    DATA_MEMBER,
    PROTOTYPE_MEMBER,
    file_format,
    object_key,
)
from landfall.functions.responses import is_status_ok
from landfall.functions.times import timestamp_ntz_literal
from landfall.operators.archives import (
    ARCHIVE,
    PLAIN,
    filter_downloaded_archives,
    list_members,
    members,
)
from landfall.operators.discovery import DEFAULT_RULE, get_latest_pages
from landfall.operators.joins import lookup
from landfall.operators.keyed import last_per_key
from landfall.operators.landing import LandingRules, with_object_key
from landfall.operators.responses import (
    RESPONSE_ORDER,
    find_changed_urls,
    filter_to_latest_responses,
)
from landfall.operators.skip import LINK_ORDER, queued_links
from landfall.plans.ingest import LANDED_COLUMNS, ingest, land
from landfall.plans.outputs import DEFAULT_RUN_TIME, resolve_output_folder
from landfall.runtime.workspace import checkpoint
from landfall.schemas import LEGACY_LEDGER_SCHEMA
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_responses, read_table
from landfall.storage.lake import Lake, Locations
from landfall.storage.ledger import Ledger


def _route_as_archive() -> Column:
    return F.when(F.col("content").isNull(), reasons.CORRUPT_ARCHIVE).otherwise(ARCHIVE)


_REFRESH_RULES = LandingRules(job="refresh", overwrite=True)
_REPUBLISHED_RULES = LandingRules(
    job="republished", overwrite=True, ledger_keys=("url", "datasource")
)
_REPAIR_RULES = LandingRules(job="repair", order=("url",))
_PROTOTYPE_RULES = LandingRules(
    job="prototype", overwrite=True, members=PROTOTYPE_MEMBER, route=_route_as_archive
)


def land_plain_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    path_table: str | None = None,
) -> DataFrame:
    """Refresh every queued CSV file for each datasource that queued it and return the stored files.

    The ledger is neither read nor updated. If several links map to the same key, the last one wins.
    """
    lake = Lake.open(spark, Locations.below(resolve_output_folder(spark, out_dir)))
    queue = read_table(spark, data_dir, "link_queue").where(file_format("url") == PLAIN)
    links = last_per_key(queued_links(queue), ["url", "datasource"], LINK_ORDER)
    land(
        links,
        read_responses(spark, data_dir, path_table),
        lake,
        run_time,
        _REFRESH_RULES,
    )
    return lake.store.files().select(*LANDED_COLUMNS)


def refresh_republished_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Re-ingest files that changed after they were recorded and upsert their ledger records.

    The new version lands under every datasource recorded for its URL, and each datasource keeps its
    own ledger record. A file can only overwrite an object from the same URL or take an unused key,
    for which the later response wins; other files are quarantined. Returns the files landed by this
    run.
    """
    lake = Lake.open(
        spark,
        Locations.below(resolve_output_folder(spark, out_dir)),
        inherit_from=data_dir,
    )
    downloads = read_table(spark, data_dir, "downloads")
    ledger = lake.ledger.read()
    changed_urls = find_changed_urls(downloads, ledger)
    responses = checkpoint(
        changed_urls.select("url", F.col("new_response_id").alias("response_id"))
    )
    valid_records = ledger.where((F.col("datasource") != "") & F.col("url").isNotNull())
    links = (
        last_per_key(
            valid_records, ["url", "datasource"], ["downloaded_at", "display_name"]
        )
        .join(responses.withColumnRenamed("response_id", "link_id"), "url")
        .transform(queued_links)
    )
    version_before = lake.store.version()
    owners = _get_key_owners(lake)
    ingest(
        links,
        downloads,
        lake,
        run_time,
        _REPUBLISHED_RULES,
        responses=responses,
        owners=owners,
    )
    return lake.store.files(after=version_before).select(*LANDED_COLUMNS)


def repair_partial_landings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    path_table: str | None = None,
) -> DataFrame:
    """Backfill missing members of recorded archives and return the files landed by this run.

    Member listings are compared with the store so that only incomplete archives are extracted.
    """
    existing_objects = read_table(spark, data_dir, "bronze_objects")
    lake = Lake.at(
        spark, Locations.below(resolve_output_folder(spark, out_dir)), existing_objects
    )
    store = lake.store
    archives = filter_downloaded_archives(read_responses(spark, data_dir, path_table))
    member_listings = list_members(
        archives.select("url", *RESPONSE_ORDER, "content"), DATA_MEMBER
    )
    expected_members = members(filter_to_latest_responses(checkpoint(member_listings)))
    recorded = (
        current_ledger(spark, data_dir)
        .where(F.col("datasource") != "")
        .select("url", "datasource")
        .distinct()
    )
    incomplete = checkpoint(
        with_object_key(recorded.join(expected_members, "url"))
        .transform(
            lookup,
            store.keys().distinct(),
            ["object_key"],
            spread_by=["url"],
            how="left_anti",
        )
        .select("url", "datasource", "response_id")
        .distinct()
    )
    responses = incomplete.drop("datasource").distinct()
    links = incomplete.drop("response_id")
    version_before = store.version()
    land(links, archives, lake, run_time, _REPAIR_RULES, responses=responses)
    repaired = store.files(after=version_before)
    return repaired.select("object_key", "url", "member", "n_bytes", "sha256")


def prototype_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    path_table: str | None = None,
) -> DataFrame:
    """Run the notebook flow for teams still on the five-column legacy ledger and return that ledger.

    The second link on each latest page is opened as an archive, regardless of its status or name.
    Members with ``.csv`` in their name are written in overwrite mode, and the first is recorded.
    """
    output_root = resolve_output_folder(spark, out_dir)
    pages = get_latest_pages(read_table(spark, data_dir, "catalog_pages")).where(
        is_status_ok()
    )
    second_link = F.inline(F.slice(DEFAULT_RULE.named_links(), 2, 1))
    links = pages.select(F.col("fetch_id").alias("link_id"), second_link, "datasource")
    lake = Lake.open(spark, Locations.below(output_root))
    plan = land(
        links,
        read_responses(spark, data_dir, path_table),
        lake,
        run_time,
        _PROTOTYPE_RULES,
    )

    candidate_files = plan.offered.withColumn("earliness", -F.col("member_pos"))
    records = last_per_key(candidate_files, ["url"], ["link_id", "earliness"]).select(
        F.col("url").alias("link"),
        "display_name",
        timestamp_ntz_literal(run_time).alias("downloaded_at"),
        F.col("filename").alias("file_name"),
        F.col("datasource").alias("database"),
    )
    existing_records = read_table(spark, data_dir, "legacy_ledger")
    ledger = Ledger(
        spark, f"{output_root}/legacy_ledger", LEGACY_LEDGER_SCHEMA, existing_records
    )
    return ledger.read(ledger.upsert(records, ["link"]))


def _get_key_owners(lake: Lake) -> DataFrame:
    """Return the source URL of each object key from store metadata, falling back to the ledger."""
    landings = lake.store.landings().select("object_key", "url", "version").dropna()
    store_owners = last_per_key(landings, ["object_key"], ["version"]).drop("version")
    key = object_key("datasource", "filename").alias("object_key")
    ledger_owners = lake.ledger.read().select(key, "url").dropna().distinct()
    return store_owners.union(
        ledger_owners.join(store_owners, "object_key", "left_anti")
    )
