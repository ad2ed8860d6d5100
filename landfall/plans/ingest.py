"""The ingest job: skip recorded links, land the remaining files, then update the ledger."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import timestamp_ntz_literal
from landfall.operators.joins import lookup
from landfall.operators.keyed import last_per_key
from landfall.operators.landing import (
    LandingPlan,
    LandingRules,
    to_ledger_records,
    plan_landing,
)
from landfall.operators.skip import LINK_ORDER, queued_links, find_unrecorded_links
from landfall.plans.drills import interruption
from landfall.plans.outputs import DEFAULT_RUN_TIME, resolve_output_folder
from landfall.runtime.sizes import Measured
from landfall.runtime.workspace import checkpoint
from landfall.sources.tables import read_responses, read_table
from landfall.storage.lake import Lake, Locations
from landfall.storage.versioned import ProgressMarker

log = logging.getLogger(__name__)

REJECT_EXISTING_KEYS = LandingRules()
OVERWRITE_EXISTING_KEYS = LandingRules(overwrite=True)

LANDED_COLUMNS = ("object_key", "datasource", "filename", "url", "n_bytes", "sha256")


class IngestResult(NamedTuple):
    """The files that a run recorded, and the links and files that it rejected."""

    landed: DataFrame
    rejects: DataFrame


def land(
    links: DataFrame | Measured,
    downloads: DataFrame,
    lake: Lake,
    run_time: datetime,
    rules: LandingRules,
    *,
    batch: ProgressMarker | None = None,
    responses: DataFrame | None = None,
    owners: DataFrame | None = None,
    on_wave: Callable[[int], None] | None = None,
) -> LandingPlan:
    """Quarantine rejects and write files to the store according to :func:`plan_landing`.

    The ledger is not modified. Streaming callers pass their progress marker as ``batch``.
    ``on_wave`` is called after each commit with the number of completed waves, or with 0 if there
    is nothing to land.
    """
    lake.store.take_inventory()
    plan = plan_landing(links, downloads, lake.store.keys(), rules, responses, owners)
    lake.quarantine.add(rules.job, plan.rejects, batch)

    audit_cols = {
        "modified_at": timestamp_ntz_literal(run_time),
        "landed_by": F.lit(rules.job),
    }
    report_progress = on_wave or partial(log.info, "%s: %d waves landed", rules.job)
    for n_completed, chunks in enumerate(plan.waves(downloads, rules.waves), 1):
        lake.store.write(chunks.withColumns(audit_cols))
        report_progress(n_completed)
    if not plan.deliveries.n_rows:
        report_progress(0)
    return plan


def ingest(
    links: DataFrame | Measured,
    downloads: DataFrame,
    lake: Lake,
    run_time: datetime,
    rules: LandingRules = REJECT_EXISTING_KEYS,
    *,
    batch: ProgressMarker | None = None,
    responses: DataFrame | None = None,
    owners: DataFrame | None = None,
    on_wave: Callable[[int], None] | None = None,
) -> IngestResult:
    """Call :func:`land` on links that passed the skip rule, then commit the ledger.

    Ledger records are derived from the store's actual contents, and the store version is saved as
    a high-water mark. A run is therefore safe to retry after an interruption at any point: files
    from the interrupted attempt keep their keys and are recorded with the rest.
    """
    last_recorded_version = lake.ledger.commit().marks.get(rules.job, 0)
    is_resumed = lake.store.version() > last_recorded_version

    def get_unrecorded_files() -> DataFrame:
        return lake.store.landings(after=last_recorded_version).where(
            F.col("landed_by") == rules.job
        )

    # In overwrite mode, completed links must take part in key conflict resolution again. Otherwise
    # a lower-priority link would overwrite their files.
    if is_resumed and not rules.overwrite:
        links = _filter_pending_links(links, get_unrecorded_files())
    options = {
        "batch": batch,
        "responses": responses,
        "owners": owners,
        "on_wave": on_wave,
    }
    plan = land(links, downloads, lake, run_time, rules, **options)

    landed = get_unrecorded_files()
    if is_resumed and rules.overwrite:
        landed = last_per_key(landed, ["object_key"], ["version"])
    records = to_ledger_records(landed, rules.ledger_keys)
    lake.ledger.upsert(
        records, rules.ledger_keys, mark=ProgressMarker(rules.job, lake.store.version())
    )
    return IngestResult(landed, plan.rejects)


def ingest_queue(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    run_time: datetime,
    rules: LandingRules = REJECT_EXISTING_KEYS,
    on_wave: Callable[[int], None] | None = None,
) -> DataFrame:
    """Ingest the queued links missing from the lake's ledger and return the recorded files."""
    queue = queued_links(read_table(spark, data_dir, "link_queue"))
    links = find_unrecorded_links(queue, lake.ledger.read())
    downloads = read_responses(spark, data_dir, rules.path_table)
    return ingest(links, downloads, lake, run_time, rules, on_wave=on_wave).landed


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    locations: Locations,
    run_time: datetime,
    rules: LandingRules = REJECT_EXISTING_KEYS,
) -> Lake:
    """Ingest the queue into the lake at ``locations``. Scheduler entry point; safe to retry.

    The lake is initialized from the ledger and store in the input tables, if they exist.
    """
    lake = Lake.open(spark, locations, inherit_from=data_dir)
    ingest_queue(spark, data_dir, lake, run_time, rules)
    return lake


def ingest_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the ingest job, rejecting existing keys, and return the files added to the store.

    Each queued link missing from the ledger is processed once, using its URL's latest response. CSV
    files land unchanged; archives land as their intact CSV and TXT members. If several files map to
    the same new key, the earliest link takes precedence, then the earliest member of its archive.
    """
    locations = Locations.below(resolve_output_folder(spark, out_dir))
    lake = run_ingest(spark, data_dir, locations, run_time)
    return lake.store.files().select(*LANDED_COLUMNS)


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the ingest job and return each quarantined link or file with its rejection reason."""
    locations = Locations.below(resolve_output_folder(spark, out_dir))
    rejects = run_ingest(spark, data_dir, locations, run_time).quarantine.read("ingest")
    return rejects.select("link_id", "url", "member_pos", "object_key", "reason")


def ingest_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the ingest job, overwriting existing keys, and return all objects in the store.

    Each object is marked as ``added``, ``replaced`` or ``kept``. Rejected links and corrupt archive
    members never overwrite an object.
    """
    locations = Locations.below(resolve_output_folder(spark, out_dir))
    lake = run_ingest(spark, data_dir, locations, run_time, OVERWRITE_EXISTING_KEYS)
    return lake.store.changes()


def first_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Bootstrap a lake that has no ledger or store and return the new ledger.

    Any existing ledger and store in the input tables are ignored, so every queued link is
    attempted. Each URL that lands at least one file gets one record, which references its last file.
    """
    lake = Lake.open(spark, Locations.below(resolve_output_folder(spark, out_dir)))
    ingest_queue(spark, data_dir, lake, run_time)
    return lake.ledger.read()


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate failure recovery: interrupt the ingest job after a partial write, then rerun it.

    Returns each landed file with the ledger's filename and timestamp for its URL.
    """
    locations = Locations.below(resolve_output_folder(spark, out_dir))
    interrupted_lake = Lake.open(spark, locations, inherit_from=data_dir)
    with interruption(leaving=interrupted_lake.ledger) as interrupt:
        ingest_queue(
            spark,
            data_dir,
            interrupted_lake,
            run_time,
            LandingRules(waves=2),
            interrupt,
        )
    lake = run_ingest(spark, data_dir, locations, run_time)

    records = (
        lake.ledger.read()
        .groupBy("url")
        .agg(
            F.max("filename").alias("ledger_filename"),
            F.max("downloaded_at").alias("recorded_at"),
        )
    )
    files = checkpoint(
        lake.store.files().select("object_key", "url", "n_bytes", "sha256")
    )
    return lookup(files, records, ["url"], spread_by=["object_key"]).select(
        *files.columns, "ledger_filename", "recorded_at"
    )


def _filter_pending_links(links: DataFrame | Measured, landed: DataFrame) -> DataFrame:
    """Return the links that have no landed files.

    A link's files are committed atomically after its rejects, so one file proves it is complete.
    """
    links_df = links.rows if isinstance(links, Measured) else links
    join_keys = ["url", "datasource"]
    completed = landed.select(*join_keys).distinct()
    return lookup(links_df, completed, join_keys, spread_by=LINK_ORDER, how="left_anti")
