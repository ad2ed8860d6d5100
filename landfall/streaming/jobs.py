"""Entry points for the streaming jobs.

Each job processes the files that have arrived since its last run with the same ``out_dir``, stops,
and returns its stored result. Files are read in place from ``inbox``, which defaults to
``data_dir``. A run with no new files is a no-op.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.names import basename
from landfall.operators.chunks import describe_files
from landfall.plans.ingest import LANDED_COLUMNS
from landfall.plans.outputs import DEFAULT_RUN_TIME, resolve_output_folder
from landfall.sources.current import current_ledger
from landfall.streaming.archives import land_newest_editions
from landfall.streaming.downloads import update_download_health, update_retry_bursts
from landfall.streaming.fulfilment import update_fulfilment
from landfall.streaming.ingest import ingest_arrived_pages
from landfall.streaming.ledger import update_ledger
from landfall.streaming.links import extend_work_list, update_link_catalog


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest pages as they arrive, in fetch order, and return the files added to the store.

    Every fetch of an active datasource is processed, not only a page's latest. Each link is tried
    once, in the batch where it first appears, so the result is independent of batch boundaries.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    lake = ingest_arrived_pages(
        spark, inbox or data_dir, output_folder, data_dir, run_time
    )
    return lake.store.files().select(*LANDED_COLUMNS)


def stream_link_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return every file a datasource has ever listed, with its latest name and when it was seen.

    ``n_fetches`` counts the fetches that listed it. A late page is counted like any other, but
    never overwrites a newer name.
    """
    catalog = update_link_catalog(
        spark, inbox or data_dir, resolve_output_folder(spark, out_dir)
    )
    return catalog.read().drop("last_fetch_id")


def stream_new_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the work list: the deduplicated queued links that are not in the ledger."""
    output_folder = resolve_output_folder(spark, out_dir)
    ledger = current_ledger(spark, data_dir)
    return extend_work_list(spark, inbox or data_dir, output_folder, ledger).read()


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert the stream of landing records and return the latest record for each URL."""
    return update_ledger(
        spark, inbox or data_dir, resolve_output_folder(spark, out_dir)
    ).read()


def stream_archive_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return the stored data files from the latest readable archive of each URL."""
    store = land_newest_editions(
        spark, inbox or data_dir, resolve_output_folder(spark, out_dir)
    )
    filename = basename("member").alias("filename")
    return describe_files(store.read()).select(
        "url", "member_pos", "response_id", filename, "n_bytes", "sha256"
    )


def stream_download_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return download attempts, failures and volume per host and day."""
    return update_download_health(
        spark, inbox or data_dir, resolve_output_folder(spark, out_dir)
    ).read()


def stream_link_fulfilment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return each queued link with its earliest successful response within an hour, if any."""
    return update_fulfilment(
        spark, inbox or data_dir, resolve_output_folder(spark, out_dir)
    ).read()


def stream_retry_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Return bursts of failed attempts, flagging those that exhausted both retries.

    A burst continues while a URL's failures are less than two minutes apart; successes in between
    don't end it.
    """
    return update_retry_bursts(
        spark, inbox or data_dir, resolve_output_folder(spark, out_dir)
    ).read()
