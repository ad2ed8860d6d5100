"""Maintain the ledger from a stream of landing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.operators.keyed import last_per_key
from landfall.operators.rejects import with_reason
from landfall.schemas import LEDGER_UPDATES_SCHEMA
from landfall.storage.merged import MergeOnReadTable
from landfall.storage.quarantine import Quarantine
from landfall.storage.versioned import ProgressMarker
from landfall.streaming.inbox import process_available_batches, read_inbox


def update_ledger(spark: SparkSession, inbox: str, out_dir: str) -> MergeOnReadTable:
    """Upsert new records by URL and quarantine those with a null URL.

    The most recently downloaded record per URL is kept, so a late one never overwrites a newer one.
    """
    ledger = MergeOnReadTable(
        spark, f"{out_dir}/ledger", LEDGER_UPDATES_SCHEMA, _get_latest_per_url
    )
    quarantine = Quarantine(spark, f"{out_dir}/quarantine")

    def upsert_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        has_url = F.col("url").isNotNull()
        quarantine.add(
            "updates", with_reason(batch_df.where(~has_url), reasons.NULL_URL), mark
        )
        ledger.update(batch_df.where(has_url), mark)

    records = read_inbox(spark, inbox, "ledger_updates")
    process_available_batches(records, f"{out_dir}/progress/ledger", upsert_batch)
    return ledger


def _get_latest_per_url(records: DataFrame) -> DataFrame:
    return last_per_key(records, ["url"], ["downloaded_at", "update_id"])
