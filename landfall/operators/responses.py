"""Select the latest response per url and detect content changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.responses import fingerprint, is_successful_download
from landfall.operators.joins import lookup, filter_by_ids
from landfall.operators.keyed import last_per_key
from landfall.runtime.workspace import checkpoint

RESPONSE_ORDER = ("fetched_at", "response_id")


def get_latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return the latest ``response_id`` for each ``url`` without reading response bodies."""
    metadata = responses.select("url", *RESPONSE_ORDER)
    return last_per_key(metadata, ["url"], RESPONSE_ORDER).drop("fetched_at")


def filter_to_latest_responses(rows: DataFrame) -> DataFrame:
    """Filter a stored table to the rows from the latest response for each url."""
    return filter_by_ids(rows, get_latest_response_ids(rows).select("response_id"))


def find_changed_urls(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find urls whose latest successful response has changed since they were last recorded.

    Bodies are compared by length and SHA-256 to avoid shuffling them.
    """
    body = fingerprint("content").alias("body")
    versions = checkpoint(
        downloads.where(is_successful_download()).select("url", *RESPONSE_ORDER, body)
    )
    last_recorded = (
        ledger.dropna(subset=["url", "downloaded_at"])
        .groupBy("url")
        .agg(F.max("downloaded_at").alias("recorded_at"))
    )
    version = F.struct(*RESPONSE_ORDER, "body")
    return (
        lookup(versions, last_recorded, ["url"], spread_by=["response_id"], how="inner")
        .groupBy("url", "recorded_at")
        .agg(
            F.max(F.when(F.col("fetched_at") <= F.col("recorded_at"), version)).alias(
                "old"
            ),
            F.max(version).alias("new"),
        )
        .where(F.col("old.body") != F.col("new.body"))
        .select(
            "url",
            "recorded_at",
            F.col("old.response_id").alias("old_response_id"),
            F.col("new.response_id").alias("new_response_id"),
            F.col("old.body.n_bytes").alias("old_bytes"),
            F.col("new.body.n_bytes").alias("new_bytes"),
        )
    )
