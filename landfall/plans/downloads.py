"""Reports on download attempts: retries, dead links, changed files and payload type mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import file_format
from landfall.functions.responses import (
    MAX_ATTEMPTS,
    byte_length,
    detect_file_type,
    is_successful_download,
)
from landfall.functions.times import month_start
from landfall.operators.joins import lookup
from landfall.operators.keyed import first_n_per_key
from landfall.operators.responses import RESPONSE_ORDER, find_changed_urls
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_table


def to_attempts(downloads: DataFrame) -> DataFrame:
    """Return downloads without their bodies, flagging those that pass the status check as ``good``."""
    return downloads.select(
        "url", *RESPONSE_ORDER, "status", is_successful_download().alias("good")
    )


def download_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download outcome and final attempt for each URL and monthly run.

    A run allows one attempt and two retries, so only a month's first three responses count. The
    outcome is ``ok`` at the first success, ``exhausted`` if all three failed, and ``unfinished`` if
    retries remain.
    """
    run_keys = ["url", "run_month"]
    attempts = to_attempts(read_table(spark, data_dir, "downloads"))
    attempts = attempts.withColumn("run_month", month_start("fetched_at"))
    attempt = F.struct("attempt", "response_id", "status", "good")
    final_attempts = (
        first_n_per_key(attempts, run_keys, RESPONSE_ORDER, MAX_ATTEMPTS, "attempt")
        .groupBy(run_keys)
        .agg(
            F.coalesce(F.min(F.when(F.col("good"), attempt)), F.max(attempt)).alias(
                "deciding"
            )
        )
        .select(*run_keys, "deciding.*")
    )
    outcome = (
        F.when(F.col("good"), "ok")
        .when(F.col("attempt") == MAX_ATTEMPTS, "exhausted")
        .otherwise("unfinished")
    )
    return final_attempts.join(
        attempts.groupBy(run_keys).agg(F.count("*").alias("n_responses")), run_keys
    ).select(
        *run_keys,
        outcome.alias("outcome"),
        "attempt",
        "response_id",
        "status",
        "n_responses"
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failing URLs, when they started failing, and whether they are in the ledger.

    A URL is failing if its latest response was unsuccessful. ``n_failures`` and ``failing_since``
    cover the responses after its last success, or all responses if it has never succeeded.
    """
    attempts = checkpoint(to_attempts(read_table(spark, data_dir, "downloads")))
    sort_key = F.struct(*RESPONSE_ORDER)
    failing_urls = (
        attempts.groupBy("url")
        .agg(
            F.max(F.struct(*RESPONSE_ORDER, "status", "good")).alias("last"),
            F.max(F.when(F.col("good"), sort_key)).alias("last_good"),
        )
        .where(~F.col("last.good"))
    )
    failure_stats = (
        lookup(
            attempts.where(~F.col("good")),
            failing_urls,
            ["url"],
            spread_by=["response_id"],
            how="inner",
        )
        .where(F.col("last_good").isNull() | (sort_key > F.col("last_good")))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_failures"),
            F.min("fetched_at").alias("failing_since"),
            F.max("last.status").alias("last_status"),
            F.max("last_good.fetched_at").alias("last_good_at"),
        )
    )
    recorded_urls = current_ledger(spark, data_dir).select("url").distinct()
    return failure_stats.join(
        recorded_urls.withColumn("recorded", F.lit(True)), "url", "left"
    ).fillna(False)


def republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files in the ledger whose content has changed on the portal.

    The skip rule never refetches these. Files that changed and then reverted are excluded.
    """
    ledger = current_ledger(spark, data_dir)
    return find_changed_urls(read_table(spark, data_dir, "downloads"), ledger)


def payload_type_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses whose file type does not match their URL, such as error pages.

    ``expected`` comes from the URL and ``detected`` from the body's leading bytes. The declared
    content type is ignored because it is unreliable.
    """
    return (
        read_table(spark, data_dir, "downloads")
        .where(is_successful_download())
        .select(
            "response_id",
            "url",
            file_format("url").alias("expected"),
            detect_file_type(F.col("content")).alias("detected"),
            byte_length("content").alias("n_bytes"),
        )
        .where(
            (F.col("expected") != "unsupported")
            & (F.col("expected") != F.col("detected"))
        )
    )
