"""Streaming download monitoring: per-host health metrics and failure bursts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.names import host
from landfall.functions.responses import (
    MAX_ATTEMPTS,
    byte_length,
    is_successful_download,
)
from landfall.functions.times import seconds_between, timestamp_ntz_literal
from landfall.operators.keyed import last_per_key
from landfall.schemas import DATE, INT, LONG, STRING, TIMESTAMP_NTZ, schema
from landfall.storage.merged import MergeOnReadTable
from landfall.storage.versioned import ProgressMarker
from landfall.streaming.inbox import process_available_batches, read_inbox

# Session gap: failures of the same URL less than this far apart belong to one burst.
BURST_GAP_SECONDS = 120

_HEALTH_SCHEMA = schema(
    host=STRING,
    fetch_day=DATE,
    n_attempts=LONG,
    n_failed=LONG,
    n_unanswered=LONG,
    good_bytes=LONG,
)
_BURSTS_SCHEMA = schema(
    url=STRING,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    n_failures=LONG,
    last_status=INT,
    last_response_id=LONG,
)


def update_download_health(
    spark: SparkSession, inbox: str, out_dir: str
) -> MergeOnReadTable:
    """Update attempt, failure and byte counts per host and day from new responses.

    The running aggregates live in Spark's streaming state, which holds one small row per host and
    day. Each batch writes only the rows it changed.
    """
    health = MergeOnReadTable(
        spark, f"{out_dir}/health", _HEALTH_SCHEMA, _get_latest_metrics
    )
    metrics = (
        read_inbox(spark, inbox, "downloads")
        .groupBy(host("url").alias("host"), F.to_date("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(~is_successful_download()).alias("n_failed"),
            F.count_if(F.col("status").isNull()).alias("n_unanswered"),
            F.sum(
                F.when(is_successful_download(), byte_length("content")).otherwise(0)
            ).alias("good_bytes"),
        )
    )

    def write_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        if health.commit().covers(mark):
            # A replayed batch must be recomputed for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            health.update(batch_df, mark)

    process_available_batches(
        metrics, f"{out_dir}/progress/health", write_batch, "update"
    )
    return health


def update_retry_bursts(
    spark: SparkSession, inbox: str, out_dir: str
) -> MergeOnReadTable:
    """Sessionize new failures into bursts. A late failure may merge two stored bursts.

    Stored bursts are split at midnight to limit skew: for a URL that fails constantly, different
    days are merged by different tasks.
    """
    bursts = MergeOnReadTable(
        spark,
        f"{out_dir}/bursts",
        _BURSTS_SCHEMA,
        _merge_bursts_within_days,
        _merge_bursts_across_days,
    )
    failures = read_inbox(spark, inbox, "downloads").where(~is_successful_download())
    single_failure_bursts = failures.select(
        "url",
        F.col("fetched_at").alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        F.lit(1).alias("n_failures"),
        F.col("status").alias("last_status"),
        F.col("response_id").alias("last_response_id"),
    )
    process_available_batches(
        single_failure_bursts, f"{out_dir}/progress/bursts", bursts.update
    )
    return bursts


def _merge_bursts_within_days(bursts: DataFrame) -> DataFrame:
    """Merge bursts within each day, pre-aggregating them into time buckets one gap wide.

    Bursts that start in the same bucket always belong together, so the window processes at most
    one row per bucket of a day, however often a URL fails.
    """
    start = F.col("started_at")
    day = F.to_date("started_at")
    time_bucket = F.floor(
        seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), start)
        / BURST_GAP_SECONDS
    )
    return _merge_adjacent_bursts(
        _aggregate_burst_parts(bursts, time_bucket), within=day
    ).select(_BURSTS_SCHEMA.names)


def _merge_bursts_across_days(bursts: DataFrame) -> DataFrame:
    """Merge bursts that span midnight.

    Only a day's first and last burst can be near midnight, so all others stay partitioned by day.
    """
    gap = timedelta(seconds=BURST_GAP_SECONDS)
    padded_start_day = F.to_date(F.col("started_at") - gap)
    padded_end_day = F.to_date(F.col("ended_at") + gap)
    merged = _merge_adjacent_bursts(
        bursts, within=F.when(padded_start_day == padded_end_day, padded_start_day)
    )
    exhausted = (F.col("n_failures") >= MAX_ATTEMPTS).alias("exhausted")
    return merged.select(
        "url", "started_at", "ended_at", "n_failures", "last_status", exhausted
    )


def _merge_adjacent_bursts(bursts: DataFrame, within: Column) -> DataFrame:
    """Merge bursts that share a URL and ``within`` value and are less than the gap apart."""
    window = Window.partitionBy("url", "part").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        seconds_between(previous_end, F.col("started_at")) < BURST_GAP_SECONDS
    )
    sessionized = (
        bursts.withColumn("part", within)
        .withColumn(
            "opened_at", F.when(is_continuation, None).otherwise(F.col("started_at"))
        )
        .withColumn("opened_at", F.max("opened_at").over(window))
    )
    return _aggregate_burst_parts(sessionized, "part", "opened_at")


def _aggregate_burst_parts(parts: DataFrame, *group_keys: Column | str) -> DataFrame:
    return (
        parts.groupBy("url", *group_keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("n_failures").alias("n_failures"),
            F.max(F.struct("ended_at", "last_response_id", "last_status")).alias("end"),
        )
        .select("url", "started_at", "n_failures", "end.*")
    )


def _get_latest_metrics(figures: DataFrame) -> DataFrame:
    return last_per_key(figures, ["host", "fetch_day"], ["n_attempts"])
