"""Read-only reports on the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.times import seconds_between
from landfall.operators.keyed import last_per_key, preview
from landfall.operators.ordered import (
    Next,
    Previous,
    RunningSum,
    exact_median,
    asof_join_forward,
    with_window_measures,
)
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_table

_VALUE_COLUMNS = ("datasource", "display_name", "downloaded_at", "filename", "source")


def ledger_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most recent ledger records, untruncated, as a post-run check."""
    tiebreakers = ("url", "filename", "display_name", "datasource", "source")
    order = [F.desc_nulls_last("downloaded_at"), *map(F.asc_nulls_last, tiebreakers)]
    return preview(current_ledger(spark, data_dir), order, n)


def ledger_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ledger merge and return the action and changed columns for each URL.

    A URL's latest update is compared with all matching ledger rows. The ``action`` is ``insert`` if
    there are none, ``update`` if any row differs, and ``unchanged`` otherwise.
    """
    updates = read_table(spark, data_dir, "ledger_updates").where(
        F.col("url").isNotNull()
    )
    latest_updates = last_per_key(updates, ["url"], ["update_id"])
    # All rows for a URL equal a value if and only if both the min and the max do. Wrapping each
    # value in a struct makes the aggregation and comparison null-safe.
    ledger_stats = (
        current_ledger(spark, data_dir)
        .groupBy("url")
        .agg(
            F.count("*").alias("n_matched"),
            *[F.min(F.struct(name)).alias(f"least_{name}") for name in _VALUE_COLUMNS],
            *[
                F.max(F.struct(name)).alias(f"greatest_{name}")
                for name in _VALUE_COLUMNS
            ],
        )
    )
    changed_cols = [
        F.when(
            (F.col(f"least_{name}") != F.struct(name))
            | (F.col(f"greatest_{name}") != F.struct(name)),
            name,
        )
        for name in _VALUE_COLUMNS
    ]
    action = (
        F.when(F.col("n_matched").isNull(), "insert")
        .when(F.array_size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return (
        latest_updates.join(ledger_stats, "url", "left")
        .withColumn("changed_columns", F.array_compact(F.array(*changed_cols)))
        .select(
            "url",
            "update_id",
            action.alias("action"),
            F.zeroifnull("n_matched").alias("n_matched"),
            "changed_columns",
        )
    )


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each URL's name and datasource, which upserts overwrite.

    Ledger rows and updates are ordered by ``downloaded_at`` to handle late-arriving records. Each
    change starts a new ``version``, valid until the next; the current one has a null ``valid_to``.
    """
    state = F.struct("display_name", "datasource")
    event_time = F.col("downloaded_at")
    states = (
        _read_dated_records(spark, data_dir)
        .groupBy("url", "downloaded_at")
        .agg(F.max(state).alias("state"))
    )
    with_previous = with_window_measures(
        states, ["url"], ["downloaded_at"], before=Previous(F.col("state"))
    )
    changes = with_previous.where(~F.col("state").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    periods = with_window_measures(
        changes,
        ["url"],
        ["downloaded_at"],
        version=RunningSum(F.lit(1)),
        valid_to=Next(event_time),
    )
    return periods.select(
        "url",
        F.col("version").cast("int"),
        "state.*",
        event_time.alias("valid_from"),
        "valid_to",
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag and the number of pending files per datasource.

    Lag is measured from when a file is first queued until its next record in the ledger or the
    updates. The median and maximum are in seconds and exclude pending files.
    """
    queued = (
        read_table(spark, data_dir, "link_queue")
        .groupBy("datasource", "url")
        .agg(F.min("queued_at").alias("start"))
    )
    recorded = (
        _read_dated_records(spark, data_dir).select("url", "downloaded_at").distinct()
    )
    lag = seconds_between(F.col("start"), F.col("end.downloaded_at")).cast("double")
    file_lags = checkpoint(
        asof_join_forward(
            queued, recorded, "url", "start", ["downloaded_at"], into="end"
        ).select("datasource", "start", lag.alias("lag"))
    )
    is_pending = F.col("lag").isNull()
    totals = file_lags.groupBy("datasource").agg(
        F.count("*").alias("n_urls"),
        F.count_if(is_pending).alias("n_waiting"),
        F.min(F.when(is_pending, F.col("start"))).alias("oldest_waiting_at"),
        F.max("lag").alias("max_lag_s"),
    )
    medians = exact_median(file_lags, ["datasource"], "lag", into="median_lag_s")
    return totals.join(medians, "datasource", "left").select(
        "datasource",
        "n_urls",
        "n_waiting",
        "oldest_waiting_at",
        "median_lag_s",
        "max_lag_s",
    )


def _read_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of ledger rows and updates that have a non-null URL and timestamp."""
    updates = read_table(spark, data_dir, "ledger_updates").drop("update_id")
    records = current_ledger(spark, data_dir).unionByName(updates)
    return records.where(F.col("url").isNotNull() & F.col("downloaded_at").isNotNull())
