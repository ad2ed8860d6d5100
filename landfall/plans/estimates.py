"""Approximate queries that use mergeable sketches to avoid shuffling every URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import file_format
from landfall.functions.responses import byte_length, is_successful_download
from landfall.functions.times import month_start
from landfall.operators.bloom import build_filter, probe_filter
from landfall.plans.outputs import resolve_output_folder
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_table
from landfall.storage.versioned import save_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (50, 90, 99)

# Minimum fraction of queue rows for a URL to be a candidate, and to be reported as frequent.
_CANDIDATE_SHARE = 0.005
_FREQUENT_SHARE = 0.0075


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct queued URLs by datasource and month, by each separately, and overall.

    Sketches are built once at the finest grain and merged for the coarser aggregation levels.
    """
    sketches = checkpoint(
        read_table(spark, data_dir, "link_queue").groupBy(
            "datasource", month_start("queued_at").alias("run_month")
        )
        # Hash first, because the sketch would ignore an empty string.
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("url"), _HLL_BITS).alias("urls"),
        )
    )
    aggregations = (
        F.zeroifnull(F.sum("n")).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("approx_urls"),
    )
    dimensions = ("datasource", "run_month")
    subtotals = sketches.groupingSets(
        [dimensions, ("datasource",), ("run_month",)], *dimensions
    ).agg(*aggregations)
    by_datasource, by_month = (F.col(name).isNotNull() for name in dimensions)
    level = (
        F.when(by_datasource & by_month, "both")
        .when(by_datasource, "datasource")
        .when(by_month, "month")
        .otherwise("all")
    )
    estimates = subtotals.unionByName(
        sketches.agg(*aggregations), allowMissingColumns=True
    )
    return estimates.select(level.alias("level"), "*")


def approx_download_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size percentiles of successful responses per format, to plan memory and storage.

    The count and maximum are exact. Each percentile is an observed size, with a relative rank
    error of at most 0.01%.
    """
    size = byte_length("content")
    quantiles = F.percentile_approx(
        size, [p / 100 for p in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "downloads")
        .where(is_successful_download())
        .groupBy(file_format("url").alias("file_format"))
        .agg(
            F.count("*").alias("n_responses"),
            F.max(size).alias("max_bytes"),
            *[quantiles[i].alias(f"p{p}_bytes") for i, p in enumerate(_PERCENTILES)],
        )
    )


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as site-wide links: URLs with at least 0.75% of the queue's rows.

    A frequent-items sketch with 200 counters selects the candidates. A second pass counts only
    those URLs to remove false positives.
    """
    urls = read_table(spark, data_dir, "link_queue").select("url")
    candidates = urls.freqItems(["url"], _CANDIDATE_SHARE).select(
        F.explode("url_freqItems").alias("url")
    )
    n_rows = urls.select(F.count("*")).scalar()
    return (
        urls.join(F.broadcast(candidates), "url", "left_semi")
        .groupBy("url")
        .agg(F.count("*").alias("approx_rows"))
        .where(F.col("approx_rows") >= _FREQUENT_SHARE * n_rows)
    )


def approx_seen_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check queued links against a Bloom filter of the ledger, which is saved as ``seen_filter``.

    A link whose ``maybe_seen`` is false is guaranteed to be new and needs no exact check.
    """
    key_columns = ["url", "display_name"]
    ledger = current_ledger(spark, data_dir).where(F.col("url").isNotNull())
    path = f"{resolve_output_folder(spark, out_dir)}/seen_filter"
    bloom_filter = save_table(build_filter(ledger, key_columns), path)
    links = (
        read_table(spark, data_dir, "link_queue")
        .groupBy(key_columns)
        .agg(F.min("link_id").alias("link_id"))
        .select("link_id", *key_columns)
    )
    return probe_filter(links, key_columns, bloom_filter, into="maybe_seen")
