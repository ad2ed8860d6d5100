"""Bronze store maintenance: compaction and reconciliation against the ledger and the portal."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import (
    DATA_MEMBER,
    basename,
    file_format,
    is_well_formed_key,
    extract_datasource,
    object_key,
)
from landfall.functions.responses import is_successful_download
from landfall.functions.times import month_start
from landfall.operators.archives import (
    ARCHIVE,
    PLAIN,
    filter_intact_members,
    list_members,
    members,
    routed_by_url,
    verify_members,
)
from landfall.operators.chunks import split_into_chunks
from landfall.operators.joins import (
    hint_build_side,
    lookup,
    prefilter_by_keys,
    filter_by_ids,
)
from landfall.operators.landing import with_object_key
from landfall.operators.rejects import with_reason
from landfall.operators.responses import RESPONSE_ORDER, get_latest_response_ids
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.runtime.sizes import measure, measured_checkpoint
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger, read_current_objects
from landfall.sources.ledgers import from_legacy
from landfall.sources.tables import read_table
from landfall.storage.bronze import BronzeStore


def bronze_table_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the store's small objects into a bronze table partitioned by datasource.

    Objects with a malformed key are quarantined. Reruns are incremental and write only new or
    modified objects. Returns the file metadata as read back from the table.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    store = BronzeStore(spark, f"{output_dir}/bronze")
    objects = read_table(spark, data_dir, "bronze_objects")
    is_well_formed = is_well_formed_key("object_key")
    malformed = with_reason(
        objects.where(~is_well_formed).drop("content"), reasons.MALFORMED_KEY
    )
    get_quarantine(spark, output_dir).add("objects", malformed)

    pending = objects.where(is_well_formed)
    if store.version():
        store.take_inventory()
        existing = store.landings().select("object_key", "modified_at")
        pending = pending.join(
            hint_build_side(measure(existing)), existing.columns, "left_anti"
        )
    metadata_columns = {
        "datasource": extract_datasource("object_key"),
        "filename": basename("object_key"),
        "landed_by": F.lit("pack"),
    }
    # Rebalance to avoid small files while still splitting a skewed datasource across tasks.
    store.write(
        split_into_chunks(pending.withColumns(metadata_columns)).hint(
            "rebalance", "datasource"
        )
    )
    return store.files().select(
        "datasource", "filename", "modified_at", "n_bytes", "sha256"
    )


def bronze_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and bytes landed per datasource and month, with running totals.

    A datasource's months run from its first object to the latest object in the whole store, and
    gaps are zero-filled. Objects with a malformed key have no datasource and are excluded.
    """
    monthly_totals = checkpoint(
        read_current_objects(spark, data_dir)
        .where(is_well_formed_key("object_key"))
        .groupBy(
            extract_datasource("object_key").alias("datasource"),
            month_start("modified_at").alias("run_month"),
        )
        .agg(F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
    )
    last_month = monthly_totals.select(F.max("run_month")).scalar()
    months = F.sequence("first_month", last_month, F.expr("interval 1 month"))
    calendar = (
        monthly_totals.groupBy("datasource")
        .agg(F.min("run_month").alias("first_month"))
        .select("datasource", F.explode(months).alias("run_month"))
    )
    # Window partitions stay small: one row per month, regardless of the datasource's file count.
    cumulative_window = Window.partitionBy("datasource").orderBy("run_month")
    return (
        calendar.join(monthly_totals, ["datasource", "run_month"], "left")
        .fillna(0)
        .withColumn("total_files", F.sum("n_files").over(cumulative_window))
        .withColumn("total_bytes", F.sum("n_bytes").over(cumulative_window))
    )


def bronze_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find content stored under multiple keys and report the bytes wasted by the duplicates.

    The skip rule matches on URL and name, so a file served from a different URL is landed again.
    """
    return (
        read_current_objects(spark, data_dir)
        .where(F.col("n_bytes") > 0)
        .groupBy("sha256", "n_bytes")
        .agg(F.count("*").alias("n_objects"), F.min("object_key").alias("first_key"))
        .where(F.col("n_objects") > 1)
        .withColumn("wasted_bytes", (F.col("n_objects") - 1) * F.col("n_bytes"))
    )


def ledger_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current and legacy ledgers against the store.

    A record's object key is derived from its datasource and filename. Each key is ``matched``,
    ``missing`` (only in a ledger) or ``unrecorded`` (only in the store).
    """
    legacy = from_legacy(read_table(spark, data_dir, "legacy_ledger"))
    recorded = (
        current_ledger(spark, data_dir)
        .unionByName(legacy)
        .where((F.col("datasource") != "") & (F.col("filename") != ""))
        .groupBy(object_key("datasource", "filename").alias("object_key"))
        .agg(
            F.count("*").alias("n_records"),
            F.max("downloaded_at").alias("last_downloaded_at"),
        )
    )
    stored = read_current_objects(spark, data_dir).select("object_key", "n_bytes")
    state = (
        F.when(F.col("n_bytes").isNull(), "missing")
        .when(F.col("n_records").isNull(), "unrecorded")
        .otherwise("matched")
    )
    return recorded.join(stored, "object_key", "full").select(
        "object_key",
        state.alias("state"),
        F.zeroifnull("n_records").alias("n_records"),
        "last_downloaded_at",
        "n_bytes",
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object keys that multiple incoming files map to or that already exist in the store.

    Keys can collide because only base names are kept. The files in each queued URL's latest
    response are counted under each of its datasources, whether or not the ledger would skip the
    URL. Archives are listed, not extracted.
    """
    downloads = read_table(spark, data_dir, "downloads")
    queued_links = (
        read_table(spark, data_dir, "link_queue").select("url", "datasource").distinct()
    )
    latest_ids = get_latest_response_ids(downloads).join(
        queued_links, "url", "left_semi"
    )
    bodies = filter_by_ids(
        downloads.where(is_successful_download()), latest_ids.select("response_id")
    )
    member_names = list_members(
        bodies.select("url", "status", "content"), DATA_MEMBER, routed_by_url()
    )
    key_counts = (
        with_object_key(queued_links.join(members(member_names), "url"))
        .groupBy("object_key")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("url").alias("n_urls"),
            F.min("url").alias("first_url"),
        )
    )
    stored = read_current_objects(spark, data_dir).select(
        "object_key", F.lit(True).alias("in_store")
    )
    return (
        key_counts.join(stored, "object_key", "left")
        .fillna(False)
        .where((F.col("n_files") > 1) | F.col("in_store"))
    )


def bronze_verify_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each file in both the ledger and the store against the content its URL served.

    A file is ``current`` if it matches the latest successful response, ``outdated`` if it matches
    only an earlier one, a ``mismatch`` if it matches none, and ``unverifiable`` if there are none.
    Both sides are reduced to SHA-256 digests at read time, so no file content is shuffled.
    """
    is_plain = file_format("url") == PLAIN
    # Within a URL, plain files match on digest alone; archive members also match on base name.
    served_file = F.struct("url", basename("member").alias("name"), "sha256").alias(
        "file"
    )
    stored_file = F.struct(
        "url", F.when(~is_plain, F.col("filename")).alias("name"), "sha256"
    )

    records = (
        current_ledger(spark, data_dir)
        .select(
            object_key("datasource", "filename").alias("object_key"), "url", "filename"
        )
        .dropna()
        .distinct()
    )
    digests = read_current_objects(spark, data_dir).select("object_key", "sha256")
    record_digests = lookup(
        records, digests, ["object_key"], spread_by=["url"], how="inner"
    )
    stored = measured_checkpoint(
        record_digests.select("object_key", "url", stored_file.alias("file"))
    )

    successful = read_table(spark, data_dir, "downloads").where(
        is_successful_download()
    )
    bodies = prefilter_by_keys(
        successful.select("url", *RESPONSE_ORDER, "content"), stored, ["url"]
    )
    served = checkpoint(
        verify_members(bodies, route=F.when(is_plain, PLAIN).otherwise(ARCHIVE))
    )
    latest_match = F.max(F.struct(*RESPONSE_ORDER)).alias("match")
    matches = filter_intact_members(served).groupBy(served_file).agg(latest_match)
    matched = (
        lookup(stored.rows, matches, ["file"], spread_by=["object_key"])
        .groupBy("object_key", "url")
        .agg(F.max("match").alias("match"))
    )
    verdict = (
        F.when(F.col("response_id").isNull(), "unverifiable")
        .when(F.col("match").isNull(), "mismatch")
        .when(F.col("match.response_id") == F.col("response_id"), "current")
        .otherwise("outdated")
    )
    return lookup(
        matched, get_latest_response_ids(served), ["url"], spread_by=["object_key"]
    ).select("object_key", "url", verdict.alias("verdict"), "match.response_id")
