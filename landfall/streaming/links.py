"""Streaming jobs that maintain the link catalog and the downloader's work list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.discovery import DEFAULT_RULE, filter_snapshots
from landfall.operators.joins import prefilter_by_keys
from landfall.operators.skip import get_recorded_pairs, link_pair
from landfall.runtime.sizes import measured_checkpoint
from landfall.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from landfall.storage.merged import MergeOnReadTable
from landfall.storage.versioned import ProgressMarker, VersionedTable
from landfall.streaming.inbox import process_available_batches, read_inbox

PAIRS_SCHEMA = schema(url=STRING, display_name=STRING)

_CATALOG_SCHEMA = schema(
    datasource=STRING,
    url=STRING,
    display_name=STRING,
    first_seen_at=TIMESTAMP_NTZ,
    last_seen_at=TIMESTAMP_NTZ,
    n_fetches=LONG,
    last_fetch_id=LONG,
)


def update_link_catalog(
    spark: SparkSession, inbox: str, out_dir: str
) -> MergeOnReadTable:
    """Merge links from new pages into the catalog of every file a datasource has ever listed."""
    catalog = MergeOnReadTable(
        spark, f"{out_dir}/catalog", _CATALOG_SCHEMA, _merge_observations
    )
    observations = filter_snapshots(read_inbox(spark, inbox, "catalog_pages")).select(
        "datasource",
        F.inline(DEFAULT_RULE.distinct_links()),
        F.col("fetched_at").alias("first_seen_at"),
        F.col("fetched_at").alias("last_seen_at"),
        F.lit(1).alias("n_fetches"),
        F.col("fetch_id").alias("last_fetch_id"),
    )
    process_available_batches(
        observations, f"{out_dir}/progress/catalog", catalog.update
    )
    return catalog


def extend_work_list(
    spark: SparkSession, inbox: str, out_dir: str, ledger: DataFrame
) -> VersionedTable:
    """Append each newly queued link that is not in ``ledger`` to the work list, exactly once.

    The list itself is the deduplication state, so duplicates are dropped however late they arrive.
    """
    work_list = VersionedTable(spark, f"{out_dir}/work_list", PAIRS_SCHEMA)

    def append_new_links(batch_df: DataFrame, mark: ProgressMarker) -> None:
        batch_pairs = measured_checkpoint(batch_df.distinct())
        known_pairs = prefilter_by_keys(
            ledger.select(PAIRS_SCHEMA.names).union(work_list.read()),
            batch_pairs,
            PAIRS_SCHEMA.names,
        )
        new_pairs = batch_pairs.rows.select(link_pair()).join(
            get_recorded_pairs(known_pairs), "pair", "left_anti"
        )
        work_list.append(new_pairs.select("pair.*"), mark)

    pairs = read_inbox(spark, inbox, "link_queue").select(PAIRS_SCHEMA.names)
    process_available_batches(pairs, f"{out_dir}/progress/work_list", append_new_links)
    return work_list


def _merge_observations(sightings: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_seen_at", "last_fetch_id", "display_name")).alias(
        "newest"
    )
    return (
        sightings.groupBy("datasource", "url")
        .agg(
            latest,
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("n_fetches").alias("n_fetches"),
        )
        .select("datasource", "url", "first_seen_at", "n_fetches", "newest.*")
        .select(_CATALOG_SCHEMA.names)
    )
