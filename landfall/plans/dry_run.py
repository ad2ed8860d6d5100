"""Dry run of the ingest job that reports each link's outcome without ingesting any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import DATA_MEMBER
from landfall.operators.archives import routed_by_url, verify_members
from landfall.operators.bodies import get_bodies_to_verify
from landfall.operators.joins import lookup
from landfall.operators.responses import get_latest_response_ids
from landfall.operators.skip import get_recorded_pairs, link_pair
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.runtime.sizes import measured_checkpoint
from landfall.runtime.workspace import checkpoint
from landfall.sources.current import current_ledger
from landfall.sources.tables import read_responses, read_table


def ingest_link_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    path_table: str | None = None,
) -> DataFrame:
    """Classify each queued link as skipped, rejected or accepted.

    A link is ``seen`` if it is in the ledger and a ``repeat`` if it duplicates an earlier queue
    entry. Otherwise its URL's latest response is verified, and the link is either ``accepted`` with
    its count of intact files or quarantined with a reason. Object key collisions are not checked.
    """
    queue = read_table(spark, data_dir, "link_queue")
    recorded_pairs = get_recorded_pairs(current_ledger(spark, data_dir)).withColumn(
        "seen", F.lit(True)
    )
    first_link_ids = queue.groupBy(link_pair()).agg(F.min("link_id").alias("first_id"))
    pairs = measured_checkpoint(first_link_ids.join(recorded_pairs, "pair", "left"))
    new_urls = pairs.rows.where(F.col("seen").isNull()).select("pair.url").distinct()
    url_outcomes = _classify_responses(
        read_responses(spark, data_dir, path_table), new_urls
    )

    skip_reason = F.when(F.col("seen"), "seen").when(
        F.col("link_id") > F.col("first_id"), "repeat"
    )
    link_outcomes = checkpoint(
        queue.distinct()
        .select("*", link_pair())
        .transform(lookup, pairs, ["pair"], spread_by=["link_id"])
        .withColumn("tried_url", F.when(skip_reason.isNull(), F.col("url")))
        .transform(lookup, url_outcomes, ["tried_url"], spread_by=["link_id"])
        .withColumn(
            "outcome", F.coalesce(skip_reason, "verdict", F.lit(reasons.NO_RESPONSE))
        )
        .select(*queue.columns, "outcome", "n_files", "n_damaged")
    )
    rejects = link_outcomes.where(~F.col("outcome").isin("seen", "repeat", "accepted"))
    get_quarantine(spark, resolve_output_folder(spark, out_dir)).add(
        "links", rejects.select(*queue.columns, F.col("outcome").alias("reason"))
    )
    return link_outcomes.select(
        "link_id", "url", "outcome", "n_files", "n_damaged"
    ).fillna(0)


def _classify_responses(downloads: DataFrame, urls: DataFrame) -> DataFrame:
    """Verify the latest response for each URL and return its outcome and file counts."""
    latest_responses = get_latest_response_ids(downloads).join(urls, "url")
    response_ids = measured_checkpoint(
        latest_responses.select("response_id"), range_of="response_id"
    )
    entries = verify_members(
        get_bodies_to_verify(downloads, response_ids), DATA_MEMBER, routed_by_url()
    )
    is_member = F.col("member_pos").isNotNull()
    reason = F.col("reason")
    n_files = F.count_if(is_member & reason.isNull())
    verdict = F.coalesce(
        F.max(F.when(~is_member, reason)),
        F.when(n_files == 0, reasons.NO_DATA).otherwise("accepted"),
    )
    return entries.groupBy(F.col("url").alias("tried_url")).agg(
        verdict.alias("verdict"),
        n_files.alias("n_files"),
        F.count_if(is_member & reason.isNotNull()).alias("n_damaged"),
    )
