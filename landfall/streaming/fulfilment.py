"""Match the stream of queued links with the stream of responses.

A stream-stream join would pair every link to a site-wide file with each of its responses, and
could not retain late rows. Instead, both streams are appended to one narrow event log, and each
batch runs an as-of join over only the events it can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.responses import is_successful_download
from landfall.functions.times import timestamp_ntz_literal
from landfall.operators.joins import prefilter_by_keys
from landfall.operators.ordered import asof_join_forward
from landfall.runtime.sizes import measured_checkpoint
from landfall.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, schema
from landfall.sources.tables import empty_dataframe
from landfall.storage.merged import MergeOnReadTable
from landfall.storage.versioned import ProgressMarker, VersionedTable
from landfall.streaming.inbox import process_available_batches, read_inbox

DEADLINE = timedelta(hours=1)

# Each row is either a link or a successful response.
_EVENTS_SCHEMA = schema(
    url=STRING, time=TIMESTAMP_NTZ, link_id=LONG, response_id=LONG, batch=LONG
)
_MATCHES_SCHEMA = schema(
    link_id=LONG,
    url=STRING,
    on_time=BOOLEAN,
    response_id=LONG,
    fetched_at=TIMESTAMP_NTZ,
)


def update_fulfilment(
    spark: SparkSession, inbox: str, out_dir: str
) -> MergeOnReadTable:
    """Track each link's earliest successful response within an hour of being queued.

    A link is stored as soon as it arrives, and its row is updated when an earlier match arrives.
    """
    event_log = VersionedTable(spark, f"{out_dir}/fulfilment_events", _EVENTS_SCHEMA)
    matches = MergeOnReadTable(
        spark, f"{out_dir}/fulfilment", _MATCHES_SCHEMA, _get_earliest_per_link
    )

    def match_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        events = event_log.read(
            event_log.append(batch_df.withColumn("batch", F.lit(mark.step)), mark)
        )
        matches.update(
            _find_new_matches(_filter_affected_events(events, mark.step), mark.step),
            mark,
        )

    links = read_inbox(spark, inbox, "link_queue").select(
        "url", F.col("queued_at").alias("time"), "link_id"
    )
    responses = (
        read_inbox(spark, inbox, "downloads")
        .where(is_successful_download())
        .select("url", F.col("fetched_at").alias("time"), "response_id")
    )
    event_stream = links.unionByName(responses, allowMissingColumns=True)
    process_available_batches(
        event_stream, f"{out_dir}/progress/fulfilment", match_batch
    )
    return matches


def _filter_affected_events(events: DataFrame, batch_id: int) -> DataFrame:
    """Return events for the batch's URLs within an hour of its time range, pruning the scan."""
    batch_events = events.where(F.col("batch") == batch_id).select("url", "time")
    measured_batch = measured_checkpoint(batch_events, range_of="time")
    if not measured_batch.n_rows:
        return empty_dataframe(events.sparkSession, _EVENTS_SCHEMA)
    start = timestamp_ntz_literal(measured_batch.least) - DEADLINE
    end = timestamp_ntz_literal(measured_batch.greatest) + DEADLINE
    return prefilter_by_keys(
        events.where(F.col("time").between(start, end)), measured_batch, ["url"]
    )


def _find_new_matches(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the links that arrived in this batch, or whose earliest on-time response did."""
    links = events.where(F.col("link_id").isNotNull()).drop("response_id").distinct()
    responses = events.where(F.col("link_id").isNull()).drop("link_id")
    joined = asof_join_forward(
        links, responses, "url", "time", ["time", "response_id"], "next"
    )
    on_time_response = F.when(
        F.col("next.time") <= F.col("time") + DEADLINE, F.col("next")
    )
    return (
        joined.withColumn("next", on_time_response)
        .where((F.col("batch") == batch_id) | (F.col("next.batch") == batch_id))
        .select(
            "link_id", "url", "next.response_id", F.col("next.time").alias("fetched_at")
        )
    )


def _get_earliest_per_link(matches: DataFrame) -> DataFrame:
    response = F.when(
        F.col("response_id").isNotNull(), F.struct("fetched_at", "response_id")
    )
    return (
        matches.groupBy("link_id", "url")
        .agg(F.min(response).alias("earliest"))
        .select(
            "link_id",
            "url",
            F.col("earliest").isNotNull().alias("on_time"),
            "earliest.response_id",
            "earliest.fetched_at",
        )
    )
