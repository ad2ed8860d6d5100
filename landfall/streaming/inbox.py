"""Read incoming Parquet files as a stream of checkpointed micro-batches.

An inbox has the same layout as the input folder, so the input folder can also serve as an inbox.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime.folders import HadoopFolder
from landfall.schemas import INPUT_TABLE_SCHEMAS
from landfall.sources.tables import table_path
from landfall.storage.versioned import ProgressMarker

# A backlog is processed in batches of about this size, which limits reprocessing after a failure.
BATCH_BYTES_KEY = "spark.landfall.batchBytes"
_DEFAULT_BATCH_BYTES = 2**40


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream rows from ``<inbox>/<table>.parquet`` using the declared schema.

    The path may be a single file, a partitioned table, or a folder with files at any depth.
    """
    path = table_path(inbox, table)
    source = HadoopFolder(spark, path)
    is_file = source.exists() and not source.is_folder()
    return (
        spark.readStream.schema(INPUT_TABLE_SCHEMAS[table])
        .option("recursiveFileLookup", is_file or not source.last_match("*=*"))
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES)),
        )
        # By default a file is ignored if it is a week older than the newest one.
        .option("maxFileAge", "36500d")
        # Spark can stream a single file only if its path is a glob pattern.
        .parquet(table_path(inbox, f"{{{table}}}") if is_file else path)
        .select(INPUT_TABLE_SCHEMAS[table].names)
    )


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, ProgressMarker], None],
    output_mode: str = "append",
) -> None:
    """Pass every batch that has arrived since the last call to ``handler``, then stop.

    After a failure, Spark replays the unfinished batch with the same progress marker, so a handler
    that commits its writes with that marker gets exactly-once semantics. The marker also holds the
    checkpoint's query ID. A different checkpoint would restart batch IDs at zero and make new
    batches look already committed, so tables reject its markers.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            HadoopFolder(stream.sparkSession, checkpoint_dir).read_text("metadata")
        )
        handler(batch_df, ProgressMarker("stream", batch_id, origin=metadata["id"]))

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
