"""Incremental ingestion of files delivered to a drop folder instead of being downloaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import reasons
from landfall.functions.names import basename
from landfall.operators.archives import (
    EXTRACTED_SCHEMA,
    get_archive_rejects,
    filter_intact_members,
)
from landfall.operators.chunks import CHUNK_WRITE_OPTIONS, describe_files
from landfall.operators.keyed import last_per_key
from landfall.operators.rejects import accepted, filter_rejected
from landfall.plans.outputs import resolve_output_folder, get_quarantine
from landfall.schemas import LONG, schema
from landfall.sources.drop_folder import (
    DROPPED_FILE_SCHEMA,
    list_drop_folder,
    read_drop_folder,
)
from landfall.storage.versioned import VersionedTable

_MEMBERS_SCHEMA = schema(*EXTRACTED_SCHEMA, *DROPPED_FILE_SCHEMA, run=LONG)


def ingest_folder(
    spark: SparkSession, drop_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder's csv files and the data members of its zip files into the ``members`` table.

    All other files, unreadable archives and corrupt members are quarantined. Later runs read only
    files that are new or whose size or modification time has changed. A changed file supersedes
    the previous version with the same name unless it is unreadable. Returns the current files, as
    read back from the table.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table = VersionedTable(
        spark,
        f"{output_dir}/members",
        _MEMBERS_SCHEMA,
        write_options=CHUNK_WRITE_OPTIONS,
    )
    listing = list_drop_folder(spark, drop_dir)
    quarantine = get_quarantine(spark, output_dir)
    quarantine.add("dropped_files", filter_rejected(listing))

    processed_files = last_per_key(
        table.read().select(*DROPPED_FILE_SCHEMA.names, "run"), ["drop_name"], ["run"]
    )
    changed_files = accepted(listing).join(
        processed_files, DROPPED_FILE_SCHEMA.names, "left_anti"
    )
    chunks = read_drop_folder(spark, drop_dir, changed_files)
    stored_chunks = table.read(
        table.append(chunks.withColumn("run", F.lit(table.commit().version)))
    )
    quarantine.add(
        "archives", get_archive_rejects(stored_chunks, "drop_name").distinct()
    )

    readable_chunks = stored_chunks.where(
        ~F.col("reason").eqNullSafe(reasons.CORRUPT_ARCHIVE)
    )
    latest_runs = readable_chunks.groupBy("drop_name").agg(F.max("run").alias("run"))
    files = describe_files(filter_intact_members(stored_chunks)).join(
        latest_runs, latest_runs.columns
    )
    return files.select(
        "drop_name",
        "member_pos",
        basename(F.coalesce("member", "drop_name")).alias("filename"),
        "n_bytes",
        "sha256",
    )
