"""Ingest jobs that also sync the store to a folder of plain files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.ingest import OVERWRITE_EXISTING_KEYS, ingest_queue, run_ingest
from landfall.plans.outputs import DEFAULT_RUN_TIME, resolve_output_folder
from landfall.storage.export import export_store
from landfall.storage.lake import Lake, Locations


def ingest_to_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the ingest job, export the full store to ``files``, and return the manifest.

    The export includes inherited objects. Each object is either in the manifest or quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    return export_store(
        run_ingest(spark, data_dir, Locations.below(output_dir), run_time),
        f"{output_dir}/files",
    )


def export_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export to ``files``, ingest in overwrite mode, export again, and return the second manifest.

    The folder is in sync before the ingest, so the manifest's ``action`` reflects only this run's
    changes. A file that is re-ingested with identical content is marked ``kept``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lake = Lake.open(spark, Locations.below(output_dir), inherit_from=data_dir)
    export_store(lake, f"{output_dir}/files")
    ingest_queue(spark, data_dir, lake, run_time, OVERWRITE_EXISTING_KEYS)
    return export_store(lake, f"{output_dir}/files")
