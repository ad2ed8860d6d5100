"""Defaults for jobs that are invoked with only an input folder."""

from datetime import datetime

from pyspark.sql import SparkSession

from landfall.runtime.workspace import new_folder_path
from landfall.storage.quarantine import Quarantine

# A fixed default keeps runs reproducible; scheduled runs pass their own run time.
DEFAULT_RUN_TIME = datetime(2024, 5, 1)


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """``out_dir``, or a new folder below ``spark.checkpoint.dir``."""
    return out_dir or new_folder_path(spark, "run")


def get_quarantine(spark: SparkSession, folder: str) -> Quarantine:
    """Return the quarantine for an output folder."""
    return Quarantine(spark, f"{folder}/quarantine")
